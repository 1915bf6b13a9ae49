"""Tests for CSV ingestion into the bronze layer. All malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from barrelcast.columns import TRANSACTION_COLUMNS
from barrelcast.functions.csv_fields import (
    read_date,
    read_integer,
    read_number,
    split_fields,
)
from barrelcast.operators.bronze import infer_column_types, parse_records
from barrelcast.session import default_settings
from barrelcast.sources.deliveries import Delivery
from tests.building import day, make_df
from tests.comparing import assert_rows_equal

HEADER = ",".join(TRANSACTION_COLUMNS)
RECORD = "T1,2024-01-01,Diesel,Oslo,1,1,1"


def parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    fields_by_line = {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a,"\\ é$', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        fields_by_line[buffer.getvalue()] = fields
    fields_by_line['"' + 'x,""' * 20_000 + '",end'] = ['x,"' * 20_000, "end"]
    fields_by_line['a,"never closed,b'] = ["a", "never closed,b"]
    assert parse_texts(spark, split_fields, fields_by_line) == fields_by_line


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            read_integer,
            {"7": 7, " +007 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1e2", "1 2", "\t1", "-", " ", "٣"],
        ),
        (
            read_number,
            {"1.25e2": 125.0, " -.5 ": -0.5, "3.": 3.0},
            [
                "NaN",
                "Infinity",
                "-inf",
                "1d",
                "1f",
                "0x1p3",
                "1,250.50",
                "1e400",
                ".",
                "1e",
                "1.2.3",
                "1\t",
            ],
        ),
        (
            read_date,
            {"2024-01-01": day(1), " 2024-01-02 23:59:59 ": day(2)},
            [
                "2024",
                "2024-1-1",
                "2023-02-29",
                "2024-01-01T10:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 x",
            ],
        ),
    ],
)
def test_typed_fields_are_parsed_strictly(spark, reader, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert parse_texts(spark, reader, expected) == expected


@pytest.mark.parametrize("split_bytes", ["90", "1000", "1m"])
def test_reads_same_lines_for_any_split_size_with_single_scan_and_no_sort(
    spark, tmp_path, capsys, split_bytes
):
    lines = [*(f"T{i},2024-01-01,Diesel,Oslo,1,1,1" for i in range(50)), HEADER, "  "]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join([HEADER, *lines]))
    delivery = Delivery.from_folder(spark, str(tmp_path))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            delivery.body.select("line_text"), [(line,) for line in lines] * 2
        )
    parse_records(delivery).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Sort" not in plan
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_infers_first_type_whose_format_matches_all_column_values(spark):
    lines = [
        "a,b,c,d,e,f",
        "007,1,1.5,2024-01-01,1,",
        " -1 ,2147483648,1e400,2024-01-01 10:00:00,2024-01-01",
    ]
    lines_df = make_df(
        spark, "line_no bigint, line_text string", *enumerate(lines, 1)
    ).withColumn("file_name", F.lit("a"))
    inferred_df = infer_column_types(Delivery.from_archive(lines_df)).orderBy(
        "column_no"
    )
    expected = [
        ("int", 2),
        ("bigint", 2),
        ("double", 2),
        ("timestamp", 2),
        ("string", 2),
        ("string", 0),
    ]
    assert inferred_df.select("inferred_type", "filled_fields").collect() == expected


def test_empty_file_listing_yields_no_records(spark):
    assert parse_records(
        Delivery.from_listing(make_df(spark, "path string, uri string"))
    ).isEmpty()
