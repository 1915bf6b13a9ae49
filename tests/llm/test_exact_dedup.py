"""Tests for exact deduplication: parity with the SQL definition and hash index invariants."""

import duckdb
import pytest

from barrelcast.llm import queries
from barrelcast.llm.definitions import EXACT_DUPLICATES_SQL
from barrelcast.llm.exact_dedup import IndexLayout, exact_duplicate_groups
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.llm.corpus import make_edge_case_rows, generate_text, make_documents_df

ROWS = [
    *make_edge_case_rows(),
    *enumerate(["TWO words", "two  words", "é", "É", "k", "K", "\u212a", "NO ID"], 150),
    *(
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 5))
        for doc_id in range(200, 400)
    ),
]


def test_sample_matches_sql_definition(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        assert_rows_equal(
            queries.exact_duplicates(spark, sample_dir),
            connection.sql(EXACT_DUPLICATES_SQL).fetchall(),
        )


@pytest.mark.parametrize(
    "layout",
    [IndexLayout(19), IndexLayout(4, key_bits=3)],
    ids=["doubling", "colliding"],
)
def test_edge_cases_match_sql_definition_without_bucket_overflow(
    spark, tmp_path, layout
):
    docs = make_documents_df(spark, ROWS)
    groups_df = exact_duplicate_groups(docs, str(tmp_path), layout).drop("document_key")
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        assert_rows_equal(groups_df, connection.sql(EXACT_DUPLICATES_SQL).fetchall())

    cells = sorted(spark.read.parquet(f"{tmp_path}/directory").collect())
    entries = spark.read.parquet(f"{tmp_path}/buckets").collect()
    global_depth = cells[0].global_depth
    assert [cell.cell for cell in cells] == list(range(2**global_depth))
    assert all(
        cells[entry.key >> (layout.key_bits - global_depth)].bucket == entry.bucket
        for entry in entries
    )
    for cell in cells:
        assert sum(other.bucket == cell.bucket for other in cells) == 2 ** (
            global_depth - cell.local_depth
        )
        assert (
            sum(entry.bucket == cell.bucket for entry in entries) <= layout.bucket_keys
        )
    if layout.key_bits == 3:
        assert min(len(entry.chain) for entry in entries) > 1
    else:
        assert len({cell.local_depth for cell in cells}) > 1
