"""Round-trip and byte-level tests for WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from barrelcast.llm import queries
from barrelcast.llm.definitions import ARCHIVED_PAGES_SQL
from barrelcast.llm.file_sets import FileSizeLimits, read_manifest
from barrelcast.llm.warc import read_archives, write_archives
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.files import Folder
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.llm.corpus import make_edge_case_rows, generate_text

SIZES = FileSizeLimits(range_bytes=25_000, file_bytes=5000)
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
PAGES = [
    *((page_id, None, html) for page_id, html in make_edge_case_rows()),
    *(
        (page_id, "https://example.org/", "é" * 500)
        for page_id in (None, *range(200, 230), 229, 205)
    ),
    *((page_id, "", "x" * 999) for page_id in (300, 301)),
    (
        400,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n" + generate_text(4),
    ),
]


def make_pages_df(spark, rows: list[tuple]):
    records = [dict(zip(("page_id", "url", "html"), row, strict=True)) for row in rows]
    pages_df = records_to_df(spark, records, "page_id long, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(["payload", "content", "refers_to", "_range"], F.lit("clash"))
    )


def read_warc_bytes(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archives") / "a b%20c"
    write_archives(make_pages_df(spark, PAGES), str(path), sizes=SIZES)
    return path


def test_sample_matches_reference_sql(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        assert_rows_equal(
            queries.archived_pages(spark, sample_dir),
            connection.sql(ARCHIVED_PAGES_SQL).fetchall(),
        )


def test_edge_case_pages_match_reference_sql_and_payloads_round_trip(spark, folder):
    records = read_archives(spark, str(folder)).collect()
    with duckdb.connect() as connection:
        expected = connection.register(
            "pages", make_pages_df(spark, PAGES).toArrow().select([0, 2])
        ).sql(ARCHIVED_PAGES_SQL)
        assert_rows_equal(
            [[record[name] for name in RESULT_COLUMNS] for record in records],
            expected.fetchall(),
        )
    assert {record.payload for record in records} == {
        None,
        *((html or "").encode() for _, _, html in PAGES),
    }
    expected_urls = {
        "about:blank",
        "https://example.org/",
        "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    }
    assert {record.url for record in records} == expected_urls


def test_writes_sorted_size_limited_files_with_valid_manifest_and_revisit_references(
    spark, folder
):
    contents = read_warc_bytes(folder)
    text = b"".join(map(gzip.decompress, contents.values())).decode()
    page_ids = [int(page_id) for page_id in re.findall(r"\nPage-ID: (\S+)", text)]
    assert page_ids == sorted(page_id for page_id, _, _ in PAGES if page_id is not None)
    record_ids = set(re.findall(r"WARC-Record-ID: (\S+)", text))
    assert len(record_ids) == len(PAGES)
    assert set() < set(re.findall(r"WARC-Refers-To: (\S+)", text)) < record_ids

    manifest = read_manifest(spark, str(folder)).collect()
    digests = {
        name: hashlib.sha256(content).hexdigest() for name, content in contents.items()
    }
    assert {entry.file_name: entry.sha256 for entry in manifest} == digests
    assert "part-00001-00001.warc.gz" in contents
    assert all(
        entry.n_bytes <= SIZES.file_bytes or entry.n_items == 1 for entry in manifest
    )


def test_interrupted_write_is_not_committed_and_retry_is_byte_identical(
    spark, folder, tmp_path, monkeypatch
):
    def fail_rename(*_) -> None:
        raise OSError("stopped on purpose")

    shuffled_df = make_pages_df(spark, PAGES[::-1]).repartition(3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Folder, "rename", fail_rename)
        write_archives(shuffled_df, str(tmp_path), sizes=SIZES)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archives(spark, str(tmp_path))
    write_archives(shuffled_df, str(tmp_path), sizes=SIZES)
    assert read_warc_bytes(tmp_path) == read_warc_bytes(folder)
    with pytest.raises(FileExistsError):
        write_archives(shuffled_df, str(tmp_path))


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES[:2]), str(tmp_path))
    next(tmp_path.glob("*.warc.gz")).write_bytes(b"")
    with pytest.raises(Exception, match="the manifest lists"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).isEmpty()
