"""Read and write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record.

All headers, record IDs and digests are derived from the page, so the output is byte-for-byte
deterministic. Two extension fields, `Page-ID` and `Refers-To-Page-ID`, store the source table's IDs.
"""

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.llm.documents import encode_utf8
from barrelcast.llm.file_sets import (
    Chunks,
    FileSizeLimits,
    compute_range_boundaries,
    read_file_set,
    write_file_set,
)
from barrelcast.llm.groups import with_group_aggregates
from barrelcast.llm.tasks import Rows
from barrelcast.sources.scratch import materialize, scratch_scope

RESPONSE, REVISIT = "response", "revisit"
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TYPICAL_HEADER_BYTES = 500
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    sizes: FileSizeLimits = FileSizeLimits(),
    captured_at: dt.datetime = dt.datetime(1970, 1, 1, tzinfo=dt.UTC),
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a directory of archives, ordered by page ID.

    The payload is the full UTF-8 encoded HTML, or empty if `html` is null. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes a response record
    and the others become revisit records. Rows tied on that ID are all responses, and null IDs sort
    first. Duplicate rows each get their own record. A null or empty URL is written as `NO_URL`, and
    spaces and control characters in URLs are percent-encoded. Empty input produces a manifest with no files.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.unhex(F.sha2(encode_utf8("html"), 256)).alias("content"),
        F.col("url").cast("string").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    date = captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with scratch_scope():
        digests = materialize(
            rows.select("page_id", "content", F.length("payload").alias("size"))
        )
        boundaries = compute_range_boundaries(
            digests, "page_id", F.col("size") + _TYPICAL_HEADER_BYTES, sizes.range_bytes
        )
        dedup_candidates = digests.filter(F.col("size") >= min_revisit_bytes).drop(
            "size"
        )
        revisit_markers = with_group_aggregates(
            dedup_candidates, "content", "page_id", refers_to=F.max("page_id")
        )
        # Markers have a null payload, so each sorts just before its page. Unlike a join, this shuffles payloads only once.
        write_file_set(
            rows.unionByName(
                revisit_markers.filter("NOT page_id <=> refers_to"),
                allowMissingColumns=True,
            ),
            path,
            order=["page_id", "content", "payload", "url"],
            cuts=boundaries,
            encode=partial(_encode_records, date),
            suffix=".warc.gz",
            file_bytes=sizes.file_bytes,
        )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read a committed archive directory as one row per record, failing on a length or digest mismatch.

    The columns are `page_id`, `url`, `record_type`, `refers_to` (for a revisit, the page ID of its
    response), `payload_bytes`, `payload_digest` (hex SHA-1) and `payload`. The size and digest always
    describe the full payload. `payload` is null for revisits or when `with_payloads` is False.
    """
    return read_file_set(
        spark,
        path,
        lambda stream, _: _decode_records(stream, with_payloads),
        _RECORD_SCHEMA,
    )


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(
    page_id: int | None, content_hash: bytes, duplicate_index: int = 0
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{content_hash.hex()}/{duplicate_index}').urn}>"


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(header: bytes) -> dict[str, str]:
    return dict(
        line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if line
    )


def _encode_records(date: str, rows: Rows) -> Chunks:
    for (page_id, content_hash), group in groupby(rows, itemgetter(0, 1)):
        refers_to, duplicate_index = None, 0
        for _, _, url, payload, marker_refers_to in group:
            if payload is None:
                refers_to = marker_refers_to
                continue
            fields = {
                "WARC-Type": RESPONSE if refers_to is None else REVISIT,
                "WARC-Record-ID": _make_record_id(
                    page_id, content_hash, duplicate_index
                ),
                "WARC-Date": date,
                "WARC-Target-URI": _UNSAFE_IN_URL.sub(
                    lambda match: quote(match[0]), url or NO_URL
                ),
                "Page-ID": page_id,
            }
            if refers_to is not None:
                fields["WARC-Profile"] = _REVISIT_PROFILE
                fields["WARC-Refers-To"] = _make_record_id(refers_to, content_hash)
                fields["Refers-To-Page-ID"] = refers_to
            yield _compress_record(fields, payload), 1
            duplicate_index += 1


def _compress_record(fields: dict[str, object], payload: bytes) -> bytes:
    """Serialize a record as a gzip member. Revisits keep the HTTP header, which preserves the payload length."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields)
    if fields["WARC-Type"] == RESPONSE:
        block += payload
    derived_fields = {
        "WARC-Payload-Digest": _compute_digest(payload),
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header("WARC/1.1", fields | derived_fields) + block + _BLANK_LINE,
        wbits=zlib.MAX_WBITS | 16,
    )


def _decode_records(stream: BinaryIO, with_payloads: bool) -> Rows:
    with gzip.open(stream) as archive:
        while header := archive.readline():
            while not header.endswith(_BLANK_LINE) and (line := archive.readline()):
                header += line
            fields = _parse_header(header)
            block, record_type = (
                archive.read(int(fields["Content-Length"])),
                fields["WARC-Type"],
            )
            http_header, _, payload = block.partition(_BLANK_LINE)
            digest = (
                _compute_digest(payload)
                if record_type == RESPONSE
                else fields["WARC-Payload-Digest"]
            )
            expected = (
                fields["WARC-Block-Digest"],
                fields["WARC-Payload-Digest"],
                _BLANK_LINE,
            )
            if (
                _compute_digest(block),
                digest,
                archive.read(len(_BLANK_LINE)),
            ) != expected:
                raise ValueError(
                    f"record {fields['WARC-Record-ID']} does not match its length or digests"
                )
            page_id, refers_to = (
                fields.get(name) and int(fields[name])
                for name in ("Page-ID", "Refers-To-Page-ID")
            )
            yield (
                *(page_id, fields["WARC-Target-URI"], record_type, refers_to),
                (
                    len(payload)
                    if record_type == RESPONSE
                    else int(_parse_header(http_header)["Content-Length"])
                ),
                base64.b32decode(digest.removeprefix("sha1:")).hex(),
                payload if with_payloads and record_type == RESPONSE else None,
            )
