"""Read CSV deliveries as headers and data lines.

Files in the same delivery have different headers, and Spark's CSV reader would apply the first
header it finds to all of them by position. Instead, each file's header is read separately, the
files are scanned once as text using normal input splits, and each line is later
matched to its own file's header.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.files import read_first_lines
from barrelcast.sources.scratch import materialize

_LINES_PER_CHUNK = 250_000
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Delivery:
    """The headers and data lines of a set of CSV files; `file_key` is the join key between the two DataFrames."""

    headers: DataFrame
    """`file_key`, `file_name` and `line_text` of each file's first line."""

    body: DataFrame
    """`file_key`, `line_no` and `line_text` of all remaining lines. `line_no` is null unless read from an archive."""

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read all files in a folder recursively."""
        listing = _list_files(
            spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        )
        return cls._of_files(
            listing.collect(), spark.read.text(folder, recursiveFileLookup=True)
        )

    @classmethod
    def from_listing(cls, listing: DataFrame) -> Self:
        """Read the files listed in a micro-batch from `stream_files`."""
        files = listing.collect()
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path) for file in files]
        return cls._of_files(files, listing.sparkSession.read.text(escaped_paths))

    @classmethod
    def _of_files(cls, files: Sequence[Row], text_df: DataFrame) -> Self:
        spark = text_df.sparkSession
        header_lines = read_first_lines(spark, [file.path for file in files])
        header_records = [
            {"uri": file.uri, "line_text": line}
            for file, line in zip(files, header_lines, strict=True)
        ]
        headers = records_to_df(
            spark, header_records, "uri string, line_text string"
        ).dropna()
        file_name = _original_file_name(F.col("uri")).alias("file_name")
        return cls(
            headers.select(F.xxhash64("uri").alias("file_key"), file_name, "line_text"),
            _skip_headers(text_df),
        )

    @classmethod
    def from_archive(cls, lines: DataFrame) -> Self:
        """Load a delivery from an archive table with `file_name`, `line_no` and `line_text` columns."""
        keyed_lines = lines.withColumn("file_key", F.col("file_name"))
        headers = materialize(
            keyed_lines.filter("line_no = 1").select(
                "file_key", "file_name", "line_text"
            )
        )
        return cls(
            headers,
            keyed_lines.filter("line_no > 1").select(
                "file_key", "line_no", "line_text"
            ),
        )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the paths of files arriving in a folder or its subfolders. Files must be complete when they appear."""
    return _list_files(
        spark.readStream.load(
            folder, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup=True
        )
    )


def restore_files(
    lines: DataFrame,
    folder: str,
    subfolders: tuple[str, ...] = (),
    lines_per_chunk: int = _LINES_PER_CHUNK,
) -> None:
    """Restore an archived delivery as CSV files under `file_name=<name>` folders.

    Large files are split into chunks that each repeat the header, so no single task has to write the whole file.
    `subfolders` lists additional partition columns, which must be constant within each file.
    """
    partition_columns = [*subfolders, "file_name", "piece"]
    chunked_lines = lines.withColumn(
        "piece", F.floor((F.col("line_no") - 1) / lines_per_chunk)
    )
    headerless_chunks = (
        chunked_lines.filter(F.col("line_no") > lines_per_chunk)
        .select("file_name", "piece")
        .distinct()
    )
    repeated_headers = lines.filter(F.col("line_no") == 1).join(
        headerless_chunks, "file_name"
    )
    (
        chunked_lines.unionByName(repeated_headers)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(folder)
    )


def _list_files(binary_files: DataFrame) -> DataFrame:
    """List the paths and URIs of a `binaryFile` source. Files are not opened because `content` is not selected."""
    return binary_files.select("path", F.col("_metadata.file_path").alias("uri"))


def _skip_headers(text_df: DataFrame) -> DataFrame:
    """Drop each file's first line. Uses Arrow because SQL would need a sort to tell it from a repeated header."""

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_file_keys = set()
        for batch in batches:
            first_block_indices = np.flatnonzero(batch["block_start"].to_numpy() == 0)
            file_keys, first_occurrences = np.unique(
                batch["file_key"].to_numpy()[first_block_indices], return_index=True
            )
            keep_mask = np.ones(batch.num_rows, bool)
            keep_mask[first_block_indices[first_occurrences]] = [
                key in seen_file_keys for key in file_keys
            ]
            seen_file_keys.update(file_keys)
            yield batch.select(["file_key", "value"]).filter(keep_mask)

    file_key = F.xxhash64("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    lines_with_metadata = text_df.select(
        file_key.alias("file_key"), block_start.alias("block_start"), "value"
    )
    lines = lines_with_metadata.mapInArrow(
        drop_first_lines, "file_key bigint, value string"
    )
    return lines.select(
        "file_key",
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _original_file_name(uri: Column) -> Column:
    """Return the file's base name, or the original file name for a chunk written by `restore_files`."""
    path = _percent_decode(uri)
    partition_value = F.nullif(
        F.regexp_extract(path, r"/file_name=([^/]+)/piece=\d+/[^/]+$", 1), F.lit("")
    )
    return F.coalesce(
        _percent_decode(partition_value), F.substring_index(path, "/", -1)
    )
