"""Write rows as a sorted, deterministic set of binary files with an atomic commit.

Rows are range-partitioned by id using exact cumulative sizes, so the output depends only on the
data, not on input partitioning or sampling. Each task writes its files under temporary names and
renames them on completion. Retries write the same bytes to the same names, so executor loss is
safe. The manifest is renamed into place last, and readers open only the files it lists.

Tasks access the folder through `pyarrow.fs`: a mounted path, HDFS, S3, GCS or Azure.
"""

import hashlib
import io
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelcast.llm.groups import find_range_index, with_offsets
from barrelcast.llm.tasks import Rows, map_rows
from barrelcast.sources.files import Folder
from barrelcast.sources.scratch import materialize, scratch_scope

type Chunks = Iterator[tuple[bytes, int]]
"""(content, item count) pairs. A chunk must not be split across files."""

MANIFEST_NAME = "manifest"
MAX_RANGES = 2**16
"""Maximum number of ranges, which bounds the boundary list. Ranges are widened as needed to stay within it."""

_MANIFEST_SCHEMA = "file_name string, n_bytes long, n_items long, sha256 string"


@dataclass(frozen=True)
class FileSizeLimits:
    """Target input size per task, and the compressed size at which output rolls over to a new file."""

    range_bytes: int = 24 * 2**20
    file_bytes: int = 128 * 2**20


def compute_range_boundaries(
    input_df: DataFrame, key: str, size: Column, range_bytes: int
) -> list[int]:
    """Return the starting value of the integer `key` for each range after the first. Equal keys share a range."""
    with scratch_scope():
        sizes_df = materialize(
            input_df.groupBy(F.col(key).alias("key")).agg(F.sum(size).alias("size"))
        )
        (total_bytes,) = sizes_df.agg(F.sum("size")).first()
        target_bytes = max(range_bytes, math.ceil((total_bytes or 0) / MAX_RANGES))
        offsets_df = with_offsets(sizes_df, F.col("size"), ["key"]).filter(
            F.col("offset") >= target_bytes
        )
        boundaries_df = offsets_df.groupBy(F.floor(F.col("offset") / target_bytes)).agg(
            F.min("key")
        )
        return sorted(boundary for _, boundary in boundaries_df.collect())


def write_file_set(
    input_df: DataFrame,
    path: str,
    *,
    order: Sequence[str],
    cuts: Sequence[int],
    encode: Callable[[Rows], Chunks],
    suffix: str,
    file_bytes: int,
) -> None:
    """Range-partition on the first sort column using `cuts` as boundaries, then sort, encode and commit the files.

    Output rolls over to a new file before it would exceed `file_bytes`; an oversized chunk is written
    to its own file. Raises `FileExistsError` if the folder already contains a committed file set.
    """
    folder = Folder(input_df.sparkSession, path)
    if folder.contains(MANIFEST_NAME):
        raise FileExistsError(f"{path} already holds a committed set of files")
    folder.create()
    uri = folder.uri

    def write_range(partition_rows: Rows) -> Rows:
        if first_row := next(partition_rows, None):
            chunks = encode(row[1:] for row in chain([first_row], partition_rows))
            yield from _write_rolling_files(
                uri, f"part-{first_row[0]:05d}", suffix, chunks, file_bytes
            )

    indexed_df = input_df.select(
        find_range_index(F.col(order[0]), cuts).alias("_range"), "*"
    )
    sorted_df = indexed_df.repartitionById(
        len(cuts) + 1, "_range"
    ).sortWithinPartitions(*order)
    temp_name = f".draft-{uuid.uuid4().hex}"
    map_rows(sorted_df, write_range, _MANIFEST_SCHEMA).repartition(1).write.json(
        folder.path_of(temp_name)
    )
    folder.rename(temp_name, MANIFEST_NAME)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name`, `n_bytes`, `n_items` and `sha256` for each committed file. File names sort in row order."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        Folder(spark, path).path_of(MANIFEST_NAME), mode="FAILFAST"
    )


def read_file_set(
    spark: SparkSession, path: str, decode: Callable[[BinaryIO, int], Rows], schema: str
) -> DataFrame:
    """Read one committed file per task, calling `decode` with its stream and the item count of all preceding files."""
    manifest_df = read_manifest(spark, path)
    uri = Folder(spark, path).uri

    def read_files(files: Rows) -> Rows:
        file_system, base_path = _resolve_file_system(uri)
        for _, name, n_bytes, item_offset in files:
            with file_system.open_input_file(f"{base_path}/{name}") as file:
                if file.size() != n_bytes:
                    raise ValueError(
                        f"{name} has {file.size()} bytes, but the manifest lists {n_bytes}"
                    )
                yield from decode(io.BufferedReader(file, 2**20), item_offset)

    file_window = Window.orderBy("file_name")
    files_df = manifest_df.select(
        (F.row_number().over(file_window) - 1).alias("file_no"),
        "file_name",
        "n_bytes",
        (F.sum("n_items").over(file_window) - F.col("n_items")).alias("items_before"),
    )
    return map_rows(
        files_df.repartitionById(max(manifest_df.count(), 1), "file_no"),
        read_files,
        schema,
    )


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a file system and path. Hadoop leaves local paths unescaped and uses `s3a` for S3."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_rolling_files(
    uri: str, stem: str, suffix: str, chunks: Chunks, file_bytes: int
) -> Rows:
    """Write chunks to numbered files and yield a manifest entry for each file."""
    file_system, base_path = _resolve_file_system(uri)
    file_index, chunk = 0, next(chunks, None)
    while chunk:
        name = f"{stem}-{file_index:05d}{suffix}"
        temp_path = f"{base_path}/.draft-{uuid.uuid4().hex}"
        n_bytes, n_items, digest = 0, 0, hashlib.sha256()
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            while chunk and (not n_bytes or n_bytes + len(chunk[0]) <= file_bytes):
                content, count = chunk
                file.write(content)
                digest.update(content)
                n_bytes, n_items, chunk = (
                    n_bytes + len(content),
                    n_items + count,
                    next(chunks, None),
                )
        file_system.move(temp_path, f"{base_path}/{name}")
        yield name, n_bytes, n_items, digest.hexdigest()
        file_index += 1
