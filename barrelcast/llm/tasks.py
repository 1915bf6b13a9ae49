"""Run Python in Spark tasks with bounded memory, and materialize the results of multi-step operators."""

import functools
import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barrelcast.session import default_settings
from barrelcast.sources.scratch import scratch_folder, scratch_scope

type Rows = Iterator[tuple]

_INPUT_BATCH_ROWS = 512
_OUTPUT_BATCH_BYTES = 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_package = weakref.WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Ship this library's source to the executors once per application, so it need not be installed there."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package.rglob("*.py")):
            archive.writestr(
                path.relative_to(package.parent).as_posix(), path.read_bytes()
            )
    # Executors that start later fetch the file too, so it must outlive any scratch scope of the caller.
    folder = Context().run(scratch_folder, spark)
    filename = f"{package.name}-tasks.zip"
    folder.publish_bytes(filename, buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{filename}")
    _contexts_with_package.add(context)


def batched_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches or exceeds `limit`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _estimate_row_bytes(row: tuple) -> int:
    return 8 * len(row) + sum(
        len(value) for value in row if isinstance(value, (bytes, str, np.ndarray))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _INPUT_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _INPUT_BATCH_ROWS).columns
                ),
                strict=True,
            )


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform` as tuples, in order, using Arrow for input and output."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in batched_by_size(
            transform(_iter_rows(batches)), _estimate_row_bytes, _OUTPUT_BATCH_BYTES
        ):
            columns = zip(
                zip(*output_rows, strict=True), arrow_schema.types, strict=True
            )
            yield pa.record_batch(
                [pa.array(values, data_type) for values, data_type in columns],
                schema=arrow_schema,
            )

    return df.mapInArrow(transform_batches, spark_schema)


def stored_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame operator to run eagerly and keep only its result on shared storage.

    Each step of such an operator materializes a table, so its shuffle files can be deleted as soon as
    the step finishes. The intermediate tables are deleted once the result is written.
    """

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = scratch_folder(spark).path_of("rows")
        with scratch_scope(), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = operator(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
