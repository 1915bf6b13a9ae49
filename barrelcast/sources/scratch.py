"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barrelcast.sources.files import Folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # Local mode runs on a single machine, so all tasks share the system temp directory.
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> Folder:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application or `scratch_scope`."""
    folder, cleanup = Folder(spark, _checkpoint_root(spark)).create_temporary(
        "barrelcast"
    )
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to a scratch folder as Parquet and read it back.

    Besides truncating the lineage, this enables column pruning downstream and provides the size
    statistics that Spark uses to decide whether to broadcast the result.
    """
    spark = df.sparkSession
    path = scratch_folder(spark).path_of("rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
