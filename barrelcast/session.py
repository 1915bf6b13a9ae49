"""Spark session setup and concurrent job submission."""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Joins on potentially hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods over 8000 bytes, which codegen would exceed when parsing wide CSVs.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column expression slows down planning for each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("barrelcast").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_heap_mb(spark: SparkSession) -> int:
    """Return the driver JVM's maximum heap size in MiB, regardless of how it was configured."""
    return spark._jvm.Runtime.getRuntime().maxMemory() // 2**20


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark config defaults for keys that the user has not set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T], width: int
) -> list[R]:
    """Apply `action` to each item using up to `width` threads and return the results in input order.

    Spark jobs inherit the caller's job group and scheduler pool, so they are cancelled along with the caller's jobs.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run a few independent actions concurrently, so that straggler tasks do not leave the cluster idle."""
    return map_concurrently(spark, operator.call, actions, len(actions))
