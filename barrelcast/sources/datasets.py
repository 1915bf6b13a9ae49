"""Helpers for reading Parquet datasets and creating small in-memory DataFrames."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barrelcast.functions.dates import as_utc
from barrelcast.functions.names import exact_column


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, converting timestamp columns to `timestamp_ntz` in UTC."""
    return with_utc_timestamps(spark.read.parquet(path))


def stream_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Parquet files from a folder. At least one file must already exist for schema inference."""
    schema = spark.read.parquet(folder, recursiveFileLookup=True).schema
    return with_utc_timestamps(
        spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)
    )


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Convert `timestamp` columns to `timestamp_ntz` in UTC, so results do not depend on the session time zone."""
    utc_columns = {
        name: as_utc(exact_column(name))
        for name, data_type in df.dtypes
        if data_type == "timestamp"
    }
    return df.withColumns(utc_columns) if utc_columns else df


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of records, such as run metrics. Missing fields become null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
