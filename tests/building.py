"""Helpers for building small test inputs and injecting write failures."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barrelcast.columns import TRANSACTION_SCHEMA
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.warehouse import WarehouseTable


def day(day_no: int) -> dt.date:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return dt.date(2023, 12, 31) + dt.timedelta(days=day_no)


def make_transaction(
    transaction_id,
    day_no,
    quantity=1.0,
    price=1.0,
    stock=1,
    product="Diesel",
    city="Oslo",
) -> tuple:
    """Build a transaction row."""
    return transaction_id, day_no and day(day_no), product, city, quantity, price, stock


def sales(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame from transaction rows."""
    return make_df(spark, TRANSACTION_SCHEMA, *rows)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame from tuples, filling missing trailing fields with null."""
    columns = StructType.fromDDL(schema).names
    return records_to_df(
        spark, [dict(zip(columns, row, strict=False)) for row in rows], schema
    ).coalesce(2)


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Inject a failure just before a new version of the table is published, and assert that the block raises."""
    original_publish = WarehouseTable._publish

    def publish_or_fail(table: WarehouseTable, *args) -> None:
        if table.name == table_name:
            raise OSError("stopped on purpose")
        original_publish(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(WarehouseTable, "_publish", publish_or_fail)
        yield
