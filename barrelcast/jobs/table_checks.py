"""Data quality checks to run on tables after a job has written them."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import (
    DAILY_FEATURE_COLUMNS,
    DAILY_TOTAL_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    LABEL_TABLE_COLUMNS,
    TRANSACTION_COLUMNS,
)
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.table import Table
from barrelcast.tables import Tables

_CHECKS = ("exists", "has_records", "unique_column_names", "required_columns")


def check_tables(
    required_columns_by_table: Mapping[Table, Collection[str]],
) -> DataFrame:
    """Run four checks per table and return one row per check, with its `observed` value and `passed` flag.

    Tables that declare a primary key get a fifth check, which counts the rows that violate it. A
    missing table fails all its checks but does not prevent the other tables from being checked.
    """
    results = [
        {
            "table_name": table.name,
            "check_name": check_name,
            "observed": observed,
            "passed": passed,
        }
        for table, required_columns in required_columns_by_table.items()
        for check_name, (observed, passed) in _check_table(
            table, required_columns
        ).items()
    ]
    spark = next(iter(required_columns_by_table)).spark
    return records_to_df(
        spark,
        results,
        "table_name string, check_name string, observed bigint, passed boolean",
    )


def check_prepared_tables(tables: Tables) -> DataFrame:
    """Check every layer that the preparation task writes."""
    return check_tables(
        {
            tables.bronze: TRANSACTION_COLUMNS,
            tables.silver: TRANSACTION_COLUMNS,
            tables.daily_totals: DAILY_TOTAL_COLUMNS,
            tables.daily_features: DAILY_FEATURE_COLUMNS,
            tables.features: FEATURE_TABLE_COLUMNS,
            tables.labels: LABEL_TABLE_COLUMNS,
        }
    )


def _check_table(
    table: Table, required_columns: Collection[str]
) -> dict[str, tuple[int | None, bool]]:
    if not table.exists():
        return dict.fromkeys(_CHECKS, (None, False))
    df = table.read()
    row_count, columns = df.count(), df.columns
    missing_columns = set(required_columns) - set(columns)
    results = {
        "exists": (1, True),
        "has_records": (row_count, row_count > 0),
        "unique_column_names": (
            len(columns),
            len({name.lower() for name in columns}) == len(columns),
        ),
        "required_columns": (len(missing_columns), not missing_columns),
    }
    if primary_key := table.properties.get("primary_key"):
        violation_count = row_count - _count_unique_key_rows(df, primary_key)
        results["primary_key"] = (violation_count, violation_count == 0)
    return results


def _count_unique_key_rows(df: DataFrame, key_columns: Sequence[str]) -> int:
    return (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .count()
        .filter(F.col("count") == 1)
        .count()
    )
