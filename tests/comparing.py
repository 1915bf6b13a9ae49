"""Helpers for comparing Spark results with expected rows and SQL definitions."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from barrelcast.plans.definitions import load_sql_definition

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def sorted_rows(result) -> list[tuple]:
    """Return the rows in a canonical order that tolerates small floating-point differences."""

    def sort_key(row):
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=sort_key,
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(actual, expected) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query_definition(
    name: str, data_dir: Path | str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run a query against a SQL definition, which is exposed as the CTE `result`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH result AS ({load_sql_definition(name)}) {query}"
        ).fetchall()


def mean_baseline_mae(data_dir: Path | str, split_name: str) -> float:
    """Return the MAE on one split of a baseline that always predicts the mean training label."""
    query = f"SELECT mae FROM result WHERE predictor = 'training_mean' AND split_name = '{split_name}'"
    ((mae,),) = query_definition("naive_baseline_scores", data_dir, query)
    return mae


def assert_matches_definition(
    actual: DataFrame, name: str, data_dir: Path | str
) -> None:
    """Assert that a result has the columns, types and rows of its SQL definition."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql_definition(name))
        expected_types = (
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in expected.types
        )
        assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows_equal(actual, expected.fetchall())
