"""Tests for chronological dataset splits and their encoding."""

import random

import pytest
from barrelcast.operators import ranking
from barrelcast.operators.splits import (
    TESTING,
    TRAINING,
    VALIDATION,
    filter_splits,
    split_by_time,
)
from barrelcast.plans import inputs
from tests.building import day
from tests.comparing import assert_rows_equal

SERIES_SCHEMA = "product_name string, destination_city string"


def random_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    column_choices = (
        [None, day(1), day(2), day(3)],
        [None, "a", "b", "Ａ", "\U0001f6e2"],
        [None, 1.0, 2.0],
    )
    return [tuple(map(rng.choice, column_choices)) for _ in range(count)]


CASES = {
    "no rows": [],
    "one row": random_rows(1),
    "two rows": random_rows(2),
    "seven rows": random_rows(7),
    "many ties": random_rows(400),
    "one day": [(day(1), key, label) for _, key, label in random_rows(30)],
    "one row repeated": [(day(1), "a", 1.0)] * 25,
    "only nulls": [(None, None, None)] * 10,
}


def assert_split_matches_full_sort(spark, rows: list[tuple]) -> None:
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    train_val_count = len(rows) * 8 // 10
    train_count = train_val_count * 8 // 10
    split_names = (
        [TRAINING] * train_count
        + [VALIDATION] * (train_val_count - train_count)
        + [TESTING] * (len(rows) - train_val_count)
    )
    df = spark.createDataFrame(
        rows, "transaction_date date, feature_uid string, total_demand double"
    )
    assert_rows_equal(
        split_by_time(df),
        [(*row, name) for row, name in zip(sorted_rows, split_names, strict=True)],
    )


@pytest.mark.parametrize("case", CASES)
def test_split_matches_full_sort(spark, case):
    assert_split_matches_full_sort(spark, CASES[case])


@pytest.mark.parametrize("case", ["many ties", "one row repeated"])
def test_split_matches_full_sort_when_day_exceeds_single_task_row_limit(
    spark, monkeypatch, case
):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 2)
    assert_split_matches_full_sort(spark, CASES[case])
