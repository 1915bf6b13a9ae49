"""Tests for full and incremental builds of the silver and gold layers."""

import logging
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from barrelcast.operators import gold, silver
from barrelcast.plans import inputs
from tests.building import day, make_transaction, sales
from tests.comparing import assert_rows_equal


def test_deduplicate_keeps_earliest_record_with_nulls_first(spark):
    expected = [
        make_transaction("a", 1, 9.0),
        make_transaction("b", None),
        make_transaction("c", 1, None),
        make_transaction(None, 1),
        make_transaction("A", 5),
    ]
    duplicates = [
        make_transaction("a", 2),
        make_transaction("b", 1),
        make_transaction("c", 1, -1.0),
        make_transaction(None, 2),
        make_transaction("A", 5),
    ]
    assert_rows_equal(
        silver.deduplicate(sales(spark, *duplicates, *expected)), expected
    )


def test_daily_totals_match_decimal_arithmetic(spark):
    rng = random.Random(0)
    amounts = {
        day_no: [
            round(rng.uniform(-1, 1) * 10 ** rng.randrange(9), rng.choice([2, 2, 3, 6]))
            for _ in range(4)
        ]
        for day_no in range(1, 200)
    }
    amounts |= {
        200: [1.00, 1.01],
        201: [-1.00, -1.01],
        202: [1.005],
        203: [2.675],
        204: [1e18],
    }
    rows = [
        make_transaction(None, day_no, amount, amount)
        for day_no, values in amounts.items()
        for amount in values
    ]

    def aggregate_and_round(values: list[float], divisor: int) -> float:
        return float(
            (sum(Decimal(repr(value)) for value in values) / divisor).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    totals_df = gold.daily_totals(sales(spark, *rows)).select(
        "transaction_date", "total_demand", "avg_unit_price"
    )
    expected = [
        (
            day(day_no),
            aggregate_and_round(values, 1),
            aggregate_and_round(values, len(values)),
        )
        for day_no, values in amounts.items()
    ]
    assert sorted(totals_df.collect()) == expected


def test_daily_totals_ignore_nulls_and_avoid_int32_overflow(spark):
    int32_max = 2**31 - 1
    sales_df = sales(
        spark,
        make_transaction("a", 1, 2.0, None, int32_max),
        make_transaction("b", 1, None, 3.0, int32_max),
        make_transaction("c", 2, None, None, None),
    )
    totals_df = gold.daily_totals(sales_df).select(
        "total_demand", "avg_unit_price", "total_inventory"
    )
    assert_rows_equal(totals_df, [(2.0, 3.0, 2 * int32_max), (None, None, None)])


def test_lags_use_row_offsets_and_week_starts_on_sunday(spark):
    day_nos = [1, 2, 3, 4, 5, 6, 20, 21]
    sales_df = sales(
        spark,
        *(make_transaction(None, day_no, float(day_no)) for day_no in day_nos),
        make_transaction(None, 19, city="Bergen")
    )
    features_df = gold.daily_features(gold.daily_totals(sales_df)).filter(
        F.col("transaction_date") >= day(20)
    )
    result_df = features_df.select(
        "day_of_week", "month", "demand_lag_1", "demand_lag_7", "moving_avg_7"
    )
    assert_rows_equal(result_df, [(7, 1, 6.0, None, 5.86), (1, 1, 20.0, 1.0, 8.71)])
