"""Tests for daily demand reports and features, with hand-computed results for nulls, ties and boundary cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barrelcast.columns import SERIES_KEY, TRANSACTION_SCHEMA
from barrelcast.operators import (
    gold,
    patterns,
    planning,
    quality,
    series_features,
    smoothing,
)
from tests.building import day, make_df, make_transaction, sales
from tests.comparing import assert_rows_equal

DAILY_SCHEMA = """
    transaction_date date, product_name string, destination_city string,
    total_demand double, avg_unit_price double, total_inventory bigint
"""
RECORDS_SCHEMA = f"{TRANSACTION_SCHEMA}, ingestion_timestamp timestamp_ntz"


def make_daily_df(spark, **demand_by_city: dict[int, float] | list[float]):
    """Build one Diesel series per city from a {day number: demand} dict or a list starting on day 1."""
    rows = []
    for city, demands in demand_by_city.items():
        daily_demands = (
            demands.items() if isinstance(demands, dict) else enumerate(demands, 1)
        )
        rows += [
            (day(day_no), "Diesel", city, float(demand))
            for day_no, demand in daily_demands
        ]
    return make_df(spark, DAILY_SCHEMA, *rows)


def make_oslo_series_df(spark, *rows: tuple):
    """Build a single Diesel/Oslo series from (day number, demand, price, inventory) tuples."""
    return make_df(
        spark,
        DAILY_SCHEMA,
        *((day(day_no), "Diesel", "Oslo", *values) for day_no, *values in rows),
    )


def with_ingestion_timestamp(
    record: tuple, day_no: int, time: dt.time = dt.time(12)
) -> tuple:
    return *record, dt.datetime.combine(day(day_no), time)


def test_autocorrelation_is_null_for_zero_variance_and_requires_three_pairs(spark):
    daily_df = make_daily_df(
        spark,
        flat=[5] * 8,
        step=[5, 5, 5, 9],
        zigzag=[1, 3, 1, 3, 1],
        gaps={1: 1, 2: 2, 3: 4, 9: 8},
    )
    result_df = patterns.compute_autocorrelation(daily_df, max_lag_days=2).drop(
        "product_name"
    )
    zero_variance_rows = [
        ("flat", 1, 7, None),
        ("flat", 2, 6, None),
        ("step", 1, 3, None),
    ]
    assert_rows_equal(
        result_df, [*zero_variance_rows, ("zigzag", 1, 4, -1.0), ("zigzag", 2, 3, 1.0)]
    )


def test_seasonal_index_requires_positive_total_demand(spark):
    daily_df = make_daily_df(
        spark, Oslo={1: 1, 8: 3, 7: 8}, Bergen={1: 0.1, 8: 0.2, 15: -0.3}
    )
    result_df = (
        patterns.seasonal_indexes(daily_df)
        .filter("season_kind = 'day_of_week'")
        .drop("product_name", "season_kind")
    )
    assert_rows_equal(
        result_df,
        [
            ("Oslo", 2, 2, 2.0, 0.5),
            ("Oslo", 1, 1, 8.0, 2.0),
            ("Bergen", 2, 3, 0.0, None),
        ],
    )


def test_series_are_classified_using_positive_demand_days(spark):
    sparse_series = {"intermittent": {1: 4, 4: 4}, "lumpy": {1: 1, 3: 9}}
    daily_df = make_daily_df(
        spark,
        single=[5, 0, -1],
        smooth=[4, 6],
        erratic=[1, 9],
        none=[0],
        **sparse_series,
    )
    result_df = patterns.profile_series(daily_df).filter("pattern = destination_city")
    dense_profiles = [
        ("single", None, None),
        ("smooth", 1.0, 0.04),
        ("erratic", 1.0, 0.64),
    ]
    expected = [*dense_profiles, ("intermittent", 3.0, 0.0), ("lumpy", 2.0, 0.64)]
    assert_rows_equal(
        result_df.select("pattern", "mean_interval", "cv_squared"), expected
    )


def test_anomaly_detection_requires_seven_prior_rows_with_nonzero_variance(spark):
    baseline = [9, 11, 9, 11, 9, 11, 10]
    unflagged_series = {
        "near": [*baseline, 12.9],
        "new": [*baseline[:6], 99],
        "flat": [5] * 7 + [99],
    }
    daily_df = make_daily_df(
        spark, high=[*baseline, 14], low=[*baseline, 6], **unflagged_series
    )
    result_df = patterns.detect_anomalies(daily_df).select(
        "destination_city", "baseline_mean", "baseline_std", "z_score"
    )
    assert_rows_equal(result_df, [("high", 10.0, 1.0, 4.0), ("low", 10.0, 1.0, -4.0)])


def test_selects_smallest_smoothing_factor_on_ties(spark):
    forecast_df = smoothing.forecast_with_weekday_smoothing(
        make_daily_df(spark, tie=[10, 20], jump=[10, 20, 20], one={2: 5})
    )
    result_df = forecast_df.filter(F.col("forecast_date") == day(9)).drop(
        "product_name", "forecast_date"
    )
    assert_rows_equal(
        result_df,
        [("tie", 0.1, 100.0, 12.0), ("jump", 0.9, 101.0, 20.9), ("one", 0.1, 0.0, 5.0)],
    )


def test_intermittent_forecast_smooths_sizes_and_intervals_separately(spark):
    result_df = smoothing.forecast_intermittent_demand(
        make_daily_df(spark, Oslo={1: 10, 3: 0, 12: 20}, Bergen=[4], Turku=[-1])
    )
    assert_rows_equal(
        result_df.drop("product_name"),
        [("Oslo", 2, 11.0, 2.0, 5.5), ("Bergen", 1, 4.0, 1.0, 4.0)],
    )


def test_calendar_features_use_day_offsets_and_leak_free_features_exclude_current_row(
    spark,
):
    daily_df = make_daily_df(spark, Oslo={1: 2, 2: 1.00, 8: 1.01})
    calendar_df = series_features.build_calendar_day_features(daily_df).drop(
        "transaction_date", *SERIES_KEY
    )
    assert_rows_equal(
        calendar_df,
        [
            (2.0, None, None, 1, 2.0),
            (1.0, 2.0, None, 2, 1.5),
            (1.01, None, 2.0, 2, 1.01),
        ],
    )
    leak_free_df = series_features.build_leak_free_features(daily_df).select(
        "prior_avg_7", "prior_weekday_avg", "prior_max_28"
    )
    assert_rows_equal(
        leak_free_df, [(None, None, None), (2.0, None, 2.0), (1.5, 2.0, 2.0)]
    )


def test_fill_gaps_forward_fills_price_and_inventory(spark):
    filled_df = series_features.fill_gaps(
        make_oslo_series_df(spark, (1, 4.0, None, 7), (3, 5.0, 2.0, None))
    ).drop(*SERIES_KEY)
    assert_rows_equal(
        filled_df,
        [
            (day(1), 4.0, None, 7, False),
            (day(2), 0.0, None, 7, True),
            (day(3), 5.0, 2.0, 7, False),
        ],
    )


def test_next_day_features_target_day_after_global_max_date(spark):
    features_df = series_features.next_day_features(
        make_daily_df(spark, Oslo=[1, 2, 3, 4, 5, 6, 7, 8], Bergen=[1, 4])
    )
    result_df = features_df.select(
        "last_date",
        "forecast_date",
        "day_of_week",
        "demand_lag_1",
        "demand_lag_7",
        "moving_avg_7",
    )
    assert_rows_equal(
        result_df,
        [(day(8), day(9), 3, 8.0, 2.0, 5.0), (day(2), day(9), 3, 4.0, 0.0, 2.5)],
    )


def test_point_in_time_join_matches_only_prior_dates_and_non_null_keys(spark):
    null_key_rows = [
        make_transaction("undated", None, 9.0),
        make_transaction("x", 1, city=None),
        make_transaction("y", 2, city=None),
    ]
    sales_df = sales(
        spark,
        make_transaction("a", 1, 2.0),
        make_transaction("b", 5),
        make_transaction("c", 5),
        *null_key_rows,
    )
    result_df = series_features.join_point_in_time_features(
        sales_df, gold.daily_features(gold.daily_totals(sales_df))
    )
    expected = [
        ("b", day(1), 2.0),
        ("c", day(1), 2.0),
        *((txn_id, None, None) for txn_id in ("a", "undated", "x", "y")),
    ]
    assert_rows_equal(
        result_df.select("transaction_id", "feature_date", "last_demand"), expected
    )


def test_rollup_preserves_revenue_precision_and_distinguishes_null_keys_from_totals(
    spark,
):
    large_value_rows = [
        make_transaction("a", 1, 10000000.01, 70.01, city=None),
        make_transaction("b", 1, -10000000.00, 70.01, city=None),
    ]
    high_precision_rows = [
        make_transaction("c", 1, -0.123456789, 1000.000000001),
        make_transaction("d", 1, 123.456789, 1.0),
        make_transaction("e", 1, 1e20, None),
    ]
    rollup_df = planning.build_demand_rollup(
        sales(
            spark,
            *large_value_rows,
            *high_precision_rows,
            make_transaction("f", 1, 2.0, None, city="Turku"),
        )
    )
    result_df = rollup_df.filter("rollup_level >= 6").select(
        "rollup_level", "destination_city", "transactions", "revenue_usd"
    )
    expected = {
        (6, None, 2, 0.7001),
        (6, "Oslo", 3, -1.23456789e-10),
        (6, "Turku", 1, None),
    }
    assert set(map(tuple, result_df.collect())) == {
        *expected,
        (7, None, 6, 0.700099999876543211),
    }


def test_shortage_ends_on_sufficient_or_null_inventory_but_spans_date_gaps(spark):
    inventory_by_day = {1: 4, 5: 2, 6: 5, 7: 0, 8: None, 9: 3}
    daily_df = make_oslo_series_df(
        spark,
        *(
            (day_no, 5.0, None, inventory)
            for day_no, inventory in inventory_by_day.items()
        ),
    )
    expected = [
        (day(1), day(5), 2, 4.0, False),
        (day(7), day(7), 1, 5.0, False),
        (day(9), day(9), 1, 2.0, True),
    ]
    assert_rows_equal(
        planning.find_shortage_episodes(daily_df).drop(*SERIES_KEY), expected
    )


def test_inventory_cover_excludes_negative_inventory_and_zero_demand_days(spark):
    daily_df = make_oslo_series_df(
        spark,
        (1, 2.0, None, 0),
        (2, 2.0, None, 6),
        (3, 2.0, None, -1),
        (4, 0.0, None, 6),
        (5, 2.0),
    )
    cover_df = planning.compute_inventory_cover(
        daily_df.withColumnRenamed("total_demand", "moving_avg_7")
    )
    assert_rows_equal(cover_df.drop(*SERIES_KEY), [(day(1), 2, 0.0, 1.5, 3.0)])


def test_elasticity_controls_for_city_and_requires_price_variation(spark):
    diesel_rows = [
        ("Oslo", 8.0, 1.0),
        ("Oslo", 2.0, 2.0),
        ("Oslo", 0.0, 3.0),
        ("Bergen", 900.0, 50.0),
    ]
    rows = [(day(1), "Diesel", *row) for row in diesel_rows] + [
        (day(1), "Petrol", "Oslo", demand, 0.1) for demand in (1.0, 2.0)
    ]
    assert_rows_equal(
        planning.estimate_price_elasticity(make_df(spark, DAILY_SCHEMA, *rows)),
        [("Diesel", 3, 2, -2.0), ("Petrol", 2, 1, None)],
    )


def test_canonical_spelling_is_most_frequent_with_ties_broken_by_sort_order(spark):
    cities = [
        "New York",
        "new_york ",
        "new_york ",
        "Malm\u00f6",
        "Malmo\u0308",
        "Oslo",
        None,
    ]
    variants_df = quality.find_name_variants(
        sales(spark, *(make_transaction(None, 1, city=city) for city in cities))
    )
    canonical_spellings = dict.fromkeys(cities[:2], "new_york ") | dict.fromkeys(
        cities[3:5], "Malmo\u0308"
    )
    assert_rows_equal(
        variants_df.select("spelling", "usual_spelling"), canonical_spellings.items()
    )
