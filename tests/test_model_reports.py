"""Tests for forecast, feature and feature store reports, using hand-computed null, tie and boundary cases."""

import datetime as dt
import math

from pyspark.sql import functions as F

from barrelcast.columns import MODEL_FEATURE_TYPES
from barrelcast.models.scoring import CONTRIBUTION_COLUMNS, Forest, Scorer
from barrelcast.operators import diagnostics, evaluation, feature_store
from barrelcast.sources.datasets import records_to_df
from tests.building import day, make_df
from tests.comparing import assert_rows_equal

PREDICTIONS_SCHEMA = """
    run_id string, feature_uid string, total_demand double, predicted_demand double, destination_city string,
    transaction_date date, product_name string
"""
ENCODER_SCHEMA = "input_index int, source_column string, category string"


def make_scored_df(spark, *rows: tuple):
    return make_df(spark, PREDICTIONS_SCHEMA, *rows).withColumn(
        "error", F.expr("predicted_demand - total_demand")
    )


def make_inputs_df(spark, *records: dict):
    feature_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MODEL_FEATURE_TYPES.items()
    )
    return records_to_df(
        spark, records, f"{feature_schema}, total_demand double, split_name string"
    ).coalesce(2)


def test_forecast_errors_use_latest_forecast_per_key_only_if_labeled(spark):
    early = dt.datetime(2024, 1, 1)
    late = dt.datetime(2024, 1, 2)
    forecast_log_df = make_df(
        spark,
        "forecast_id bigint, feature_uid string, scored_at timestamp_ntz, total_demand double",
        *[
            (9, "a", early, 1.0),
            (1, "a", late, 1.0),
            (2, "a", late, 1.0),
            (2, "a", late, 1.0),
        ],
        *[(3, "b", early, 1.0), (4, "b", late, None), (5, None, late, 1.0)],
    ).withColumns({"run_id": F.lit("run"), "predicted_demand": F.lit(3.0)})
    assert_rows_equal(
        evaluation.compute_forecast_errors(forecast_log_df).select(
            "forecast_id", "error"
        ),
        [(2, 2.0)],
    )


def test_r2_is_null_when_variance_is_zero(spark):
    scored_df = make_scored_df(
        spark,
        ("a", "x", 1.0, 2.0),
        ("a", "y", 5.0, 2.0),
        ("b", "x", 0.1, 1.1),
        ("b", "y", 0.1, -0.9),
    )
    expected = [
        ("a", 2, 2.0, 5.0, 5**0.5, -0.25, None),
        ("b", 2, 1.0, 1.0, 1.0, None, 0.0),
    ]
    assert_rows_equal(evaluation.compute_metrics_by_run(scored_df), expected)


def test_series_error_rank_breaks_ties_by_name_with_nulls_first(spark):
    oslo_rows = [("a", "x", 4.0, 5.0, "Oslo"), ("a", "y", -2.0, -4.0, "Oslo")]
    rows = [*oslo_rows, ("a", "z", 0.0, 3.0), ("a", "w", 1.0, 5.0, "Turku")]
    result_df = evaluation.compute_error_by_series(make_scored_df(spark, *rows)).drop(
        "run_id", "product_name", "scored_rows"
    )
    tied_rows = [(None, 3.0, 3.0, 0.0, None, 2), ("Oslo", 1.5, 1.0, 2.0, 0.5, 3)]
    assert_rows_equal(result_df, [("Turku", 4.0, 4.0, 0.0, 4.0, 1), *tied_rows])


def test_tracking_signal_flags_bias_only_above_limit(spark):
    scored_df = make_scored_df(
        spark,
        *(
            ("a", "x", 1.0, 1.0 + error, "Oslo", day(i))
            for i, error in enumerate([0, 2, 2, -4])
        ),
    )
    signals_df = evaluation.tracking_signal(scored_df, limit=2).orderBy(
        "transaction_date"
    )
    expected = [(None, False), (2.0, False), (3.0, True), (0.0, False)]
    assert signals_df.select("tracking_signal", "is_biased").collect() == expected


def test_pairwise_comparison_uses_shared_keys_and_excludes_ties_from_wins(spark):
    run_a_rows = [("a", "x", 1.0, 2.0), ("a", "y", 1.0, 2.0), ("a", "z", 1.0, 99.0)]
    scored_df = make_scored_df(
        spark,
        *run_a_rows,
        ("b", "x", 1.0, 0.0),
        ("b", "y", 1.0, 4.0),
        ("c", "w", 1.0, 1.0),
    )
    assert_rows_equal(
        evaluation.compare_runs_pairwise(scored_df), [("a", "b", 2, 1.0, 2.0, 1, 0)]
    )


def test_baseline_metrics_skip_rows_with_null_baseline_or_label(spark):
    df = make_df(
        spark,
        "split_name string, total_demand double, moving_avg_7 double, demand_lag_1 double, demand_lag_7 double",
        *[
            ("training", 2.0),
            ("training", None),
            ("validation", 1.0, 2.0),
            ("validation", 5.0),
            ("testing", None, 1.0),
        ],
    )
    result_df = evaluation.compute_baseline_metrics(df)
    assert result_df.count() == 8
    expected = [
        ("validation", "moving_avg_7", 1, 1.0, 1.0, None),
        ("validation", "training_mean", 2, 2.0, 5.0, -0.25),
    ]
    assert_rows_equal(result_df.filter("scored_rows > 0"), expected)


def test_per_series_prediction_interval_requires_nine_residuals(spark):
    errors = [
        *(("Oslo", error) for error in range(1, 10)),
        *(("Bergen", error) for error in range(10, 18)),
    ]
    validation_df = make_scored_df(
        spark,
        *(
            ("a", "x", 0.0, float(error), city, None, "Diesel")
            for city, error in errors
        ),
    )
    cases = [(0.0, 9.0, "Oslo"), (0.0, 17.5, "Bergen"), (None, 1.0, "Turku")]
    result_df = evaluation.with_prediction_intervals(
        make_scored_df(spark, *(("a", "x", *case, None, "Diesel") for case in cases)),
        validation_df,
    )
    expected = [
        (9.0, "series", True),
        (17.0, "overall", False),
        (17.0, "overall", None),
    ]
    assert_rows_equal(
        result_df.select("half_width", "width_source", "is_covered"), expected
    )


def test_correlation_is_null_when_column_is_constant_across_non_null_pairs(spark):
    values = [(1.0, 3, 5.0), (2.0, 2, 5.0), (3.0, 1, None), (None, 0, 6.0)]
    records = (
        dict(zip(("total_demand", "month", "demand_lag_1"), row, strict=True))
        for row in values
    )
    result_df = diagnostics.compute_correlations(
        make_inputs_df(spark, *records).withColumn("avg_unit_price", F.lit(0.1))
    )
    label_correlations_df = result_df.filter(
        "column_b = 'total_demand' AND pair_count > 0"
    ).drop("column_b")
    assert_rows_equal(
        label_correlations_df,
        [("avg_unit_price", 3, None), ("demand_lag_1", 2, None), ("month", 3, -1.0)],
    )


def test_feature_drift_merges_duplicate_bin_edges_and_is_null_without_values(spark):
    values = [
        *[("training", 1)] * 3,
        ("testing", 1),
        *[("testing", 2)] * 2,
        ("validation", 9),
    ]
    result_df = diagnostics.compute_feature_drift(
        make_inputs_df(
            spark, *({"split_name": split, "month": month} for split, month in values)
        )
    )
    psi = (3 / 8 - 7 / 8) * math.log(3 / 7) + (5 / 8 - 1 / 8) * math.log(5)
    expected = [("month", 3, 3, 2, psi), ("day_of_week", 0, 0, 1, None)]
    assert_rows_equal(
        result_df.filter("input_name IN ('month', 'day_of_week')"), expected
    )


def test_null_category_counts_as_missing_not_unseen(spark):
    features_df = make_inputs_df(
        spark,
        *({"product_name": name} for name in ("Diesel", "diesel", "diesel", None)),
    )
    report_df = diagnostics.profile_features(
        features_df, make_df(spark, ENCODER_SCHEMA, (7, "product_name", "Diesel"))
    )
    expected = [
        ("product_name", "string", 4, 1, 2, 1),
        ("month", "int", 4, 4, None, None),
    ]
    assert_rows_equal(
        report_df.filter("input_name IN ('product_name', 'month')"), expected
    )


def test_contributions_are_attributed_to_split_features(spark):
    nodes_df = make_df(
        spark,
        "tree_no int, node_no int, node_value double, left_node int, right_node int, input_index int, threshold double",
        *[
            (0, 0, 10.0, 1, 2, 0, 50.0),
            (0, 1, 4.0, 3, 4, 7, 0.5),
            (0, 2, 20.0),
            (0, 3, 2.0),
            (0, 4, 8.0),
            (1, 0, 30.0),
        ],
    )
    encoder_df = make_df(spark, ENCODER_SCHEMA, (7, "product_name", "Diesel"))
    features_df = make_inputs_df(
        spark,
        {"avg_unit_price": 50.0, "product_name": "Diesel"},
        {"avg_unit_price": 1.0},
        {},
    )
    with Scorer(
        Forest(
            encoder_df, nodes_df.fillna(-1).withColumn("missing_left", F.lit(False))
        ),
        explain=True,
    ) as scorer:
        result_df = scorer.predict(features_df).select(
            "predicted_demand",
            "base_value",
            CONTRIBUTION_COLUMNS[0],
            CONTRIBUTION_COLUMNS[-1],
        )
        assert_rows_equal(
            result_df,
            [(19.0, 20.0, -3.0, 2.0), (16.0, 20.0, -3.0, -1.0), (25.0, 20.0, 5.0, 0.0)],
        )


def test_audit_reports_orphans_duplicate_labels_and_lags_inconsistent_with_unique_label(
    spark,
):
    lags = {"a": None, "b": 1.0, "c": 9.0, "d": 9.0, "e": 9.0}
    features_df = make_df(
        spark,
        "feature_uid string, demand_lag_1 double, transaction_date date, product_name string, destination_city string",
        *(
            (key, lag, day(i), "Diesel", "Oslo")
            for i, (key, lag) in enumerate(lags.items())
        ),
    )
    label_rows = [
        ("a", 1.0),
        ("b", 2.0),
        ("c", 3.0),
        ("c", 3.0),
        ("e", 5.0),
        (None, 1.0),
        (None, 1.0),
    ]
    result_df = feature_store.audit_feature_label_consistency(
        features_df,
        make_df(spark, "feature_uid string, total_demand double", *label_rows),
    )
    orphans = [("d", "no_label", 0), (None, "no_features", 2)]
    assert_rows_equal(
        result_df, [("c", "stale_lag", 2), ("c", "repeated_label", 2), *orphans]
    )
