"""Scalability tests for query plans and code paths that only large inputs trigger."""

import pytest
from pyspark.sql import functions as F

from barrelcast.operators import feature_store, gold, quality, ranking, series_features
from barrelcast.operators.splits import TESTING, filter_splits
from barrelcast.plans import inputs
from barrelcast.plans.catalog import all_queries
from barrelcast.session import default_settings
from barrelcast.sources import sizes
from barrelcast.sources.scratch import materialize
from tests.comparing import assert_matches_definition

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def hot_records(spark):
    """Return skewed records (a third share one ID, date and series) in a session with lowered size thresholds."""
    session = spark.newSession()
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.shuffle.partitions": "64",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    keys_df = session.range(0, 30_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    records = keys_df.selectExpr(
        "string(key) AS transaction_id",
        "DATE '2024-01-01' + int(key % 100) AS transaction_date",
        "'Diesel' AS product_name",
        "string(key DIV 100) AS destination_city",
        "rand(1) AS demand_quantity",
        "rand(2) AS unit_price_usd",
        "1 AS available_inventory",
    )
    return materialize(records)


def join_hot_labels(records):
    features_df = materialize(
        feature_store.feature_rows(gold.daily_features(gold.daily_totals(records)))
    )
    labels_df = feature_store.label_rows(
        records.withColumnRenamed("demand_quantity", "total_demand")
    )
    return feature_store.training_set(labels_df, features_df)


def look_up_a_hot_day(records):
    transactions_df = records.withColumn(
        "transaction_id", F.col("demand_quantity").cast("string")
    )
    return series_features.join_point_in_time_features(
        transactions_df, gold.daily_features(gold.daily_totals(transactions_df))
    )


@pytest.mark.parametrize(
    "operator", [join_hot_labels, look_up_a_hot_day, quality.duplicate_conflicts]
)
def test_hot_key_triggers_skew_join_optimization(hot_records, plan_of, operator):
    result_df = operator(hot_records)
    assert result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_daily_features_prune_columns_and_reduce_rows_before_each_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(inputs.daily_features(spark, sample_dir))
    assert "remarks" not in plan
    assert "row_number(), 1, Partial" in plan
    assert "partial_sum" in plan
    assert plan.count("hashpartitioning") == 3


def test_feature_filter_is_pushed_down_through_label_join(spark, sample_dir, plan_of):
    plan = plan_of(
        inputs.training_set(spark, sample_dir).filter(F.col("product_name") == "Diesel")
    )
    assert "EqualTo(product_name,Diesel)" in plan


def test_split_filter_pushes_down_date_predicate(spark, sample_dir, plan_of):
    plan = plan_of(filter_splits(inputs.load_split_rows(spark, sample_dir), TESTING))
    assert "GreaterThan(transaction_date," in plan
    assert "LessThan(transaction_date," not in plan


def test_null_label_keys_bypass_join(spark, sample_dir, plan_of):
    assert "PushedFilters: [IsNull(feature_uid)]" in plan_of(
        inputs.training_set(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "point_in_time_lookup",
        "feature_store_audit",
        "run_head_to_head",
        "demand_autocorrelation",
    ],
)
def test_plan_avoids_single_partition_cross_joins_and_row_wise_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    for operator in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
    ):
        assert operator not in plan


@pytest.mark.parametrize(
    "name",
    [
        "feature_drift",
        "forecast_intervals",
        "forecast_error_by_series",
    ],
)
def test_results_are_unchanged_with_single_task_and_broadcast_paths_disabled(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 0)
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, shuffle_settings):
        assert_matches_definition(QUERIES[name](spark, odd_dir), name, odd_dir)
