"""Queries that populate and audit the feature store and build additional daily time series features."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from barrelcast.operators import feature_store, gold, series_features
from barrelcast.plans import inputs
from barrelcast.session import run_actions_concurrently
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.scratch import materialize

BACKFILL_FROM = dt.date(2023, 7, 15)
BACKFILL_THROUGH = dt.date(2023, 8, 15)


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label table with the key and target demand of every gold row."""
    return inputs.create_scratch_tables(spark).labels.overwrite(
        feature_store.label_rows(inputs.daily_totals(spark, data_dir))
    )


def feature_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that are inconsistent between `stored_features` and `stored_labels`."""
    features, labels = (
        read_dataset(spark, data_dir, name)
        for name in ("stored_features", "stored_labels")
    )
    return feature_store.audit_feature_label_consistency(features, labels)


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its series' latest features from before its date, avoiding data leakage."""
    transactions = inputs.transactions(spark, data_dir)
    return series_features.join_point_in_time_features(
        transactions, gold.daily_features(gold.daily_totals(transactions))
    )


def next_day_features(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the serving table with each series' model features for the next day."""
    serving_table = inputs.open_warehouse(spark, warehouse).table(
        "serving.next_day_features"
    )
    return serving_table.overwrite(
        series_features.next_day_features(inputs.observed_days(spark, data_dir))
    )


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and the moving average over calendar days instead of rows."""
    return series_features.build_calendar_day_features(
        inputs.observed_days(spark, data_dir)
    )


def dense_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates in each series with zero demand, forward-filling price and inventory."""
    return series_features.fill_gaps(inputs.observed_days(spark, data_dir))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling demand features from prior rows only."""
    return series_features.build_leak_free_features(
        inputs.observed_days(spark, data_dir)
    )
