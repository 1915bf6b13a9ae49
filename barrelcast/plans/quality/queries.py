"""Data quality and profiling queries for `demand_transactions` and its downstream layers."""

from pyspark.sql import DataFrame, SparkSession

from barrelcast.columns import (
    DAILY_FEATURE_COLUMNS,
    DAILY_TOTAL_COLUMNS,
    LABEL_COLUMN,
    LABEL_TABLE_COLUMNS,
    SERIES_DAY_KEY,
)
from barrelcast.jobs.table_checks import check_tables
from barrelcast.operators import feature_store, gold, profiling, quality
from barrelcast.plans import inputs
from barrelcast.sources.scratch import materialize


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records before and after deduplication, with a breakdown of those removed."""
    return quality.compute_dedup_stats(inputs.records(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with conflicting duplicates, where deduplication discards information."""
    return quality.duplicate_conflicts(inputs.records(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and city spelling variants that split one series into several."""
    return quality.find_name_variants(inputs.records(spark, data_dir))


def gold_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both gold tables, then validate them along with the label table, which does not exist yet."""
    warehouse = inputs.create_scratch_warehouse(spark)
    totals = warehouse.table("gold_daily_totals").overwrite(
        inputs.daily_totals(spark, data_dir)
    )
    warehouse.table("gold_features").overwrite(gold.daily_features(totals))
    required_columns = {
        "gold_daily_totals": DAILY_TOTAL_COLUMNS,
        "gold_features": DAILY_FEATURE_COLUMNS,
        "label_table": LABEL_TABLE_COLUMNS,
    }
    return check_tables(
        {warehouse.table(name): columns for name, columns in required_columns.items()}
    )


def feature_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily rows that would violate the feature table's primary key."""
    return feature_store.key_violations(
        inputs.daily_totals(spark, data_dir).select(*SERIES_DAY_KEY, LABEL_COLUMN)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and demand across the raw, silver, gold and feature layers."""
    transactions = materialize(
        inputs.transactions(spark, data_dir).drop("transaction_id")
    )
    totals = materialize(gold.daily_totals(transactions))
    features = feature_store.feature_rows(gold.daily_features(totals))
    return quality.reconcile_layers(
        inputs.records(spark, data_dir), transactions, totals, features
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null count and approximate distinct count of each column."""
    return profiling.profile_columns(inputs.records(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order quantity quantiles for each series."""
    return profiling.estimate_quantity_quantiles(inputs.transactions(spark, data_dir))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that account for at least 1% of raw records and will skew per-series processing."""
    return profiling.find_heavy_hitter_series(inputs.records(spark, data_dir))
