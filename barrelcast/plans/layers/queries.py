"""Queries that build the silver and gold layers from the raw `demand_transactions` extract."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barrelcast.columns import DAILY_TOTAL_COLUMNS, TRANSACTION_COLUMNS
from barrelcast.operators import gold, quality
from barrelcast.plans import inputs
from barrelcast.sources.scratch import materialize
from barrelcast.sources.table import BY_MONTH

BATCH_SINCE = dt.datetime(2024, 12, 1)


def gold_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the demand, mean price and stock per day, product and city."""
    return inputs.create_scratch_tables(spark).daily_totals.overwrite(
        inputs.daily_totals(spark, data_dir)
    )


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily totals with weekday, month, two demand lags and a moving average."""
    return inputs.create_scratch_tables(spark).daily_features.overwrite(
        inputs.daily_features(spark, data_dir)
    )


def unified_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals with canonical names, so that spelling variants do not split a series."""
    variants = materialize(quality.find_name_variants(inputs.records(spark, data_dir)))
    sums = quality.canonicalize_names(
        gold.aggregate_daily_sums(inputs.transactions(spark, data_dir)), variants
    )
    return gold.with_totals(gold.merge_daily_sums(sums)).select(*DAILY_TOTAL_COLUMNS)
