"""Refresh all downstream tables from an externally populated bronze table, without training a model.

Intended for a team's existing catalog tables, but works with any configured tables.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, PREDICTION_COLUMN
from barrelcast.config import JobConfig
from barrelcast.functions.decimals import DecimalSum
from barrelcast.jobs.prediction import PredictionReport, predict
from barrelcast.jobs.preparation import steps_after_bronze
from barrelcast.jobs.training import store_splits, stored_training_set
from barrelcast.operators.splits import split_by_time
from barrelcast.sources.scratch import scratch_scope
from barrelcast.sources.table import Table
from barrelcast.tables import Tables


def refresh_and_predict(spark: SparkSession, config: JobConfig) -> PredictionReport:
    """Rebuild the silver, gold and label tables, merge the features, write the splits and score the test set.

    Each step reads its upstream tables by name. Nothing is written unless both the bronze and
    feature tables exist. The job is idempotent: rerunning it on the same tables yields the same rows.
    """
    tables = config.open_tables(spark)
    tables.bronze.require_exists()
    tables.features.require_exists()
    for run_step in steps_after_bronze(tables, config).values():
        with scratch_scope():
            run_step()
    with scratch_scope():
        store_splits(split_by_time(stored_training_set(tables)), tables)
    return predict(spark, config)


def describe_tables(tables: Tables) -> DataFrame:
    """Summarize the job's tables by row count, date range, and demand and prediction totals (null where absent)."""
    tables_by_role = {
        "bronze": tables.bronze,
        "silver": tables.silver,
        "gold_totals": tables.daily_totals,
        "gold_features": tables.daily_features,
        "features": tables.features,
        "labels": tables.labels,
        "training": tables.training,
        "validation": tables.validation,
        "testing": tables.testing,
        "predictions": tables.predictions,
    }
    return reduce(
        DataFrame.union,
        (_describe_table(role, table) for role, table in tables_by_role.items()),
    )


def _describe_table(role: str, table: Table) -> DataFrame:
    df = table.read()

    def get_column_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(data_type)

    date = get_column_or_null("transaction_date", "date")
    demand = get_column_or_null(
        "demand_quantity" if role in ("bronze", "silver") else LABEL_COLUMN, "double"
    )
    return df.withColumn("_demand", demand).agg(
        F.lit(role).alias("table_role"),
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        DecimalSum.of("_demand").total().alias("demand_sum"),
        F.sum(get_column_or_null(PREDICTION_COLUMN, "double")).alias("predicted_sum"),
    )
