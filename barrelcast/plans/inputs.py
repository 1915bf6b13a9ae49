"""Shared inputs for the built-in queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from barrelcast.columns import MODEL_FEATURE_TYPES, TRANSACTION_COLUMNS
from barrelcast.models import selection
from barrelcast.models.scoring import (
    Forest,
    Scorer,
    forecast_recursively,
    load_run_forest,
)
from barrelcast.operators import feature_store, gold, silver
from barrelcast.operators.series_features import series_states
from barrelcast.operators.splits import split_by_time
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.deliveries import restore_files
from barrelcast.sources.scratch import scratch_folder
from barrelcast.sources.warehouse import Warehouse
from barrelcast.tables import Tables

RUN_KEY = "on-demand"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse scoped to the Spark application."""
    return Warehouse(spark, scratch_folder(spark).path)


def open_warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    """Open the persistent warehouse at `path`, or create a scratch warehouse if no path is given."""
    return Warehouse(spark, path) if path else create_scratch_warehouse(spark)


def create_scratch_tables(spark: SparkSession) -> Tables:
    """Open the nightly job's tables in a new scratch warehouse."""
    return Tables.open(create_scratch_warehouse(spark))


def restore_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived delivery as CSV files in a scratch folder and return its path."""
    folder = scratch_folder(spark).path_of("delivery")
    restore_files(read_dataset(spark, data_dir, "demand_csv_lines"), folder)
    return folder


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed raw extract, with one row per delivered record."""
    return read_dataset(spark, data_dir, "demand_transactions")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw extract to one row per transaction."""
    return silver.deduplicate(records(spark, data_dir).select(*TRANSACTION_COLUMNS))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated transactions by day and series."""
    return gold.daily_totals(transactions(spark, data_dir))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals with calendar, lag and moving-average features."""
    return gold.daily_features(daily_totals(spark, data_dir))


def observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals that have a date, product, city and demand value."""
    return gold.observed_days(daily_totals(spark, data_dir))


def training_set(
    spark: SparkSession, data_dir: str, matched_only: bool = False
) -> DataFrame:
    """Join the stored labels to the stored features."""
    labels, features = (
        read_dataset(spark, data_dir, name)
        for name in ("stored_labels", "stored_features")
    )
    return feature_store.training_set(labels, features, matched_only)


def load_split_rows(
    spark: SparkSession,
    data_dir: str,
    model_inputs: Collection[str] = MODEL_FEATURE_TYPES,
) -> DataFrame:
    """Load the training set with `split_name`. The data is materialized, so request only the inputs you need."""
    unused_columns = MODEL_FEATURE_TYPES.keys() - model_inputs
    return split_by_time(training_set(spark, data_dir).drop(*unused_columns))


def load_saved_forests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the encoder categories and tree nodes for all saved runs."""
    return read_dataset(spark, data_dir, "encoder_categories"), read_dataset(
        spark, data_dir, "forest_nodes"
    )


def find_champion_run(spark: SparkSession, data_dir: str) -> str | None:
    """Resolve the demand model's champion run ID from the run history."""
    aliases = selection.get_current_aliases(read_dataset(spark, data_dir, "model_runs"))
    return selection.get_champion_run_id(aliases, selection.MODEL_NAME)


def champion(spark: SparkSession, data_dir: str) -> tuple[str | None, Forest]:
    """Return the champion's run ID and saved forest."""
    run_id = find_champion_run(spark, data_dir)
    return run_id, load_run_forest(run_id, *load_saved_forests(spark, data_dir))


def week_forecast(spark: SparkSession, data_dir: str, history: DataFrame) -> DataFrame:
    """Return the champion's materialized forecast for the seven days following `history`."""
    _, forest = champion(spark, data_dir)
    with Scorer(forest) as scorer:
        return forecast_recursively(series_states(history), scorer)
