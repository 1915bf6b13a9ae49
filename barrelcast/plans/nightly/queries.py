"""Queries that run the nightly job and its tasks, each in a new warehouse seeded from the stored datasets."""

import datetime as dt
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.columns import AUDIT_COLUMNS, LABEL_COLUMN, PREDICTION_COLUMN
from barrelcast.config import JobConfig
from barrelcast.functions.dates import dates_between
from barrelcast.jobs import feature_table
from barrelcast.jobs.nightly import catch_up, run_nightly
from barrelcast.jobs.prediction import predict
from barrelcast.jobs.preparation import prepare
from barrelcast.jobs.refresh import describe_tables, refresh_and_predict
from barrelcast.jobs.training import train
from barrelcast.models import selection
from barrelcast.models.forest import DEFAULT_FOREST, ForestSettings
from barrelcast.models.registry import make_run_id
from barrelcast.operators import arrivals
from barrelcast.operators.splits import TESTING, filter_splits
from barrelcast.plans import inputs
from barrelcast.session import run_actions_concurrently
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.deliveries import restore_files
from barrelcast.sources.scratch import materialize, scratch_folder
from barrelcast.sources.warehouse import overwrite_all
from barrelcast.tables import CATALOG_PREFIX, Tables

type _Load = Callable[[SparkSession, str, JobConfig], object]


def _seed_warehouse(
    spark: SparkSession,
    data_dir: str,
    *loaders: _Load,
    forest: ForestSettings = DEFAULT_FOREST,
) -> tuple[JobConfig, Tables]:
    """Set up a scratch warehouse and source folder, and seed them with a job's inputs."""
    folder = scratch_folder(spark)
    config = JobConfig(
        warehouse=folder.path_of("warehouse"),
        source_folder=folder.path_of("delivery"),
        forest=forest,
    )
    run_actions_concurrently(
        spark, *(partial(loader, spark, data_dir, config) for loader in loaders)
    )
    return config, config.open_tables(spark)


def _seed_delivery(spark: SparkSession, data_dir: str, config: JobConfig) -> None:
    restore_files(
        read_dataset(spark, data_dir, "demand_csv_lines"), config.source_folder
    )


def _seed_features(spark: SparkSession, data_dir: str, config: JobConfig) -> None:
    feature_table.upsert(
        read_dataset(spark, data_dir, "stored_features"),
        config.open_tables(spark).features,
    )


def _seed_labels(spark: SparkSession, data_dir: str, config: JobConfig) -> None:
    config.open_tables(spark).labels.overwrite(
        read_dataset(spark, data_dir, "stored_labels")
    )


def _seed_testing_rows(spark: SparkSession, data_dir: str, config: JobConfig) -> None:
    config.open_tables(spark).testing.overwrite(
        filter_splits(inputs.load_split_rows(spark, data_dir), TESTING)
    )


def _seed_runs(spark: SparkSession, data_dir: str, config: JobConfig) -> None:
    config.open_registry(spark).import_runs(read_dataset(spark, data_dir, "model_runs"))


def _seed_forests(spark: SparkSession, data_dir: str, config: JobConfig) -> None:
    config.open_registry(spark).import_forests(
        *inputs.load_saved_forests(spark, data_dir)
    )


def data_preparation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the CSV delivery through all layers, upsert into a copy of `stored_features` and return that table."""
    config, tables = _seed_warehouse(spark, data_dir, _seed_delivery, _seed_features)
    prepare(spark, config, inputs.RUN_KEY)
    return tables.features.read()


def model_training_job(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train a forest on the stored features and labels and add it to a registry seeded from `model_runs`.

    Returns the validation predictions with the run's metrics, model version and promotion status.
    """
    config, tables = _seed_warehouse(
        spark, data_dir, _seed_features, _seed_labels, _seed_runs, forest=settings
    )
    registration = train(spark, config, inputs.RUN_KEY)
    return tables.validation_predictions.read().select(
        "feature_uid",
        LABEL_COLUMN,
        PREDICTION_COLUMN,
        F.lit(registration.validation_mae).cast("double").alias("validation_mae"),
        F.lit(registration.validation_mse).cast("double").alias("validation_mse"),
        F.lit(registration.validation_r2).cast("double").alias("validation_r2"),
        F.lit(registration.model_version).cast("bigint").alias("model_version"),
        F.lit(registration.promoted).alias("promoted"),
    )


def batch_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with the registered champion's saved forest and return the predictions table."""
    config, tables = _seed_warehouse(
        spark, data_dir, _seed_testing_rows, _seed_runs, _seed_forests
    )
    predict(spark, config)
    return tables.predictions.read()


def chosen_model_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with both the challenger (selected by alias) and the previous champion (by version)."""
    config, tables = _seed_warehouse(
        spark, data_dir, _seed_testing_rows, _seed_runs, _seed_forests
    )

    def predict_with(chosen_by: str, model_selector: selection.Choice) -> DataFrame:
        model_config = replace(
            config,
            predict_with=model_selector,
            tables={"predictions": f"ml.predictions_by_{chosen_by}"},
        )
        report = predict(spark, model_config)
        predictions = model_config.open_tables(spark).predictions.read()
        return predictions.select(
            F.lit(chosen_by).alias("chosen_by"),
            F.lit(report.model_version).cast("bigint").alias("model_version"),
            F.lit(report.run_id).cast("string").alias("run_id"),
            "*",
        )

    by_alias, by_version = run_actions_concurrently(
        spark,
        lambda: predict_with("alias", selection.CHALLENGER),
        lambda: predict_with(
            "version",
            selection.get_previous_champion_version(
                tables.runs.read(), config.model_name
            ),
        ),
    )
    return by_alias.unionByName(by_version)


def catalog_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layer refresh, feature merge, split and scoring on session catalog tables, then describe the tables.

    Schema names are prefixed with `demand_` and an ID derived from `data_dir`. Data files go to a scratch folder.
    """
    config, _ = _seed_warehouse(spark, data_dir, _seed_runs, _seed_forests)
    prefix = f"{CATALOG_PREFIX}demand_{make_run_id(data_dir)[:8]}_"
    table_names = {
        role: prefix + name
        for role, name in Tables.names({}).items()
        if not name.startswith("registry.")
    }
    config = replace(config, tables=table_names, schema_root=scratch_folder(spark).uri)
    tables = config.open_tables(spark)
    overwrite_all(
        {
            tables.bronze: inputs.records(spark, data_dir).drop(*AUDIT_COLUMNS),
            tables.features: read_dataset(spark, data_dir, "stored_features"),
        }
    )
    refresh_and_predict(spark, config)
    return materialize(describe_tables(tables))


def daily_forecast_job(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Run the full nightly job on the CSV delivery with an empty registry and return the predictions table."""
    config, tables = _seed_warehouse(
        spark, data_dir, _seed_delivery, _seed_features, forest=settings
    )
    run_nightly(spark, config, inputs.RUN_KEY)
    return tables.predictions.read()


def missed_nights_catch_up(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Backfill nightly runs from the stored features and registry. Defaults to the extract's last three nights."""
    config, _ = _seed_warehouse(
        spark, data_dir, _seed_features, _seed_runs, _seed_forests, forest=settings
    )
    records = inputs.records(spark, data_dir)
    end_date = end_date or arrivals.last_night(records)
    run_dates = (
        dates_between(start_date or end_date - dt.timedelta(days=2), end_date)
        if end_date
        else []
    )
    reports = catch_up(records, config, run_dates)
    return reports.select(F.col("run_key").cast("date").alias("night"), "*").drop(
        "run_key"
    )
