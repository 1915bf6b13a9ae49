"""Queries that use the saved forests in `encoder_categories` and `forest_nodes` without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.columns import PREDICTION_COLUMN
from barrelcast.models.experiments import rescore_saved_forests
from barrelcast.models.scoring import CONTRIBUTION_COLUMNS, Scorer
from barrelcast.operators.diagnostics import profile_features
from barrelcast.operators.evaluation import with_prediction_intervals
from barrelcast.operators.splits import TESTING, VALIDATION, filter_splits
from barrelcast.plans import inputs
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.scratch import materialize


def _load_testing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_splits(inputs.load_split_rows(spark, data_dir), TESTING)


def _load_champion_scorer(
    spark: SparkSession, data_dir: str, explain: bool = False
) -> Scorer:
    _, forest = inputs.champion(spark, data_dir)
    return Scorer(forest, explain)


def model_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the test split against the champion's input types and known categories before scoring."""
    _, forest = inputs.champion(spark, data_dir)
    return profile_features(_load_testing_rows(spark, data_dir), forest.encoder)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's test predictions with 90% intervals from its validation errors, for stock planning."""
    scorer = _load_champion_scorer(spark, data_dir)
    split_df = inputs.load_split_rows(spark, data_dir)
    return with_prediction_intervals(
        scorer.predict(filter_splits(split_df, TESTING)),
        scorer.predict(filter_splits(split_df, VALIDATION)),
    )


def saved_models_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved forest on the same test split to check whether the champion still performs best."""
    encoders, nodes = inputs.load_saved_forests(spark, data_dir)
    test_df = materialize(_load_testing_rows(spark, data_dir))
    return rescore_saved_forests(
        test_df, encoders, nodes, inputs.find_champion_run(spark, data_dir)
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each of the champion's test predictions into a base value and feature group contributions."""
    contributions = _load_champion_scorer(spark, data_dir, explain=True).predict(
        _load_testing_rows(spark, data_dir)
    )
    return contributions.select(
        "feature_uid", PREDICTION_COLUMN, "base_value", *CONTRIBUTION_COLUMNS
    )


def recursive_week_forecast(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the champion's seven-day forecast for every series."""
    forecast = inputs.week_forecast(
        spark, data_dir, inputs.observed_days(spark, data_dir)
    )
    return (
        inputs.open_warehouse(spark, warehouse)
        .table("serving.week_forecast")
        .overwrite(forecast)
    )
