"""Queries on the training runs in `model_runs` and their predictions in `forecast_log`."""

from pyspark.sql import DataFrame, SparkSession

from barrelcast.models import selection
from barrelcast.operators import evaluation
from barrelcast.plans import inputs
from barrelcast.sources.datasets import read_dataset


def _load_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_forecast_errors(
        read_dataset(spark, data_dir, "forecast_log")
    )


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay champion/challenger promotion over each model's version history."""
    return selection.build_champion_history(
        read_dataset(spark, data_dir, "model_runs")
    ).select(
        "run_id",
        "model_name",
        "model_version",
        "passed_gate",
        "promoted",
        "champion_version",
        "challenger_version",
    )


def champion_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's champion and challenger to the alias table used by the prediction job."""
    aliases = selection.get_current_aliases(read_dataset(spark, data_dir, "model_runs"))
    return inputs.create_scratch_tables(spark).aliases.overwrite(aliases)


def run_settings_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded runs by forest hyperparameters and report the best run for each configuration."""
    return selection.build_settings_leaderboard(
        read_dataset(spark, data_dir, "model_runs")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE and R2 for each run's logged predictions."""
    return evaluation.compute_metrics_by_run(_load_forecast_errors(spark, data_dir))


def forecast_error_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast surplus and shortfall per run and series, ranking the worst series first."""
    return evaluation.compute_error_by_series(_load_forecast_errors(spark, data_dir))


def forecast_tracking_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily tracking signal per run and series to detect persistent forecast bias."""
    return evaluation.tracking_signal(_load_forecast_errors(spark, data_dir))


def run_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise on the rows both predicted, since their individual metrics cover different dates."""
    return evaluation.compare_runs_pairwise(_load_forecast_errors(spark, data_dir))
