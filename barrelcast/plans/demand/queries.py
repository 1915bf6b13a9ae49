"""Queries on `demand_transactions` for demand patterns, inventory planning and forecasting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barrelcast.models import clusters
from barrelcast.operators import patterns, planning, smoothing
from barrelcast.plans import inputs


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and revenue by every combination of month, product and city."""
    return planning.build_demand_rollup(inputs.transactions(spark, data_dir))


def inventory_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of inventory cover per series and month."""
    return planning.compute_inventory_cover(inputs.daily_features(spark, data_dir))


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a series' inventory stayed below its demand."""
    return planning.find_shortage_episodes(inputs.observed_days(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of daily demand per product, controlling for differences between cities."""
    return planning.estimate_price_elasticity(inputs.observed_days(spark, data_dir))


def seasonal_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' weekday and month seasonality, which the calendar features are meant to capture."""
    return patterns.seasonal_indexes(inputs.observed_days(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' gaps and variability, and classify it by forecast difficulty."""
    return patterns.profile_series(inputs.observed_days(spark, data_dir))


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at lags of 1 to 28 days, to guide lag feature selection."""
    return patterns.compute_autocorrelation(inputs.observed_days(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose demand deviates sharply from the series' recent level and would distort training."""
    return patterns.detect_anomalies(inputs.observed_days(spark, data_dir))


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by weekday pattern into four groups that can each share a model or a delivery plan."""
    return clusters.cluster_series(
        clusters.build_weekday_profiles(seasonal_indexes(spark, data_dir))
    )


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week per series using exponential smoothing with weekday effects."""
    return smoothing.forecast_with_weekday_smoothing(
        inputs.observed_days(spark, data_dir)
    )


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' daily demand rate using Croston's method for intermittent demand."""
    return smoothing.forecast_intermittent_demand(inputs.observed_days(spark, data_dir))
