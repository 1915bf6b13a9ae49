"""Exponential smoothing forecasts, which need no trained model.

`daily_df` is the output of `gold.observed_days`. A series has at most one row per calendar day,
so its history is small enough to collect into an array and aggregate in date order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, SERIES_KEY
from barrelcast.operators.patterns import extract_demand_events

_LEVEL_ALPHAS = [0.1, 0.3, 0.5, 0.7, 0.9]
_WEEKDAY_GAMMA = 0.1
_ERROR_TOLERANCE = 1e-9
_CROSTON_ALPHA = 0.1


def _collect_histories(daily_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Collect each series into its `first_demand`, a date-ordered array of `later` rows and its `last_date`."""
    observation = F.struct(
        "transaction_date", F.col(LABEL_COLUMN).alias("demand"), *extra_cols
    )
    history = F.col("history")
    return (
        daily_df.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(observation)).alias("history"))
        .select(
            *SERIES_KEY,
            history[0]["demand"].alias("first_demand"),
            F.slice(history, 2, F.size(history)).alias("later"),
            F.element_at(history, -1)["transaction_date"].alias("last_date"),
        )
    )


def _smooth_with_weekdays(alpha: Column) -> Column:
    def make_state(level: Column, offsets: Column, squared_error: Column) -> Column:
        return F.struct(
            alpha.alias("alpha"),
            level.alias("level"),
            offsets.alias("offsets"),
            squared_error.alias("squared_error"),
        )

    def update_state(state: Column, day: Column) -> Column:
        error = day["demand"] - state["level"] - state["offsets"][day["weekday"]]
        offsets = F.transform(
            state["offsets"],
            lambda offset, weekday: F.when(
                weekday == day["weekday"], offset + _WEEKDAY_GAMMA * error
            ).otherwise(offset),
        )
        return make_state(
            state["level"] + alpha * error,
            offsets,
            state["squared_error"] + error * error,
        )

    return F.aggregate(
        "later",
        make_state(F.col("first_demand"), F.array_repeat(F.lit(0.0), 7), F.lit(0.0)),
        update_state,
    )


def forecast_with_weekday_smoothing(
    daily_df: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Forecast `horizon_days` past each series' last date as a smoothed level plus a weekday offset.

    Each series uses the alpha that minimizes one-step-ahead squared error, choosing the smallest on ties.
    """
    fits = _collect_histories(
        daily_df, F.weekday("transaction_date").alias("weekday")
    ).select(
        *SERIES_KEY,
        "last_date",
        F.transform(F.lit(_LEVEL_ALPHAS), _smooth_with_weekdays).alias("fits"),
    )
    error_threshold = F.array_min("fits.squared_error") * (1 + _ERROR_TOLERANCE)
    best_fits = fits.withColumn(
        "fit", F.filter("fits", lambda fit: fit["squared_error"] <= error_threshold)[0]
    )
    horizon_df = best_fits.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    forecast_date = F.date_add("last_date", "days_ahead")
    return horizon_df.select(
        *SERIES_KEY,
        forecast_date.alias("forecast_date"),
        "fit.alpha",
        "fit.squared_error",
        (F.col("fit.level") + F.col("fit.offsets")[F.weekday(forecast_date)]).alias(
            "forecast_demand"
        ),
    )


def forecast_intermittent_demand(daily_df: DataFrame) -> DataFrame:
    """Estimate each series' daily demand rate with Croston's method, smoothing sizes and intervals separately."""

    def smooth(array_col: str, initial_level: Column) -> Column:
        return F.aggregate(
            array_col,
            initial_level,
            lambda level, value: level + _CROSTON_ALPHA * (value - level),
        )

    rates = _collect_histories(extract_demand_events(daily_df), "interval").select(
        *SERIES_KEY,
        (F.size("later") + 1).cast("bigint").alias("demand_days"),
        smooth("later.demand", F.col("first_demand")).alias("smoothed_size"),
        smooth("later.interval", F.lit(1.0)).alias("smoothed_interval"),
    )
    return rates.withColumn(
        "daily_rate", F.col("smoothed_size") / F.col("smoothed_interval")
    )
