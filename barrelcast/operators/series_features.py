"""Additional daily time series features for leakage-free training and for serving.

Unless noted otherwise, `daily_df` is the output of `gold.observed_days`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.columns import (
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from barrelcast.functions.dates import calendar_features
from barrelcast.functions.decimals import from_cents, to_cents
from barrelcast.operators.gold import series_window, get_latest_rows
from barrelcast.sources.scratch import materialize

_FORWARD_FILL_COLUMNS = ("avg_unit_price", "total_inventory")
_ROLLING_WINDOW_ROWS = 7


def build_calendar_day_features(daily_df: DataFrame) -> DataFrame:
    """Compute lags and the moving average over calendar days, so that gaps in a series do not shift them."""
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    trailing_week = day_window.rangeBetween(-6, 0)
    return daily_df.withColumn("day_no", F.unix_date("transaction_date")).select(
        *SERIES_DAY_KEY,
        LABEL_COLUMN,
        F.max(LABEL_COLUMN)
        .over(day_window.rangeBetween(-1, -1))
        .alias("demand_1_day_ago"),
        F.max(LABEL_COLUMN)
        .over(day_window.rangeBetween(-7, -7))
        .alias("demand_7_days_ago"),
        F.count("*").over(trailing_week).cast("int").alias("days_present"),
        from_cents(F.avg(to_cents(F.col(LABEL_COLUMN))).over(trailing_week)).alias(
            "avg_7_days"
        ),
    )


def fill_gaps(daily_df: DataFrame) -> DataFrame:
    """Fill missing dates within each series' date range with zero demand, forward-filling price and inventory."""
    window = series_window()
    days_to_next = F.coalesce(
        F.datediff(F.lead("transaction_date").over(window), "transaction_date"),
        F.lit(1),
    )
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(window)
        for name in _FORWARD_FILL_COLUMNS
    }
    spans = daily_df.withColumns({**forward_filled, "span": days_to_next})
    is_filled = F.col("offset") > 0
    return spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        F.date_add("transaction_date", "offset").alias("transaction_date"),
        *SERIES_KEY,
        F.when(is_filled, 0.0).otherwise(F.col(LABEL_COLUMN)).alias(LABEL_COLUMN),
        *_FORWARD_FILL_COLUMNS,
        is_filled.alias("is_filled"),
    )


def build_leak_free_features(daily_df: DataFrame) -> DataFrame:
    """Compute rolling demand features from prior rows only, unlike `moving_avg_7`, which leaks the row's label."""
    window = series_window()
    weekday_window = Window.partitionBy(
        *SERIES_KEY, F.dayofweek("transaction_date")
    ).orderBy("transaction_date")
    return daily_df.select(
        *SERIES_DAY_KEY,
        LABEL_COLUMN,
        F.avg(LABEL_COLUMN).over(window.rowsBetween(-7, -1)).alias("prior_avg_7"),
        F.avg(LABEL_COLUMN).over(window.rowsBetween(-28, -1)).alias("prior_avg_28"),
        F.avg(LABEL_COLUMN)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_avg_all"),
        F.avg(LABEL_COLUMN)
        .over(weekday_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_weekday_avg"),
        F.max(LABEL_COLUMN).over(window.rowsBetween(-28, -1)).alias("prior_max_28"),
    )


def join_point_in_time_features(
    transactions: DataFrame, daily_features: DataFrame
) -> DataFrame:
    """Join each transaction to its series' latest features from strictly before the transaction date.

    `daily_features` must be derived from `transactions`, so that every transaction date has a feature
    row whose predecessor holds the required values. This reduces the as-of join to an equi-join, in
    which adaptive query execution can split skewed dates.
    """
    source_columns = {
        "feature_date": "transaction_date",
        "last_demand": LABEL_COLUMN,
        "avg_unit_price": "avg_unit_price",
        "moving_avg_7": "moving_avg_7",
    }
    lagged = daily_features.filter(F.col("transaction_date").isNotNull()).select(
        *SERIES_DAY_KEY,
        *(
            F.lag(source).over(series_window()).alias(name)
            for name, source in source_columns.items()
        ),
    )
    keys_df = transactions.select("transaction_id", *SERIES_DAY_KEY)
    # Rows with a null join key never match and would skew the join, so they bypass it.
    has_join_key = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in SERIES_DAY_KEY)
    )
    joined = (
        keys_df.filter(has_join_key)
        .join(lagged, list(SERIES_DAY_KEY), "left")
        .select(*keys_df.columns, *source_columns)
    )
    return joined.unionByName(keys_df.filter(~has_join_key), allowMissingColumns=True)


def series_states(daily_df: DataFrame) -> DataFrame:
    """Build each series' forecast state: its latest row and `recent_demand`, ordered newest first.

    `forecast_date` is the day after the latest date across all series.
    """
    states = materialize(
        get_latest_rows(daily_df, _ROLLING_WINDOW_ROWS)
        .withColumn(
            "recent_demand",
            F.reverse(F.collect_list(LABEL_COLUMN).over(series_window())),
        )
        .filter(F.col("age") == 1)
        .select(
            *SERIES_KEY,
            F.col("transaction_date").alias("last_date"),
            *_FORWARD_FILL_COLUMNS,
            "recent_demand",
        )
    )
    return states.withColumn(
        "forecast_date", F.date_add(states.agg(F.max("last_date")).scalar(), 1)
    )


def with_forecast_inputs(states: DataFrame) -> DataFrame:
    """Add the calendar and demand features for each state's `forecast_date`."""
    recent_demand = F.col("recent_demand")
    return states.withColumns(
        {
            **calendar_features(F.col("forecast_date")),
            "demand_lag_1": F.get(recent_demand, 0),
            "demand_lag_7": F.zeroifnull(F.get(recent_demand, 6)),
            "moving_avg_7": F.aggregate(
                F.reverse(recent_demand), F.lit(0.0), Column.__add__
            )
            / F.size(recent_demand),
        }
    )


def advance_one_day(states: DataFrame, demand: Column) -> DataFrame:
    """Advance each state by one day, recording `demand` for its current `forecast_date`."""
    recent_demand = F.slice(
        F.array_prepend("recent_demand", demand), 1, _ROLLING_WINDOW_ROWS
    )
    return states.withColumns(
        {
            "recent_demand": recent_demand,
            "forecast_date": F.date_add("forecast_date", 1),
        }
    )


def next_day_features(daily_df: DataFrame) -> DataFrame:
    """Build each series' model features for the next day, whose demand is not yet known."""
    return with_forecast_inputs(series_states(daily_df)).select(
        *SERIES_KEY, "forecast_date", "last_date", *NUMERIC_FEATURES
    )
