"""Demand pattern analysis per series: seasonality, intermittency, autocorrelation and anomalies.

`daily_df` is the output of `gold.observed_days`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, SERIES_KEY, SERIES_DAY_KEY
from barrelcast.functions.dates import calendar_features
from barrelcast.functions.decimals import to_cents
from barrelcast.functions.statistics import correlation
from barrelcast.operators.gold import series_window

# Demand classification thresholds from Syntetos, Boylan and Croston (2005).
_INTERMITTENT_INTERVAL_THRESHOLD = 1.32
_CV_SQUARED_THRESHOLD = 0.49


def seasonal_indexes(daily_df: DataFrame) -> DataFrame:
    """Compute mean demand per weekday and per month, and its ratio to the overall series mean.

    The ratio is null unless the series total, computed in whole cents, is positive.
    """
    season_columns = calendar_features(F.col("transaction_date"))
    season_totals_df = (
        daily_df.withColumns({**season_columns, "cents": to_cents(F.col(LABEL_COLUMN))})
        .unpivot(
            [*SERIES_KEY, "cents"], list(season_columns), "season_kind", "season_no"
        )
        .groupBy(*SERIES_KEY, "season_kind", "season_no")
        .agg(F.count("*").alias("day_count"), F.sum("cents").alias("cents"))
    )
    season_kind_window = Window.partitionBy(*SERIES_KEY, "season_kind")
    season_mean = F.col("cents") / F.col("day_count")
    series_mean = F.sum("cents").over(season_kind_window) / F.sum("day_count").over(
        season_kind_window
    )
    return season_totals_df.withColumns(
        {
            "mean_demand": season_mean / 100,
            "seasonal_index": F.when(series_mean > 0, season_mean / series_mean),
        }
    ).drop("cents")


def extract_demand_events(daily_df: DataFrame) -> DataFrame:
    """Return days with positive demand, with the `interval` in days since the series' previous demand event."""
    interval = F.datediff(
        "transaction_date", F.lag("transaction_date").over(series_window())
    )
    return daily_df.filter(F.col(LABEL_COLUMN) > 0).withColumn("interval", interval)


def profile_series(daily_df: DataFrame) -> DataFrame:
    """Compute each series' demand intervals and variability, and classify its pattern to indicate forecastability."""
    profile_df = (
        extract_demand_events(daily_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count("*").alias("demand_days"),
            F.avg("interval").alias("mean_interval"),
            F.max("interval").alias("longest_interval"),
            F.when(
                F.count("*") > 1, F.var_pop(LABEL_COLUMN) / F.avg(LABEL_COLUMN) ** 2
            ).alias("cv_squared"),
        )
    )
    is_intermittent = F.col("mean_interval") >= _INTERMITTENT_INTERVAL_THRESHOLD
    is_variable = F.col("cv_squared") >= _CV_SQUARED_THRESHOLD
    pattern = (
        F.when(F.col("demand_days") == 1, "single")
        .when(is_intermittent & is_variable, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_variable, "erratic")
        .otherwise("smooth")
    )
    return profile_df.withColumn("pattern", pattern)


def compute_autocorrelation(
    daily_df: DataFrame, max_lag_days: int = 28, min_pairs: int = 3
) -> DataFrame:
    """Compute each series' demand autocorrelation at lags of 1 to `max_lag_days` calendar days."""
    lookback_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day_no")
        .rangeBetween(-max_lag_days, -1)
    )
    lag_struct = F.struct(
        F.col("day_no").alias("earlier_day_no"),
        F.col(LABEL_COLUMN).alias("earlier_demand"),
    )
    lagged_df = (
        daily_df.withColumn("day_no", F.unix_date("transaction_date"))
        .withColumn("earlier", F.collect_list(lag_struct).over(lookback_window))
        .select(*SERIES_KEY, "day_no", LABEL_COLUMN, F.inline("earlier"))
    )
    return (
        lagged_df.groupBy(
            *SERIES_KEY, (F.col("day_no") - F.col("earlier_day_no")).alias("lag_days")
        )
        .agg(
            F.count("*").alias("pair_count"),
            correlation(LABEL_COLUMN, "earlier_demand").alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def detect_anomalies(
    daily_df: DataFrame,
    baseline_rows: int = 28,
    min_baseline_rows: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return days whose demand is more than `z_threshold` standard deviations from the rolling mean of preceding rows."""
    baseline_window = series_window().rowsBetween(-baseline_rows, -1)
    has_baseline = F.row_number().over(series_window()) > min_baseline_rows
    baseline_df = daily_df.select(
        *SERIES_DAY_KEY,
        LABEL_COLUMN,
        F.avg(LABEL_COLUMN).over(baseline_window).alias("baseline_mean"),
        F.when(has_baseline, F.stddev_samp(LABEL_COLUMN).over(baseline_window)).alias(
            "baseline_std"
        ),
    )
    # A window of constant demand has a standard deviation of exactly 0, so the z-score is null and the day is not flagged.
    z_score = F.try_divide(
        F.col(LABEL_COLUMN) - F.col("baseline_mean"), F.col("baseline_std")
    )
    return baseline_df.withColumn("z_score", z_score).filter(
        F.abs("z_score") > z_threshold
    )
