"""Gold layer: daily totals per product and city, and the time-series features derived from them.

Each series is aggregated to one row per day regardless of transaction volume, so windows
partitioned by series stay small, both here and in downstream modules.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barrelcast.columns import (
    DAILY_FEATURE_COLUMNS,
    DAILY_TOTAL_COLUMNS,
    LABEL_COLUMN,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from barrelcast.functions.dates import calendar_features
from barrelcast.functions.decimals import DecimalSum, from_cents, to_cents

FEATURE_WINDOW_ROWS = 8
"""Number of rows in a series needed to compute a row's features: the current row and the seven preceding."""


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date, nulls first."""
    return Window.partitionBy(*SERIES_KEY).orderBy("transaction_date")


def aggregate_daily_sums(transactions_df: DataFrame) -> DataFrame:
    """Compute unrounded sums and counts per day and series. Every measure is additive across batches."""
    return transactions_df.groupBy(*SERIES_DAY_KEY).agg(
        *DecimalSum.of("demand_quantity").as_columns("demand"),
        *DecimalSum.of("unit_price_usd").as_columns("price"),
        F.sum("available_inventory").alias("inventory_sum"),
        F.count("available_inventory").alias("inventory_count"),
        F.count("*").alias("transactions"),
    )


def merge_daily_sums(sums_df: DataFrame) -> DataFrame:
    """Merge partial aggregates from `aggregate_daily_sums` by day and series."""
    return sums_df.groupBy(*SERIES_DAY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in sums_df.columns
            if name not in SERIES_DAY_KEY
        )
    )


def with_totals(sums_df: DataFrame) -> DataFrame:
    """Add total demand, average unit price and total inventory to the output of `aggregate_daily_sums`."""
    return sums_df.withColumns(
        {
            LABEL_COLUMN: DecimalSum.from_columns("demand").rounded_total(),
            "avg_unit_price": DecimalSum.from_columns("price").rounded_mean(),
            "total_inventory": F.when(
                F.col("inventory_count") > 0, F.col("inventory_sum")
            ),
        }
    )


def daily_totals(transactions_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated transactions into demand, unweighted mean price and inventory per day and series.

    Demand and price use exact decimal arithmetic before being rounded to two decimal places.
    """
    return with_totals(aggregate_daily_sums(transactions_df)).select(
        *DAILY_TOTAL_COLUMNS
    )


def feature_columns() -> dict[str, Column]:
    """Return expressions for weekday, month, demand lags 1 and 7, and the seven-row moving average.

    Offsets are in rows, not days, and the moving average includes the current row's demand.
    """
    window = series_window()
    return {
        **calendar_features(F.col("transaction_date")),
        "demand_lag_1": F.lag(LABEL_COLUMN, 1).over(window),
        "demand_lag_7": F.lag(LABEL_COLUMN, 7).over(window),
        "moving_avg_7": from_cents(
            F.avg(to_cents(F.col(LABEL_COLUMN))).over(window.rowsBetween(-6, 0))
        ),
    }


def daily_features(totals_df: DataFrame) -> DataFrame:
    """Add `feature_columns` to the daily totals."""
    return totals_df.withColumns(feature_columns()).select(*DAILY_FEATURE_COLUMNS)


def get_latest_rows(totals_df: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest `num_rows` rows of each series, with their recency rank as `age` (1 is the latest)."""
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("transaction_date"))
    return totals_df.withColumn("age", F.row_number().over(recency_window)).filter(
        F.col("age") <= num_rows
    )


def observed_days(totals_df: DataFrame) -> DataFrame:
    """Return the daily totals usable for time-series analysis: those with non-null date, product, city and demand."""
    return totals_df.dropna(subset=[*SERIES_DAY_KEY, LABEL_COLUMN])
