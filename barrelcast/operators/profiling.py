"""Data profiling for the raw extract, using bounded memory per result row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import SERIES_KEY
from barrelcast.functions.names import exact_column
from barrelcast.functions.reports import aggregate_lines

_SKETCH_BITS = 15  # 2^15 registers: a standard error of 0.6%
_QUANTILE_ACCURACY = 2_000  # a rank error of at most 0.05%
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the exact null count and approximate distinct count of each column."""

    def build_profile_exprs(name: str) -> list[Column]:
        column = exact_column(name)
        # Hash first so the sketch supports any type and counts empty strings, which it would otherwise ignore.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )
        return [
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_rows"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        ]

    return aggregate_lines(df, map(build_profile_exprs, df.columns))


def estimate_quantity_quantiles(transactions_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order quantity per series."""
    estimates = F.percentile_approx(
        "demand_quantity", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_exprs = (
        estimates[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    non_null_df = transactions_df.filter(F.col("demand_quantity").isNotNull())
    return non_null_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("transactions"), *quantile_exprs
    )


def find_heavy_hitter_series(
    records_df: DataFrame, min_percent: float = 1.0
) -> DataFrame:
    """Return series that account for at least `min_percent` of the records with a non-null product and city.

    Counts are partially aggregated before the shuffle, so an exact count costs little more than a sketch.
    """
    non_null_df = records_df.dropna(subset=list(SERIES_KEY))
    total_rows = non_null_df.count()
    series_counts_df = non_null_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("estimated_rows")
    )
    heavy_hitters_df = series_counts_df.filter(
        F.col("estimated_rows") * 100 >= total_rows * min_percent
    )
    return heavy_hitters_df.withColumn("total_rows", F.lit(total_rows).cast("bigint"))
