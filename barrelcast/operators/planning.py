"""Metrics for sales and inventory planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, SERIES_KEY, SERIES_DAY_KEY
from barrelcast.functions.dates import month_start
from barrelcast.functions.decimals import DecimalSum, to_cents
from barrelcast.functions.statistics import is_non_constant
from barrelcast.operators.gold import series_window


def build_demand_rollup(transactions_df: DataFrame) -> DataFrame:
    """Aggregate transaction count, demand and revenue by every combination of month, product and city.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for month, 2 for product and 1 for
    city. Pre-aggregating at the finest grain avoids expanding every transaction into the cube's
    eight grouping sets.
    """
    preaggregated_df = transactions_df.groupBy(
        month_start().alias("month_start"), *SERIES_KEY
    ).agg(
        F.count("*").alias("transactions"),
        *DecimalSum.of("demand_quantity").as_columns("demand"),
        *DecimalSum.of_products("demand_quantity", "unit_price_usd").as_columns(
            "revenue"
        ),
    )
    dimensions = ["month_start", *SERIES_KEY]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in preaggregated_df.columns
        if name not in dimensions
    ]
    cube_df = preaggregated_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"), *sum_exprs
    )
    return cube_df.select(
        "rollup_level",
        *dimensions,
        "transactions",
        DecimalSum.from_columns("demand").total().alias("total_demand"),
        DecimalSum.from_columns("revenue").total().alias("revenue_usd"),
    )


def compute_inventory_cover(daily_features_df: DataFrame) -> DataFrame:
    """Summarize days of cover (inventory divided by moving average demand) per series and month."""
    valid_df = daily_features_df.dropna(subset=list(SERIES_DAY_KEY)).filter(
        "total_inventory >= 0 AND moving_avg_7 > 0"
    )
    days_of_cover = F.col("total_inventory") / F.col("moving_avg_7")
    return valid_df.groupBy(*SERIES_KEY, month_start().alias("month_start")).agg(
        F.count("*").alias("day_count"),
        F.min(days_of_cover).alias("min_cover"),
        F.median(days_of_cover).alias("median_cover"),
        F.max(days_of_cover).alias("max_cover"),
    )


def find_shortage_episodes(daily_df: DataFrame) -> DataFrame:
    """Group each series' consecutive rows with inventory below demand into shortage episodes."""
    window = series_window()
    is_shortage = (F.col("total_inventory") < F.col(LABEL_COLUMN)).eqNullSafe(True)
    flagged_df = daily_df.withColumns(
        {
            "covered_rows_so_far": F.count_if(~is_shortage).over(window),
            "is_last": F.lead("transaction_date").over(window).isNull(),
        }
    )
    episodes_df = (
        flagged_df.filter(is_shortage)
        .groupBy(*SERIES_KEY, "covered_rows_so_far")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.max("transaction_date").alias("end_date"),
            F.count("*").alias("short_days"),
            (
                F.sum(to_cents(F.col(LABEL_COLUMN) - F.col("total_inventory"))) / 100
            ).alias("shortfall"),
            F.bool_or("is_last").alias("is_open"),
        )
    )
    return episodes_df.drop("covered_rows_so_far")


def estimate_price_elasticity(daily_df: DataFrame) -> DataFrame:
    """Estimate price elasticity per product by regressing log demand on log price with city fixed effects."""
    log_price = F.ln("avg_unit_price")
    log_demand = F.ln(LABEL_COLUMN)
    price_varies = is_non_constant(F.col("avg_unit_price"))
    series_stats_df = (
        daily_df.filter((F.col(LABEL_COLUMN) > 0) & (F.col("avg_unit_price") > 0))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("day_count"),
            F.when(price_varies, F.regr_sxy(log_demand, log_price)).alias(
                "co_movement"
            ),
            F.when(price_varies, F.regr_sxx(log_demand, log_price)).alias(
                "price_movement"
            ),
        )
    )
    return series_stats_df.groupBy("product_name").agg(
        F.sum("day_count").alias("day_count"),
        F.count("*").alias("city_count"),
        F.try_divide(F.sum("co_movement"), F.sum("price_movement")).alias("elasticity"),
    )
