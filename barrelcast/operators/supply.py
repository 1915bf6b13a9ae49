"""Forecast-driven inventory, replenishment and logistics planning.

A `forecast` has one `predicted_demand` per series and `forecast_date`, covers the same consecutive
days for every series, and should be materialized. Duplicate stock counts and orders are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, PREDICTION_COLUMN, SERIES_KEY

ROUTE = ("origin_depot", "transport_mode")
PLANNING_HISTORY_DAYS = 28


def _clip_at_zero(amount: Column) -> Column:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return F.when(amount < 0, 0).otherwise(amount)


def project_stock(
    forecast: DataFrame, stock_counts: DataFrame, orders: DataFrame
) -> DataFrame:
    """Project closing stock and unmet demand for each series and forecast date.

    The projection starts from the latest stock count before the first forecast date, regardless of age,
    and adds open orders on their due dates. Overdue orders arrive on the first day, and orders without
    a due date are ignored. Unmet demand is treated as lost sales. Negative counts and predictions are
    clipped to 0. Stock is null if the count is missing, or from the first null prediction onward.
    """
    first_day = F.lit(forecast.agg(F.min("forecast_date")).first()[0]).cast("date")
    latest_counts = (
        stock_counts.filter(
            F.col("on_hand").isNotNull() & (F.col("stock_date") < first_day)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(F.struct("stock_date", "counted_at", "count_id", "on_hand")).alias(
                "latest"
            )
        )
    )
    arrivals = (
        orders.filter(
            "order_status = 'OPEN' AND ordered_quantity > 0 AND due_date IS NOT NULL"
        )
        .select(
            "order_id",
            *SERIES_KEY,
            F.greatest("due_date", first_day).alias("forecast_date"),
            "ordered_quantity",
        )
        .distinct()
        .groupBy(*SERIES_KEY, "forecast_date")
        .agg(F.sum("ordered_quantity").alias("arriving"))
    )
    daily_df = forecast.join(arrivals, [*SERIES_KEY, "forecast_date"], "left").fillna(
        {"arriving": 0}
    )

    # `unbounded` is the stock balance if it could go negative; its largest deficit to date equals cumulative lost sales.
    window = Window.partitionBy(*SERIES_KEY).orderBy("forecast_date")
    net_change = F.sum(
        F.col("arriving") - _clip_at_zero(F.col(PREDICTION_COLUMN))
    ).over(window)
    has_predictions = F.bool_and(F.col(PREDICTION_COLUMN).isNotNull()).over(window)
    balance = F.col("unbounded")
    lost_sales = F.col("lost")
    return (
        daily_df.join(latest_counts, list(SERIES_KEY), "left")
        .withColumn("starting_stock", _clip_at_zero(F.col("latest.on_hand")))
        .withColumn(
            "unbounded", F.when(has_predictions, F.col("starting_stock") + net_change)
        )
        .withColumn(
            "lost",
            F.when(balance.isNotNull(), _clip_at_zero(0 - F.min(balance).over(window))),
        )
        .select(
            *(
                *SERIES_KEY,
                "forecast_date",
                F.col("latest.stock_date").alias("count_date"),
                PREDICTION_COLUMN,
                "arriving",
            ),
            (balance + lost_sales).alias("closing_stock"),
            (lost_sales - F.lag(lost_sales, 1, 0.0).over(window)).alias("unmet_demand"),
            "starting_stock",
        )
    )


def replenishment_plan(
    daily_df: DataFrame, projection: DataFrame, safety_factor: float = 1.645
) -> DataFrame:
    """Compute each series' order quantity for the `project_stock` horizon, net of stock and open orders.

    Models are trained only on days with sales, so the forecast is scaled by the fraction of the last
    `PLANNING_HISTORY_DAYS` on which the series has sales in `daily_df`. Safety stock is `safety_factor`
    standard deviations of demand over the horizon; the default targets a 95% service level.
    The quantity is null for a series with no stock count.
    """
    horizon_totals = projection.groupBy(*SERIES_KEY).agg(
        F.min("forecast_date").alias("first_date"),
        F.max("starting_stock").alias("stock"),
        F.sum("arriving").alias("arriving"),
        F.count("*").alias("horizon"),
        F.sum(PREDICTION_COLUMN).alias("forecast"),
    )
    recent_demand = F.when(
        F.datediff("first_date", "transaction_date") <= PLANNING_HISTORY_DAYS,
        F.col(LABEL_COLUMN),
    )
    mean, mean_square = (
        F.zeroifnull(F.sum(recent_demand**power)) / PLANNING_HISTORY_DAYS
        for power in (1, 2)
    )
    daily_variance = F.greatest(mean_square - mean * mean, F.lit(0.0))
    requirements = (
        daily_df.join(horizon_totals, list(SERIES_KEY))
        .groupBy(*horizon_totals.columns)
        .agg(
            (F.col("forecast") * F.count(recent_demand) / PLANNING_HISTORY_DAYS).alias(
                "expected_demand"
            ),
            (safety_factor * F.sqrt(daily_variance * F.col("horizon"))).alias(
                "safety_stock"
            ),
        )
    )
    shortfall = (
        F.col("expected_demand")
        + F.col("safety_stock")
        - F.col("stock")
        - F.col("arriving")
    )
    return requirements.withColumn("order_quantity", _clip_at_zero(shortfall)).drop(
        "horizon", "forecast"
    )


def allocate_depot_loads(forecast: DataFrame, transactions: DataFrame) -> DataFrame:
    """Allocate the forecast by date, product and `ROUTE`, treating a null depot or mode as a distinct value.

    Each series is split in proportion to its shipped quantity over the `PLANNING_HISTORY_DAYS` ending at its
    latest shipment. A series with no shipments is assigned entirely to the route with a null depot and mode.
    """
    shipments = (
        transactions.filter("transaction_date IS NOT NULL AND demand_quantity > 0")
        .groupBy(*SERIES_KEY, *ROUTE, "transaction_date")
        .agg(F.sum("demand_quantity").alias("quantity"))
    )
    window = Window.partitionBy(*SERIES_KEY)
    shares = (
        shipments.withColumn(
            "age",
            F.datediff(F.max("transaction_date").over(window), "transaction_date"),
        )
        .filter(F.col("age") < PLANNING_HISTORY_DAYS)
        .groupBy(*SERIES_KEY, *ROUTE)
        .agg(F.sum("quantity").alias("quantity"))
        .withColumn("share", F.col("quantity") / F.sum("quantity").over(window))
    )
    allocated_demand = F.col(PREDICTION_COLUMN) * F.coalesce("share", F.lit(1.0))
    by_route = forecast.join(shares, list(SERIES_KEY), "left").groupBy(
        "forecast_date", "product_name", *ROUTE
    )
    return by_route.agg(
        F.sum(allocated_demand).alias("planned_demand"),
        F.count("*").alias("city_count"),
    )


def backtest_stocking(
    scored_df: DataFrame, margins_pct: Sequence[int] = (0, 10, 25, 50)
) -> DataFrame:
    """Backtest an order-up-to policy on the output of `compute_forecast_errors`.

    Reports ordered quantity, missed demand and leftover stock per run, series and safety margin.
    Each day, stock is replenished up to the prediction plus the margin, and any excess is kept.
    Unmet demand is treated as lost sales, and leftover stock carries over to the next day.
    Negative demand and predictions are clipped to 0.
    """

    def make_window(*extra_keys: str) -> WindowSpec:
        return Window.partitionBy("run_id", *SERIES_KEY, *extra_keys).orderBy(
            "transaction_date", "feature_uid"
        )

    demand, target, cum_demand, leftover, carryover = map(
        F.col, ("demand", "target", "sold", "leftover", "carried")
    )
    daily_df = (
        scored_df.dropna(subset=["transaction_date", *SERIES_KEY])
        .withColumn("demand", _clip_at_zero(F.col(LABEL_COLUMN)))
        .withColumn("sold", F.sum(demand).over(make_window()))
        .withColumn("margin_pct", F.explode(F.lit(list(margins_pct))))
        .withColumn(
            "target",
            _clip_at_zero(F.col(PREDICTION_COLUMN)) * (1 + F.col("margin_pct") / 100),
        )
        # Leftover stock is the maximum, over all days to date, of that day's surplus minus all subsequent demand.
        .withColumn(
            "leftover",
            F.max(_clip_at_zero(target - demand) + cum_demand).over(
                make_window("margin_pct")
            )
            - cum_demand,
        )
        .withColumn("carried", F.lag(leftover, 1, 0.0).over(make_window("margin_pct")))
    )
    return daily_df.groupBy("run_id", *SERIES_KEY, "margin_pct").agg(
        F.count("*").alias("day_count"),
        F.sum(_clip_at_zero(target - carryover)).alias("ordered_quantity"),
        F.sum(_clip_at_zero(demand - F.greatest(target, carryover))).alias(
            "missed_demand"
        ),
        F.avg(leftover).alias("mean_leftover"),
        F.max_by(leftover, F.struct("transaction_date", "feature_uid")).alias(
            "final_leftover"
        ),
    )


def compute_lead_times(orders: DataFrame) -> DataFrame:
    """Compute open orders, lead time statistics and the on-time in-full (OTIF) rate per supplier and product.

    An order has a lead time if it was received on or after its order date. It counts as OTIF only if
    its dates and quantities confirm it. Orders are pre-aggregated by lead time, so the exact 90th
    percentile does not require sorting all of a large supplier's orders.
    """
    key = ["supplier_name", "product_name"]
    elapsed_days = F.datediff("received_date", "order_date")
    is_otif = F.expr(
        "received_date <= due_date AND received_quantity >= ordered_quantity"
    )
    per_lead_time = (
        orders.filter(F.col("order_status").isin("OPEN", "RECEIVED"))
        .select(
            *(
                "order_id",
                *key,
                (F.col("order_status") == "OPEN").alias("is_open"),
                is_otif.alias("is_reliable"),
            ),
            F.when(
                (F.col("order_status") == "RECEIVED") & (elapsed_days >= 0),
                elapsed_days,
            ).alias("lead_days"),
        )
        .distinct()
        .groupBy(*key, "lead_days")
        .agg(
            F.count_if("is_open").alias("open"),
            F.count("lead_days").alias("timed"),
            F.count_if(F.col("is_reliable") & F.col("lead_days").isNotNull()).alias(
                "reliable"
            ),
        )
    )
    window = Window.partitionBy(*key)
    lead_days = F.col("lead_days")
    order_count = F.col("timed")
    with_stats = per_lead_time.withColumns(
        {
            "mean": F.try_divide(
                F.sum(lead_days * order_count).over(window),
                F.sum(order_count).over(window),
            ),
            "reaches_p90": 10 * F.sum(order_count).over(window.orderBy(lead_days))
            >= 9 * F.sum(order_count).over(window),
        }
    )
    sum_of_squares = F.sum((lead_days - F.col("mean")) ** 2 * order_count)
    return with_stats.groupBy(*key).agg(
        F.sum("open").alias("open_orders"),
        F.sum(order_count).alias("timed_orders"),
        F.max("mean").alias("mean_lead_days"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(order_count) - 1)).alias(
            "std_lead_days"
        ),
        F.min(F.when(F.col("reaches_p90"), lead_days)).alias("p90_lead_days"),
        F.try_divide(F.sum("reliable"), F.sum(order_count)).alias("on_time_in_full"),
    )
