"""Queries that plan stock and deliveries from forecasts, `stock_counts` and `supply_orders`."""

from pyspark.sql import DataFrame, SparkSession

from barrelcast.columns import TRANSACTION_COLUMNS
from barrelcast.operators import evaluation, gold, silver, supply
from barrelcast.plans import inputs
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.scratch import materialize


def _build_stock_projection(
    spark: SparkSession, data_dir: str, history: DataFrame
) -> DataFrame:
    stock_counts, orders = (
        read_dataset(spark, data_dir, name)
        for name in ("stock_counts", "supply_orders")
    )
    return supply.project_stock(
        inputs.week_forecast(spark, data_dir, history), stock_counts, orders
    )


def stock_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each series' stock over the forecast week from its latest count and open orders to find stockouts."""
    return _build_stock_projection(
        spark, data_dir, inputs.observed_days(spark, data_dir)
    ).drop("starting_stock")


def replenishment_plan(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write next week's order quantity for each series, based on its forecast, stock and open orders."""
    recent_history = materialize(
        gold.get_latest_rows(
            inputs.observed_days(spark, data_dir), supply.PLANNING_HISTORY_DAYS
        )
    )
    plan = supply.replenishment_plan(
        recent_history, _build_stock_projection(spark, data_dir, recent_history)
    )
    return (
        inputs.open_warehouse(spark, warehouse)
        .table("serving.replenishment_plan")
        .overwrite(plan)
    )


def depot_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the week's forecast to depots and transport modes based on each series' recent shipments."""
    transactions = silver.deduplicate(
        inputs.records(spark, data_dir).select(*TRANSACTION_COLUMNS, *supply.ROUTE)
    )
    transactions = materialize(transactions.drop("transaction_id"))
    history = gold.observed_days(gold.daily_totals(transactions))
    return supply.allocate_depot_loads(
        inputs.week_forecast(spark, data_dir, history), transactions
    )


def forecast_stock_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each run's logged forecasts at four safety margins, reporting unmet demand and excess stock."""
    return supply.backtest_stocking(
        evaluation.compute_forecast_errors(
            read_dataset(spark, data_dir, "forecast_log")
        )
    )


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual lead times per supplier and product to determine how far ahead to order."""
    return supply.compute_lead_times(read_dataset(spark, data_dir, "supply_orders"))
