"""Tests for scoring with saved forests, checked against a row-by-row reference tree traversal."""

import datetime as dt
from collections import Counter
from itertools import groupby
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from barrelcast.columns import NUMERIC_FEATURES, SERIES_KEY
from barrelcast.models.scoring import Forest, Scorer, load_run_forest
from barrelcast.plans import inputs
from barrelcast.plans.scoring.queries import recursive_week_forecast
from barrelcast.plans.supply.queries import (
    depot_load_plan,
    replenishment_plan,
    stock_projection,
)
from barrelcast.sources.table import SchemaMismatchError
from tests.comparing import assert_rows_equal, connect_duckdb, query_definition


def make_single_row_predictor(forest: Forest):
    nodes = {(node.tree_no, node.node_no): node for node in forest.nodes.collect()}
    category_indices = {
        (entry.source_column, entry.category): entry.input_index
        for entry in forest.encoder.collect()
    }

    def get_leaf_value(node, feature_values: dict) -> float:
        while node.left_node != -1:
            value = feature_values.get(node.input_index, 0)
            goes_left = node.missing_left if value is None else value <= node.threshold
            node = nodes[node.tree_no, node.left_node if goes_left else node.right_node]
        return node.node_value

    def predict(numeric_values, categories) -> float:
        feature_values = dict(enumerate(numeric_values)) | {
            category_indices.get(key): 1
            for key in zip(SERIES_KEY, categories, strict=True)
        }
        return fmean(
            get_leaf_value(node, feature_values)
            for node in nodes.values()
            if node.node_no == 0
        )

    return predict


@pytest.fixture(scope="module")
def champion(spark, odd_dir) -> Forest:
    return inputs.champion(spark, odd_dir)[1]


def test_forest_exceeding_broadcast_limit_matches_reference_predictions(
    spark, odd_dir, champion
):
    predict = make_single_row_predictor(champion)
    for row in (
        Scorer(champion, broadcast_nodes=10)
        .predict(inputs.training_set(spark, odd_dir))
        .collect()
    ):
        expected = predict(
            [row[name] for name in NUMERIC_FEATURES], [row[name] for name in SERIES_KEY]
        )
        assert row.predicted_demand == pytest.approx(expected)


@pytest.fixture(scope="module")
def week_forecast(odd_dir, champion) -> list[tuple]:
    predict = make_single_row_predictor(champion)
    expected = []
    for *series_key, first_date, _, price, stock, recent_demand in query_definition(
        "series_states", odd_dir
    ):
        for horizon in range(1, 8):
            date = first_date + dt.timedelta(days=horizon - 1)
            lag_features = (
                recent_demand[0],
                recent_demand[6] if len(recent_demand) > 6 else 0,
                fmean(recent_demand[:7]),
            )
            recent_demand.insert(
                0,
                predict(
                    [
                        price,
                        stock,
                        date.isoweekday() % 7 + 1,
                        date.month,
                        *lag_features,
                    ],
                    series_key,
                ),
            )
            expected.append((*series_key, horizon, date, recent_demand[0]))
    return expected


def test_recursive_forecast_uses_prior_predictions_as_lags(
    spark, odd_dir, week_forecast
):
    assert_rows_equal(recursive_week_forecast(spark, odd_dir), week_forecast)


@pytest.fixture(scope="module")
def supplies(odd_dir, week_forecast) -> tuple[dict, Counter]:
    """Return each series' latest stock count before the forecast week, and inbound quantities by series and date."""
    first_date = min(row[3] for row in week_forecast)
    with connect_duckdb(odd_dir) as connection:
        stock_counts = connection.sql(f"""
            SELECT product_name, destination_city, stock_date, greatest(on_hand, 0) FROM stock_counts
            WHERE on_hand IS NOT NULL AND stock_date < '{first_date}' ORDER BY stock_date, counted_at, count_id
        """).fetchall()
        open_orders = connection.sql(f"""
            SELECT product_name, destination_city, greatest(due_date, '{first_date}'), sum(ordered_quantity)
            FROM (SELECT DISTINCT * FROM supply_orders)
            WHERE order_status = 'OPEN' AND ordered_quantity > 0 AND due_date IS NOT NULL GROUP BY ALL
        """).fetchall()
    return {row[:2]: row[2:] for row in stock_counts}, Counter(
        {row[:3]: row[3] for row in open_orders}
    )


def test_stock_projection_carries_daily_balance_forward(
    spark, odd_dir, week_forecast, supplies
):
    (stock_counts, inbound), expected = supplies, []
    for series_key, forecast_rows in groupby(week_forecast, lambda row: row[:2]):
        count_date, stock = stock_counts.get(series_key, (None, None))
        for *_, date, demand in forecast_rows:
            balance = count_date and stock + inbound[*series_key, date] - max(demand, 0)
            stock = count_date and max(balance, 0.0)
            unmet_demand = count_date and stock - balance
            expected.append(
                (
                    *series_key,
                    date,
                    count_date,
                    demand,
                    inbound[*series_key, date],
                    stock,
                    unmet_demand,
                )
            )
    assert_rows_equal(stock_projection(spark, odd_dir), expected)


def test_replenishment_covers_forecast_and_safety_stock_when_stock_is_known(
    spark, odd_dir, week_forecast, supplies
):
    observed_demand = {
        row[:3]: row[3] for row in query_definition("observed_days", odd_dir)
    }
    (stock_counts, inbound), expected = supplies, []
    for series_key, forecast_rows in groupby(week_forecast, lambda row: row[:2]):
        *_, dates, forecast = zip(*forecast_rows, strict=True)
        history = [
            observed_demand.get((dates[0] - dt.timedelta(days=lag), *series_key))
            for lag in range(1, 29)
        ]
        demand = sum(forecast) * fmean(quantity is not None for quantity in history)
        safety_stock = 1.645 * pstdev(quantity or 0.0 for quantity in history) * 7**0.5
        (count_date, stock), total_inbound = stock_counts.get(
            series_key, (None, None)
        ), sum(inbound[*series_key, date] for date in dates)
        order_quantity = count_date and max(
            0.0, demand + safety_stock - stock - total_inbound
        )
        expected.append(
            (
                *series_key,
                dates[0],
                stock,
                total_inbound,
                demand,
                safety_stock,
                order_quantity,
            )
        )
    assert {row[-1] and row[-1] > 0 for row in expected} == {None, 0.0, True}
    assert_rows_equal(replenishment_plan(spark, odd_dir), expected)


def test_depot_loads_sum_to_forecast(spark, odd_dir, week_forecast):
    totals = Counter()
    for product, _, _, date, demand in week_forecast:
        totals[date, product] += demand
    planned_df = (
        depot_load_plan(spark, odd_dir)
        .groupBy("forecast_date", "product_name")
        .sum("planned_demand")
    )
    assert_rows_equal(planned_df, [(*key, demand) for key, demand in totals.items()])


def test_missing_forest_preserves_rows_with_null_predictions(spark, odd_dir):
    features_df = inputs.training_set(spark, odd_dir)
    predictions_df = Scorer(
        load_run_forest(None, *inputs.load_saved_forests(spark, odd_dir)), explain=True
    ).predict(features_df)
    assert_rows_equal(
        predictions_df.select("predicted_demand", "base_value", "from_lags"),
        [(None, None, None)] * features_df.count(),
    )


def test_schema_mismatch_error_lists_missing_and_mistyped_features(
    spark, odd_dir, champion
):
    invalid_df = (
        inputs.training_set(spark, odd_dir)
        .drop("demand_lag_7")
        .withColumn("month", F.lit("May"))
    )
    with pytest.raises(
        SchemaMismatchError, match="month is string.*demand_lag_7 is absent"
    ):
        Scorer(champion).predict(invalid_df)
