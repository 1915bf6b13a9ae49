"""Tests for stock, order and logistics operators, using hand-computed expected values."""

import datetime as dt

from barrelcast.operators import supply
from tests.building import day, make_df
from tests.comparing import assert_rows_equal

SERIES_SCHEMA = "product_name string, destination_city string"
FORECAST_SCHEMA = f"{SERIES_SCHEMA}, forecast_date date, predicted_demand double"
ORDERS_SCHEMA = f"""
    order_id bigint, {SERIES_SCHEMA}, order_status string, ordered_quantity int, due_date date,
    order_date date, received_date date, received_quantity int, supplier_name string
"""
OSLO = ("Diesel", "Oslo")
BERGEN = ("Diesel", "Bergen")
TURKU = ("Diesel", "Turku")


def test_stock_projection_starts_from_latest_count_without_backorders(spark):
    oslo_forecast = [
        (*OSLO, day(10 + offset), demand)
        for offset, demand in enumerate([4.0, 12.0, -1.0, 2.0, None, 1.0])
    ]
    forecast_df = make_df(
        spark,
        FORECAST_SCHEMA,
        *oslo_forecast,
        (*BERGEN, day(10), 1.0),
        (*TURKU, day(10), 1.0),
    )
    early = dt.datetime(2024, 1, 8, 1)
    late = dt.datetime(2024, 1, 8, 2)
    stock_counts_df = make_df(
        spark,
        f"count_id bigint, {SERIES_SCHEMA}, stock_date date, counted_at timestamp_ntz, on_hand int",
        *[
            (1, *OSLO, day(7), late, 99),
            (2, *OSLO, day(7), late, 10),
            (3, *OSLO, day(7), early, 99),
        ],
        *[
            (4, *OSLO, day(9), late, None),
            (5, *OSLO, day(10), late, 99),
            (6, *TURKU, day(1), late, -5),
        ],
    )
    orders_df = make_df(
        spark,
        ORDERS_SCHEMA,
        *[(1, *OSLO, "OPEN", 3, day(2))] * 2,
        *[
            (2, *OSLO, "OPEN", 5, day(12)),
            (3, *OSLO, "OPEN", 99, None),
            (4, *OSLO, "OPEN", -9, day(12)),
        ],
        (5, *OSLO, "RECEIVED", 99, day(12)),
    )
    projection_df = supply.project_stock(forecast_df, stock_counts_df, orders_df)
    projection_df = projection_df.drop(
        "product_name", "predicted_demand", "starting_stock"
    )
    outcomes = [
        (3, 9.0, 0.0),
        (0, 0.0, 3.0),
        (5, 5.0, 0.0),
        (0, 3.0, 0.0),
        (0, None, None),
        (0, None, None),
    ]
    expected_oslo = [
        ("Oslo", day(10 + offset), day(7), *outcome)
        for offset, outcome in enumerate(outcomes)
    ]
    assert_rows_equal(
        projection_df,
        [
            *expected_oslo,
            ("Bergen", day(10), None, 0, None, None),
            ("Turku", day(10), day(1), 0, 0.0, 1.0),
        ],
    )


def test_forecast_is_allocated_by_shipment_share_over_last_28_days(spark):
    forecast_df = make_df(
        spark,
        FORECAST_SCHEMA,
        (*OSLO, day(60), 8.0),
        (*BERGEN, day(60), 5.0),
        (*TURKU, day(60), 1.0),
    )
    shipments_df = make_df(
        spark,
        f"{SERIES_SCHEMA}, transaction_date date, demand_quantity double, origin_depot string, transport_mode string",
        *[
            (*OSLO, day(1), 99.0, "old", "rail"),
            (*OSLO, day(2), 3.0, "north", "rail"),
            (*OSLO, day(29), 1.0),
        ],
        *[(*OSLO, day(50), -4.0, "returns", "rail"), (*OSLO, None, 99.0, "undated")],
        (*TURKU, day(1), 2.0, "north", "rail"),
    )
    loads_df = supply.allocate_depot_loads(forecast_df, shipments_df).drop(
        "forecast_date", "product_name"
    )
    assert_rows_equal(loads_df, [("north", "rail", 7.0, 2), (None, None, 7.0, 2)])


def test_backtest_carries_forward_surplus_stock_but_not_unmet_demand(spark):
    daily_demand = [(10.0, 4.0), (2.0, -1.0), (-3.0, 9.0), (4.0, 1.0)]
    scored_df = make_df(
        spark,
        f"run_id string, {SERIES_SCHEMA}, transaction_date date, "
        "predicted_demand double, total_demand double, feature_uid string",
        *(
            ("run", *OSLO, day(5 * i), *quantities)
            for i, quantities in enumerate(daily_demand)
        ),
        ("run", *OSLO, None, 99.0, 99.0),
    )
    backtest_df = supply.backtest_stocking(scored_df, [0, 50]).drop(
        "run_id", "product_name", "destination_city"
    )
    assert_rows_equal(
        backtest_df, [(0, 4, 14.0, 3.0, 3.75, 3.0), (50, 4, 19.0, 0.0, 7.25, 5.0)]
    )


def test_lead_times_use_only_received_orders_with_valid_dates(spark):
    valid_diesel_orders = [
        (
            lead_days,
            *OSLO,
            "RECEIVED",
            5,
            day(4),
            day(1),
            day(1 + lead_days),
            5 if lead_days else None,
        )
        for lead_days in range(11)
    ]
    edge_case_orders = [
        (20, *OSLO, "RECEIVED", 5, day(9), day(2), day(1), 5),
        (21, *OSLO, "CANCELLED", 5, day(9), day(1), day(2), 5),
        (22, "Petrol", None, "RECEIVED", 5, day(9), day(1), day(3), 4),
        (23, None, None, "OPEN"),
    ]
    report_df = supply.compute_lead_times(
        make_df(
            spark,
            ORDERS_SCHEMA,
            *valid_diesel_orders,
            *edge_case_orders,
            *edge_case_orders,
        )
    ).drop("supplier_name")
    expected_diesel = ("Diesel", 0, 11, 5.0, 11**0.5, 9, 3 / 11)
    expected_petrol = ("Petrol", 0, 1, 2.0, None, 2, 0.0)
    assert_rows_equal(
        report_df,
        [expected_diesel, expected_petrol, (None, 1, 0, None, None, None, None)],
    )
