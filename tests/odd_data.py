"""Small edge-case datasets for tests. All names, IDs and malformed lines are synthetic."""

import datetime as dt
import itertools
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_DATE = pa.date32()
_MOMENT = pa.timestamp("us")
_DOUBLE = pa.float64()
_INT, _BIGINT = pa.int32(), pa.int64()
_SERIES_DAY = {
    "transaction_date": _DATE,
    "product_name": _TEXT,
    "destination_city": _TEXT,
}

SCHEMAS = {
    "demand_transactions": {
        "transaction_id": _TEXT,
        **_SERIES_DAY,
        "demand_quantity": _DOUBLE,
        "unit_price_usd": _DOUBLE,
        "available_inventory": _INT,
        **dict.fromkeys(["origin_depot", "transport_mode", "remarks"], _TEXT),
        "ingestion_timestamp": _MOMENT,
        **dict.fromkeys(["source_system", "operation_type"], _TEXT),
    },
    "demand_csv_lines": {"file_name": _TEXT, "line_no": _BIGINT, "line_text": _TEXT},
    "stored_features": {
        "feature_uid": _TEXT,
        **_SERIES_DAY,
        "avg_unit_price": _DOUBLE,
        "total_inventory": _BIGINT,
        **dict.fromkeys(["day_of_week", "month"], _INT),
        **dict.fromkeys(["demand_lag_1", "demand_lag_7", "moving_avg_7"], _DOUBLE),
    },
    "stored_labels": {"feature_uid": _TEXT, "total_demand": _DOUBLE},
    "forecast_log": {
        "forecast_id": _BIGINT,
        **dict.fromkeys(["run_id", "feature_uid"], _TEXT),
        **_SERIES_DAY,
        **dict.fromkeys(["total_demand", "predicted_demand"], _DOUBLE),
        "scored_at": _MOMENT,
    },
    "model_runs": {
        **dict.fromkeys(["run_id", "model_name"], _TEXT),
        "model_version": _BIGINT,
        "started_at": _MOMENT,
        "run_status": _TEXT,
        **dict.fromkeys(
            ["n_estimators", "max_depth", "min_samples_split", "min_samples_leaf"], _INT
        ),
        **dict.fromkeys(
            [
                "total_records",
                "training_records",
                "validation_records",
                "testing_records",
            ],
            _BIGINT,
        ),
        **dict.fromkeys(["validation_mae", "validation_mse", "validation_r2"], _DOUBLE),
    },
    "encoder_categories": {
        **dict.fromkeys(["run_id", "source_column", "category"], _TEXT),
        "input_index": _INT,
    },
    "forest_nodes": {
        "run_id": _TEXT,
        **dict.fromkeys(["tree_no", "node_no", "input_index"], _INT),
        "threshold": _DOUBLE,
        "missing_left": pa.bool_(),
        **dict.fromkeys(["left_node", "right_node"], _INT),
        "node_value": _DOUBLE,
    },
    "stock_counts": {
        "count_id": _BIGINT,
        "stock_date": _DATE,
        **dict.fromkeys(["product_name", "destination_city"], _TEXT),
        "on_hand": _INT,
        "counted_at": _MOMENT,
    },
    "supply_orders": {
        "order_id": _BIGINT,
        "order_date": _DATE,
        **dict.fromkeys(["product_name", "destination_city", "supplier_name"], _TEXT),
        "ordered_quantity": _INT,
        "due_date": _DATE,
        "order_status": _TEXT,
        "received_date": _DATE,
        "received_quantity": _INT,
    },
}

# Baseline demand for each stationary series. The last two collide on the same feature key.
_DEMAND_LEVELS = {
    ("Diesel", "New York"): 900,
    ("Diesel", "New_York"): 40,
    ("Jet A.1", "Malm\u00f6"): 300,
    ("Jet A.1", "Malmo\u0308"): 120,
    ("`LPG` 50%", "O'Hara, East/West"): 600,
    ("A_B", "C"): 20,
    ("A", "B_C"): 70,
}
# The last two products sort one way by code point and the other way in UTF-16.
_PRODUCTS = [None, "", " ", "Diesel", "DIESEL", " diesel ", "\uff21", "\U0001f6e2"]
_CITIES = [None, "", "New York", "new  york", "Malm\u00f6"]
_AMOUNTS = [None, 0.0, -2.5, 1.0, 1.01, 1.005, 2.675, 0.125, 123456789.12]
_STOCKS = [None, -1, 0, 5, 2147483647]
_RUNS = ["run-a", "run-b", "run-c"]


def _date_range(start_date: str, num_days: int) -> list[dt.date]:
    return [
        dt.date.fromisoformat(start_date) + dt.timedelta(days=offset)
        for offset in range(num_days)
    ]


def _make_timestamp(day: dt.date, hours: float) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)


def _demand(rng: random.Random, level: int) -> float:
    return round(level * rng.uniform(0.8, 1.2), 2)


def _transactions(rng: random.Random) -> Iterator[tuple]:
    days = _date_range("2023-07-08", 14) + _date_range("2024-11-05", 45)

    def make_record(transaction_id, day, product, city, *measures) -> tuple:
        delay_hours = rng.choice(
            [None, -30, 0, 5, 5, 5, 18.5, 30, 7 * 24 + 18.5, 40 * 24]
        )
        ingested_at = (
            None
            if delay_hours is None
            else _make_timestamp(day or days[-1], delay_hours)
        )
        source_system = rng.choice([None, "erp", "ERP", "portal"])
        operation = rng.choice(
            [None, "INSERT", "INSERT", "UPDATE", "DELETE", " delete "]
        )
        return (
            transaction_id,
            day,
            product,
            city,
            *measures,
            "depot",
            None,
            "",
            ingested_at,
            source_system,
            operation,
        )

    def sample_edge_values() -> list:
        return [
            rng.choice(pool)
            for pool in (
                [None, *days[::9]],
                _PRODUCTS,
                _CITIES,
                _AMOUNTS,
                _AMOUNTS,
                _STOCKS,
            )
        ]

    ids = [f"T{i}" for i in range(len(days) * len(_DEMAND_LEVELS))]
    for transaction_id, (day, series) in zip(
        ids, itertools.product(days, _DEMAND_LEVELS), strict=True
    ):
        if rng.random() < 0.9:
            quantity = _demand(
                rng, _DEMAND_LEVELS[series] * (9 if rng.random() < 0.02 else 1)
            )
            yield make_record(
                transaction_id,
                day,
                *series,
                quantity,
                _demand(rng, 80),
                rng.randrange(1000),
            )
    for i in range(150):
        yield make_record(
            rng.choice([f"U{i}", f"U{i}", None, "", " T1", "t1", rng.choice(ids)]),
            *sample_edge_values(),
        )
    for _ in range(130):
        yield from [make_record("hot", *sample_edge_values())] * 2


def _generate_csv_lines(rng: random.Random) -> Iterator[tuple]:
    header = ",".join(list(SCHEMAS["demand_transactions"])[:7])
    valid_lines = [
        f'R{i},{day},"{product}","{city}",{_demand(rng, _DEMAND_LEVELS[product, city])},80.5,700,erp,INSERT'
        for i, (day, (product, city)) in enumerate(
            itertools.product(_date_range("2023-07-20", 40), _DEMAND_LEVELS)
        )
    ]
    lines_by_file = {
        "regular.csv": [f"{header},source_system,operation_type", *valid_lines],
        "by hand #1 [50%+].csv": [
            f"remarks,{header}",
            '"says ""hi"", twice",007,2023-07-21 23:59:59, Diesel ,New York, 1.25e2 ,+.5,-0',
            'back\\slash,"R1",2023-07-01,"","C:\\",1.,1e400,2147483648',
            "",
            "   ",
            ",H1,2023-02-30,Diesel,New York,1,1,1",
            ",H2,2023-07-21 24:00:00,Diesel,New York,n/a,NaN,1.0",
            ',H3,2023-7-1,Diesel,New York,"1,250.50",1d,0x10',
            ",H4,2023-07-22,Diesel",
            ",H5,2023-07-22,Diesel,New York,1,1,1,surplus",
            ",H5,2023-07-22,Diesel,New York,1,1,1,surplus",
            ",,,,,,,",
            f"remarks,{header}",
        ],
        "_réordonné.csv": [
            ",".join(reversed(header.split(","))),
            "5,2.5,3000000000,C,A_B,2023-07-25,0042",
        ],
        "no_city.csv": [
            header.replace("destination_city", "Destination_City"),
            "N1,2023-07-21,Diesel,Oslo,1,1,1",
        ],
        "no_records.csv": [header],
    }
    for file_name, lines in lines_by_file.items():
        yield from ((file_name, line_no, text) for line_no, text in enumerate(lines, 1))


def _generate_features(rng: random.Random) -> Iterator[tuple]:
    base_series = list(_DEMAND_LEVELS.items())[:-1]
    for day in _date_range("2023-04-20", 100):
        sparse_series = (
            [(("\uff21", ""), 10), (("\U0001f6e2", "new york"), 200)]
            if day.day in (1, 20, 21, 22)
            else []
        )
        unseen_series = (
            [(("Petrol", "Oslo"), 500)] if day > dt.date(2023, 7, 15) else []
        )
        for (product, city), level in base_series + sparse_series + unseen_series:
            price, *history = (
                None if rng.random() < 0.05 else _demand(rng, mean)
                for mean in (80, *[level] * 3)
            )
            date_parts = day.isoweekday() % 7 + 1, day.month
            yield f"{day}_{product}_{city}", day, product, city, price, rng.choice(
                _STOCKS
            ), *date_parts, *history


def _generate_labels(rng: random.Random, features: list[tuple]) -> Iterator[tuple]:
    for key, _, product, city, *_ in features:
        label = key, _demand(rng, _DEMAND_LEVELS.get((product, city), 200))
        yield from rng.choice(
            [[label]] * 20 + [[], [(key, None)], [label, label], [label, (key, -1.0)]]
        )
    yield from [
        (None, 5.0),
        (None, 5.0),
        (None, None),
        ("orphan", 7.0),
        ("orphan", 7.0),
        ("", 0.0),
    ]


def _generate_forecasts(rng: random.Random, features: list[tuple]) -> Iterator[tuple]:
    for forecast_id in range(240):
        keys = [
            None if rng.random() < 0.05 else value
            for value in rng.choice(features[:60])[:4]
        ]
        label = rng.choice([None, 0.0, 10.0, 10.0, 20.5])
        predicted = rng.choice([9.0, 11.0, 10.0, 25.25])
        forecast = (
            forecast_id,
            rng.choice(_RUNS),
            *keys,
            label,
            predicted,
            _make_timestamp(dt.date(2023, 6, 1), rng.randrange(3)),
        )
        yield from [forecast] * rng.choice([1, 1, 1, 2])
    yield 999, "run-alone", *features[0][:4], 0.0, 0.0, _make_timestamp(
        dt.date(2023, 6, 1), 0
    )


def _generate_runs(rng: random.Random) -> Iterator[tuple]:
    def make_run(run_id, model_name, version, mae, r2) -> tuple:
        status = rng.choice(["FINISHED", "FINISHED", "FAILED"])
        hyperparams = rng.choice([(100, 15, 5, 2), (None, None, None, None)])
        return (
            run_id,
            model_name,
            version,
            _make_timestamp(dt.date(2023, 6, 1), 0),
            status,
            *hyperparams,
            10,
            6,
            2,
            2,
            mae,
            mae,
            r2,
        )

    for version, (run_id, mae) in enumerate(
        zip(_RUNS, (50.0, 45.0, 45.0), strict=True), 1
    ):
        yield make_run(run_id, "demand_forest", version, mae, 0.9)
    for i in range(80):
        metrics = rng.choice([None, 1.0, 2.0, 2.0, 3.0, 4.0]), rng.choice(
            [None, -1.0, 0.89, 0.9, 0.95]
        )
        yield make_run(
            f"run-{i}", f"model {i % 8}", rng.choice([None, *range(1, 9)]), *metrics
        )


def _generate_categories(rng: random.Random) -> Iterator[tuple]:
    categories = [
        ("product_name", name) for name in ("Diesel", "Jet A.1", "", "unsold")
    ]
    categories += [
        ("destination_city", name) for name in ("New York", "Malm\u00f6", "", "Diesel")
    ]
    for run_id in _RUNS[:2]:
        yield from (
            (run_id, *category, index)
            for index, category in enumerate(rng.sample(categories, len(categories)), 7)
        )


def _nodes(rng: random.Random) -> Iterator[tuple]:
    thresholds = [80.0, 5.0, 4.0, 7.0, 0.0, 100.0, 300.0] + [0.5] * 8
    for run_id, (tree_no, depth) in itertools.product(
        _RUNS, {0: 4, 1: 5, 5: 0}.items()
    ):
        for node_no in range(2 ** (depth + 1) - 1):
            input_index = rng.randrange(len(thresholds))
            internal_split = (
                input_index,
                thresholds[input_index],
                rng.random() < 0.5,
                2 * node_no + 1,
                2 * node_no + 2,
            )
            split = (
                internal_split if node_no < 2**depth - 1 else (-1, 0.0, False, -1, -1)
            )
            yield run_id, tree_no, node_no, *split, rng.uniform(0, 900)


def _counts(rng: random.Random) -> Iterator[tuple]:
    days = _date_range("2024-12-17", 5)
    for count_id in range(60):
        series = rng.choice([*list(_DEMAND_LEVELS)[1:], (None, None)])
        stock_count = (
            count_id,
            rng.choice([None, *days]),
            *series,
            rng.choice([*_STOCKS, 700]),
            _make_timestamp(days[0], count_id % 3),
        )
        yield from [stock_count] * rng.choice([1, 1, 2])


def _generate_orders(rng: random.Random) -> Iterator[tuple]:
    for order_id in range(200):
        order_date, due_date, received_date = (
            rng.choice([None, *_date_range("2024-12-14", 15)]) for _ in range(3)
        )
        dimensions = *rng.choice([*_DEMAND_LEVELS, (None, None)]), rng.choice(
            [None, "Acme", "Acme", "ACME"]
        )
        status = rng.choice(
            [None, "OPEN", "open", "RECEIVED", "RECEIVED", "RECEIVED", "CANCELLED"]
        )
        order = (
            order_id,
            order_date,
            *dimensions,
            rng.choice(_STOCKS),
            due_date,
            status,
            received_date,
            rng.choice(_STOCKS),
        )
        yield from [order] * rng.choice([1, 1, 2])


def generate_edge_case_datasets(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all datasets with nulls, duplicates, ties, name collisions and a hot key on a third of transactions."""
    rng = random.Random(seed)
    features = list(_generate_features(rng))
    datasets = {
        "demand_transactions": list(_transactions(rng)),
        "demand_csv_lines": list(_generate_csv_lines(rng)),
        "stored_features": features,
        "stored_labels": list(_generate_labels(rng, features)),
        "forecast_log": list(_generate_forecasts(rng, features)),
        "model_runs": list(_generate_runs(rng)),
        "encoder_categories": list(_generate_categories(rng)),
        "forest_nodes": list(_nodes(rng)),
        "stock_counts": list(_counts(rng)),
        "supply_orders": list(_generate_orders(rng)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in datasets.items()}


def write_datasets(output_dir: Path, datasets: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per schema. Datasets that are not provided are written empty."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in datasets.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
