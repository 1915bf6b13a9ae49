"""Column names for the tables in each layer.

A *series* is one (product, city) pair. Names are always compared exactly, and null is treated
as a distinct key value when grouping.
"""

SERIES_KEY = ("product_name", "destination_city")
SERIES_DAY_KEY = ("transaction_date", *SERIES_KEY)

# Column order matters: it sets the sort priority when deduplicating transactions.
TRANSACTION_VALUE_COLUMNS = (
    *SERIES_DAY_KEY,
    "demand_quantity",
    "unit_price_usd",
    "available_inventory",
)
TRANSACTION_COLUMNS = ("transaction_id", *TRANSACTION_VALUE_COLUMNS)
TRANSACTION_SCHEMA = """
    transaction_id string, transaction_date date, product_name string, destination_city string,
    demand_quantity double, unit_price_usd double, available_inventory int
"""

# Metadata added by the source systems; excluded from bronze and silver.
AUDIT_COLUMNS = ("ingestion_timestamp", "source_system", "operation_type")

LABEL_COLUMN = "total_demand"
PREDICTION_COLUMN = "predicted_demand"
LAG_COLUMNS = ("demand_lag_1", "demand_lag_7")
DEMAND_HISTORY_COLUMNS = (*LAG_COLUMNS, "moving_avg_7")

DAILY_TOTAL_COLUMNS = (
    *SERIES_DAY_KEY,
    LABEL_COLUMN,
    "avg_unit_price",
    "total_inventory",
)
DAILY_FEATURE_COLUMNS = (
    *DAILY_TOTAL_COLUMNS,
    "day_of_week",
    "month",
    *DEMAND_HISTORY_COLUMNS,
)

# Model features and their types. The numeric columns are inputs 0 to 6, in this order,
# followed by the one-hot encoded product and city.
MODEL_FEATURE_TYPES = {
    "avg_unit_price": "double",
    "total_inventory": "bigint",
    "day_of_week": "int",
    "month": "int",
    "demand_lag_1": "double",
    "demand_lag_7": "double",
    "moving_avg_7": "double",
    "product_name": "string",
    "destination_city": "string",
}
NUMERIC_FEATURES = tuple(name for name in MODEL_FEATURE_TYPES if name not in SERIES_KEY)

FEATURE_TABLE_COLUMNS = ("feature_uid", *SERIES_DAY_KEY, *NUMERIC_FEATURES)
LABEL_TABLE_COLUMNS = ("feature_uid", LABEL_COLUMN)
TRAINING_SET_COLUMNS = (*FEATURE_TABLE_COLUMNS, LABEL_COLUMN)
PREDICTION_TABLE_COLUMNS = (
    "feature_uid",
    *SERIES_DAY_KEY,
    LABEL_COLUMN,
    PREDICTION_COLUMN,
)
