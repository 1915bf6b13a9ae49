"""Daily fuel demand forecasting on Spark, from raw CSV files to scored predictions."""

__version__ = "0.1.0"
