"""Queries over the archived CSV delivery, `demand_csv_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.columns import TRANSACTION_COLUMNS
from barrelcast.operators.bronze import infer_column_types
from barrelcast.plans import inputs
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.deliveries import Delivery


def bronze_view(bronze: DataFrame) -> DataFrame:
    """Select a fixed set of bronze columns, regardless of the delivery's CSV headers."""
    remarks = (
        F.col("remarks") if "remarks" in bronze.columns else F.lit(None).cast("string")
    )
    return bronze.select("file_name", *TRANSACTION_COLUMNS, remarks.alias("remarks"))


def _read_archived_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_archive(read_dataset(spark, data_dir, "demand_csv_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its records to detect schema drift before loading."""
    return infer_column_types(_read_archived_delivery(spark, data_dir))
