"""Streaming ingestion of CSV files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barrelcast.columns import TRANSACTION_SCHEMA
from barrelcast.jobs.layers import as_bronze, warn_of_refused_files
from barrelcast.operators import bronze
from barrelcast.sources.deliveries import Delivery
from barrelcast.sources.warehouse import Warehouse
from barrelcast.streaming.sinks import Trigger, append_once, start_stream


class BronzeStream:
    """Parses each file using its own header and appends its records exactly once."""

    def __init__(self, warehouse: Warehouse):
        self.refused_files = warehouse.table("live.bronze.refused_files")
        self._table = warehouse.table("live.bronze.transactions")

    def start(self, files: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start ingesting from `deliveries.stream_files`. Files missing a required column are recorded and skipped."""
        self._table.create_if_absent(
            StructType.fromDDL(f"file_name string, {TRANSACTION_SCHEMA}")
        )
        return start_stream(files, self._write_batch, self._table, trigger)

    def read(self) -> DataFrame:
        """Read the bronze table."""
        return self._table.read()

    def _write_batch(self, files: DataFrame, batch_id: int) -> None:
        delivery = Delivery.from_listing(files)
        rejected_files = bronze.refused_files(delivery)
        warn_of_refused_files(rejected_files, self.refused_files)
        append_once(self.refused_files, rejected_files, batch_id)
        append_once(self._table, as_bronze(bronze.parse_records(delivery)), batch_id)
