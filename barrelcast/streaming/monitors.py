"""Monitoring tables for the transaction feed and for forecast errors.

Neither stream uses a watermark, because every row must count toward its window however late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelcast.columns import LABEL_COLUMN, PREDICTION_COLUMN
from barrelcast.functions.statistics import error_metrics
from barrelcast.models.selection import DEFAULT_GATE, QualityGate
from barrelcast.operators.arrivals import hourly_arrivals
from barrelcast.sources.table import by_month
from barrelcast.sources.warehouse import Warehouse
from barrelcast.streaming.sinks import Trigger, start_aggregation_stream


class ArrivalMonitor:
    """Maintains the `hourly_arrivals` aggregation, with one state row per hour and source system."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table("live.arrivals.hours")

    def start(self, records: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start monitoring a stream of records."""
        key = ["arrival_date", "arrival_hour", "source_system"]
        return start_aggregation_stream(
            hourly_arrivals(records),
            self._table,
            key,
            by_month("arrival_date"),
            trigger,
        )

    def read(self) -> DataFrame:
        """Read the monitoring table."""
        return self._table.read()


class ErrorMonitor:
    """Tracks each run's error metrics over sliding seven-day windows and flags those below the quality gate."""

    def __init__(self, warehouse: Warehouse, quality_gate: QualityGate = DEFAULT_GATE):
        self._table = warehouse.table("live.forecast_errors.weeks")
        self._gate = quality_gate

    def start(self, forecasts: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start monitoring a stream of logged forecasts, deduplicated by `forecast_id`."""
        sliding_window = F.window(
            F.col("transaction_date").cast("timestamp_ntz"), "7 days", "1 day"
        )
        window_metrics = (
            forecasts.dropna(subset=["transaction_date", LABEL_COLUMN])
            .dropDuplicates(["forecast_id"])
            .groupBy("run_id", sliding_window)
            .agg(*error_metrics(F.col(LABEL_COLUMN), F.col(PREDICTION_COLUMN)))
        )
        report = window_metrics.select(
            "run_id",
            F.col("window.start").cast("date").alias("window_start"),
            "scored_rows",
            "mae",
            "r2",
            (F.col("r2") < self._gate.min_r2).eqNullSafe(True).alias("below_gate"),
        )
        return start_aggregation_stream(
            report,
            self._table,
            ["run_id", "window_start"],
            by_month("window_start"),
            trigger,
        )

    def read(self) -> DataFrame:
        """Read the monitoring table."""
        return self._table.read()
