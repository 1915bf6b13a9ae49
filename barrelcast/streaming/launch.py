"""Launch streaming jobs by name against the configured warehouse."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from barrelcast.config import JobConfig
from barrelcast.sources.datasets import stream_parquet
from barrelcast.sources.deliveries import stream_files
from barrelcast.sources.warehouse import Warehouse
from barrelcast.streaming.closed_days import ClosedDaysStream
from barrelcast.streaming.forecasts import RealisedErrorStream, ScoringStream
from barrelcast.streaming.ingest import BronzeStream
from barrelcast.streaming.layers import (
    DailyTotalsStream,
    LatestFeaturesStream,
    SilverStream,
)
from barrelcast.streaming.monitors import ArrivalMonitor, ErrorMonitor
from barrelcast.streaming.sinks import StreamingJob, Trigger

_STREAMS_WITHOUT_CONFIG = {
    "bronze": BronzeStream,
    "silver": SilverStream,
    "daily-totals": DailyTotalsStream,
    "latest-features": LatestFeaturesStream,
    "arrivals": ArrivalMonitor,
    "realised-errors": RealisedErrorStream,
}
STREAM_NAMES = (*_STREAMS_WITHOUT_CONFIG, "closed-days", "forecast-errors", "scoring")


def start_named_stream(
    spark: SparkSession,
    config: JobConfig,
    name: str,
    input_paths: Sequence[str],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start or resume one of `STREAM_NAMES`. The bronze job reads a folder of CSV files; the others read Parquet."""
    read_stream = stream_files if name == "bronze" else stream_parquet
    return _build_job(spark, config, name).start(
        *(read_stream(spark, path) for path in input_paths), trigger=trigger
    )


def _build_job(spark: SparkSession, config: JobConfig, name: str) -> StreamingJob:
    warehouse = Warehouse(spark, config.warehouse)
    if name == "closed-days":
        return ClosedDaysStream(warehouse, config.closing)
    if name == "forecast-errors":
        return ErrorMonitor(warehouse, config.gate)
    if name == "scoring":
        registry = config.open_registry(spark)
        run_id = registry.resolve(config.model_name, config.predict_with).run_id
        return ScoringStream(warehouse, run_id, registry.load_forest(run_id))
    return _STREAMS_WITHOUT_CONFIG[name](warehouse)
