"""Queries that replay a full dataset through a streaming job in micro-batches and return the final table.

Each batch spans many days, so the tables are partitioned by month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.plans import inputs
from barrelcast.plans.ingestion.queries import bronze_view
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.replay import Replay, run_replays
from barrelcast.sources.table import by_month
from barrelcast.streaming.forecasts import RealisedErrorStream, ScoringStream
from barrelcast.streaming.ingest import BronzeStream
from barrelcast.streaming.layers import (
    DailyTotalsStream,
    LatestFeaturesStream,
    SilverStream,
)
from barrelcast.streaming.monitors import ArrivalMonitor, ErrorMonitor
from barrelcast.streaming.sinks import StreamingJob

NUM_BATCHES = 3


def _replay_in_arrival_order(spark: SparkSession, data_dir: str) -> Replay:
    arrival_time = F.coalesce(
        "ingestion_timestamp", F.col("transaction_date").cast("timestamp_ntz")
    )
    return Replay.in_order(inputs.records(spark, data_dir), arrival_time, NUM_BATCHES)


def _replay_shuffled(spark: SparkSession, data_dir: str, dataset: str) -> Replay:
    return Replay.shuffled(read_dataset(spark, data_dir, dataset), NUM_BATCHES)


def _run_streaming_job(job: StreamingJob, *replays: Replay) -> DataFrame:
    run_replays(job.start(*(replay.stream for replay in replays)), *replays)
    return job.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered CSV file into bronze exactly once as it arrives in the source folder."""
    job = BronzeStream(inputs.create_scratch_warehouse(spark))
    return bronze_view(
        _run_streaming_job(
            job,
            Replay.of_files(
                read_dataset(spark, data_dir, "demand_csv_lines"), NUM_BATCHES
            ),
        )
    )


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming transactions into the silver table."""
    return _run_streaming_job(
        SilverStream(inputs.create_scratch_warehouse(spark), by_month),
        _replay_in_arrival_order(spark, data_dir),
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily totals incrementally, retracting records superseded by a later duplicate."""
    job = DailyTotalsStream(inputs.create_scratch_warehouse(spark), by_month)
    return _run_streaming_job(job, _replay_in_arrival_order(spark, data_dir))


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest feature row per series for serving."""
    job = LatestFeaturesStream(inputs.create_scratch_warehouse(spark), by_month)
    return _run_streaming_job(job, _replay_in_arrival_order(spark, data_dir))


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly volume, late records and missing keys per source system."""
    return _run_streaming_job(
        ArrivalMonitor(inputs.create_scratch_warehouse(spark)),
        _replay_in_arrival_order(spark, data_dir),
    )


def stream_champion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rows of `stored_features` with the champion's saved forest as they arrive."""
    job = ScoringStream(
        inputs.create_scratch_warehouse(spark), *inputs.champion(spark, data_dir)
    )
    return _run_streaming_job(job, _replay_shuffled(spark, data_dir, "stored_features"))


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's error over sliding seven-day windows and flag windows that fail the quality gate."""
    job = ErrorMonitor(inputs.create_scratch_warehouse(spark))
    return _run_streaming_job(job, _replay_shuffled(spark, data_dir, "forecast_log"))


def stream_forecast_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the forecast and label streams, in either arrival order, to compute each forecast's realised error."""
    job = RealisedErrorStream(inputs.create_scratch_warehouse(spark), by_month)
    forecasts = _replay_shuffled(spark, data_dir, "forecast_log")
    labels = _replay_shuffled(spark, data_dir, "stored_labels")
    return _run_streaming_job(job, forecasts, labels)
