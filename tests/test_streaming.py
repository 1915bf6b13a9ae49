"""Streaming tests for mid-batch failure recovery, record retraction and daily window finalization."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from barrelcast.columns import TRANSACTION_SCHEMA
from barrelcast.plans import inputs
from barrelcast.plans.ingestion.queries import bronze_view
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.replay import Replay, run_replays
from barrelcast.sources.warehouse import WarehouseTable
from barrelcast.streaming.forecasts import RealisedErrorStream, ScoringStream
from barrelcast.streaming.ingest import BronzeStream
from barrelcast.streaming.layers import LatestFeaturesStream
from tests.building import day, make_transaction, stop_before_writing
from tests.comparing import assert_matches_definition, assert_rows_equal


def make_shuffled_replay(spark, data_dir: str, dataset: str) -> Replay:
    return Replay.shuffled(read_dataset(spark, data_dir, dataset), 2)


def make_batch_replay(
    spark, *batches: list[tuple], schema: str = TRANSACTION_SCHEMA
) -> Replay:
    batched_rows = [
        (*row, batch_no) for batch_no, batch in enumerate(batches) for row in batch
    ]
    return Replay.of_rows(
        spark.createDataFrame(batched_rows, f"{schema}, batch_no int"),
        F.col("batch_no"),
    )


def run_one_batch(job, *replays: Replay) -> None:
    for replay in replays:
        replay.release_next()
    job.start(
        *(replay.stream for replay in replays), trigger={"availableNow": True}
    ).awaitTermination()


def run_with_restart_in_second_batch(make_job, last_table: str, *replays: Replay):
    run_one_batch(make_job(), *replays)
    with stop_before_writing(f"live.{last_table}"):
        run_one_batch(make_job(), *replays)
    run_one_batch(make_job(), *replays)
    return make_job().read()


def test_each_file_is_ingested_or_rejected_exactly_once_across_restart(
    spark, odd_dir, warehouse
):
    replay = Replay.of_files(read_dataset(spark, odd_dir, "demand_csv_lines"), 2)
    bronze_df = run_with_restart_in_second_batch(
        lambda: BronzeStream(warehouse), "bronze.transactions", replay
    )
    assert_matches_definition(bronze_view(bronze_df), "stream_csv_ingest", odd_dir)
    assert_rows_equal(
        BronzeStream(warehouse).refused_files.read(),
        [("no_city.csv", ["destination_city"])],
    )


def test_retry_of_written_but_uncommitted_batch_is_idempotent(
    spark, odd_dir, warehouse
):
    class FailAfterWriteStream(ScoringStream):
        def _write_batch(self, features_df, batch_id):
            super()._write_batch(features_df, batch_id)
            raise OSError("stopped on purpose")

    champion = inputs.champion(spark, odd_dir)
    replay = make_shuffled_replay(spark, odd_dir, "stored_features")
    with pytest.raises(Exception, match="stopped on purpose"):
        run_one_batch(FailAfterWriteStream(warehouse, *champion), replay)
    job = ScoringStream(warehouse, *champion)
    run_replays(job.start(replay.stream), replay)
    assert_matches_definition(job.read(), "stream_champion_scoring", odd_dir)


def test_series_is_deleted_from_serving_table_when_its_only_record_is_superseded(
    spark, warehouse
):
    replay = make_batch_replay(
        spark,
        [make_transaction("a", 5, 3.0, city="Bergen"), make_transaction("b", 9, 5.0)],
        [make_transaction("a", 2, 4.0)],
    )
    job = LatestFeaturesStream(warehouse)
    run_replays(job.start(replay.stream), replay)
    serving_df = job.read().select(
        "destination_city", "transaction_date", "demand_lag_1", "moving_avg_7"
    )
    assert_rows_equal(serving_df, [("Oslo", day(9), 4.0, 4.5)])


def test_older_day_backfills_lag_window_when_recent_day_is_retracted(spark, warehouse):
    replay = make_batch_replay(
        spark,
        [make_transaction(f"T{i}", i, float(i)) for i in range(2, 12)],
        [make_transaction("T9", 1, city="Bergen")],
    )
    job = LatestFeaturesStream(warehouse)
    run_replays(job.start(replay.stream), replay)
    serving_df = (
        job.read()
        .filter("destination_city = 'Oslo'")
        .select("demand_lag_1", "demand_lag_7", "moving_avg_7")
    )
    assert_rows_equal(serving_df, [(10.0, 3.0, 7.29)])


@contextmanager
def recording_dates_read() -> Iterator[set[str]]:
    dates_read = set()
    original_data_folders = WarehouseTable.data_folders

    def data_folders_spy(table: WarehouseTable, partitions=None) -> list[str]:
        folders = original_data_folders(table, partitions)
        dates_read.update(
            folder.split("_part=")[1] for folder in folders if "_part=" in folder
        )
        return folders

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(WarehouseTable, "data_folders", data_folders_spy)
        yield dates_read


def test_batch_with_late_record_reads_only_affected_date_partitions(spark, warehouse):
    replay = make_batch_replay(
        spark,
        [make_transaction(f"T{i}", i) for i in range(1, 21)],
        [make_transaction("T5", 2, 3.0), make_transaction("new", 20, 5.0)],
    )
    job = LatestFeaturesStream(warehouse)
    run_one_batch(job, replay)
    with recording_dates_read() as dates_read:
        run_one_batch(job, replay)
    assert dates_read == {"2024-01-02", "2024-01-05", "2024-01-20"}
    totals_df = (
        warehouse.table("live.latest_features.totals")
        .read(dates_read)
        .select("transaction_date", "total_demand")
    )
    assert_rows_equal(totals_df, [(day(2), 4.0), (day(20), 6.0)])


def test_late_label_join_reads_only_date_partition_of_its_key(spark, warehouse):
    forecast_rows = [(i, "run", f"{day(i)}_Diesel_Oslo", 5.0) for i in range(1, 9)]
    schema = (
        "forecast_id bigint, run_id string, feature_uid string, predicted_demand double"
    )
    forecast_replay = make_batch_replay(spark, forecast_rows, schema=schema)
    label_batches = [("orphan", 1.0)], [(f"{day(2)}_Diesel_Oslo", 3.0)] * 2
    label_replay = make_batch_replay(
        spark, *label_batches, schema="feature_uid string, total_demand double"
    )
    job = RealisedErrorStream(warehouse)
    run_one_batch(job, forecast_replay, label_replay)
    with recording_dates_read() as dates_read:
        run_one_batch(job, forecast_replay, label_replay)
    assert dates_read == {"2024-01-02"}
    assert_rows_equal(job.read().select("forecast_id", "forecast_error"), [(2, 2.0)])


def arriving(day_no: int, *records: tuple) -> list[tuple]:
    return [
        (*record, dt.datetime.combine(day(day_no), dt.time(12))) for record in records
    ]


def make_arrival_replay(spark, *batches: list[tuple]) -> Replay:
    return make_batch_replay(
        spark,
        *batches,
        schema=f"{TRANSACTION_SCHEMA}, ingestion_timestamp timestamp_ntz",
    )
