"""Tests that streaming jobs avoid unnecessary work in each micro-batch."""

from pyspark.sql import functions as F

from barrelcast.operators.keyed import KeySet
from barrelcast.sources.replay import Replay, run_replays
from barrelcast.streaming import sinks
from barrelcast.streaming.layers import DailyTotalsStream, LatestFeaturesStream
from tests.building import day, make_transaction
from tests.comparing import assert_rows_equal
from tests.test_streaming import (
    make_batch_replay,
    recording_dates_read,
    run_one_batch,
    run_with_restart_in_second_batch,
)


def test_deduplication_looks_up_only_duplicate_ids_and_retracts_superseded_record(
    spark, warehouse, monkeypatch
):
    looked_up_ids = set()

    def key_set_spy(df, key) -> KeySet:
        looked_up_ids.update(row.transaction_id for row in df.collect())
        return KeySet(df, key)

    monkeypatch.setattr(sinks, "KeySet", key_set_spy)
    replay = make_batch_replay(
        spark,
        [
            make_transaction("a", 5),
            make_transaction("a", 9),
            make_transaction("b", 7, 2.0),
        ],
        [make_transaction("a", 2, 4.0), make_transaction("c", 7)],
    )
    totals_df = run_with_restart_in_second_batch(
        lambda: DailyTotalsStream(warehouse), "daily_totals.totals", replay
    )
    assert_rows_equal(
        totals_df.select("transaction_date", "total_demand"),
        [(day(2), 4.0), (day(7), 3.0)],
    )
    assert looked_up_ids == {"a"}


def test_older_totals_are_not_read_when_new_day_replaces_retracted_day(
    spark, warehouse
):
    history = [make_transaction(f"T{i}", i, float(i)) for i in range(2, 12)]
    replay = make_batch_replay(
        spark, history, [make_transaction("T9", 1), make_transaction("new", 12, 12.0)]
    )
    job = LatestFeaturesStream(warehouse)
    run_one_batch(job, replay)
    with recording_dates_read() as dates_read:
        run_one_batch(job, replay)
    assert dates_read == {"2024-01-01", "2024-01-09", "2024-01-12"}
    assert_rows_equal(
        job.read().select("demand_lag_1", "demand_lag_7", "moving_avg_7"),
        [(11.0, 4.0, 8.43)],
    )


def test_replay_partitions_rows_into_batches_without_sorting(spark, monkeypatch):
    df = spark.range(9)
    writer_limits = []
    batches = []
    original_parquet = type(df.write).parquet

    def parquet_spy(writer, path: str) -> None:
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(type(df.write), "parquet", parquet_spy)
    replay = Replay.of_rows(df, F.col("id") % 3)
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sorted(batch_df.collect()))
    )
    run_replays(writer.start(), replay)
    assert batches == [
        [(first_id,), (first_id + 3,), (first_id + 6,)] for first_id in range(3)
    ]
    assert min(writer_limits) > len(batches)
