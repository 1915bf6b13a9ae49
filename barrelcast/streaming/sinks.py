"""Exactly-once sinks that write micro-batches to warehouse tables.

After a restart, Spark replays an interrupted micro-batch with the same batch ID. Each table commits
its latest batch ID atomically with that batch's rows, so it can detect and skip replays.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from barrelcast.operators.keyed import KeySet
from barrelcast.session import default_settings
from barrelcast.sources.scratch import materialize, scratch_scope
from barrelcast.sources.table import Table

type Trigger = Mapping[str, Any] | None
"""Keyword arguments for `DataStreamWriter.trigger`, such as `{"processingTime": "5 minutes"}`."""

type Division = Callable[[str], str]
"""Partitioning function: `by_day` or `by_month`. A batch reads and rewrites only the affected partitions,
so daily partitions suit a live feed, and monthly ones suit a backfill whose batches each span many days."""

# Use RocksDB to keep state that grows with key cardinality on disk rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(Protocol):
    """Interface implemented by every streaming job in this package."""

    def start(self, *streams: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start consuming the input streams, or resume from the checkpoint."""

    def read(self) -> DataFrame:
        """Read the current snapshot of the job's output table."""


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    final_table: Table,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint.

    `final_table` is the table that `write_batch` writes last: a batch is complete once committed
    there. The checkpoint is stored in that table's folder so that the two always stay together.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(final_table, batch_id):
            # Force evaluation, as stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_once)
    writer = writer.option(
        "checkpointLocation", final_table.folder.path_of("_checkpoint")
    )
    with default_settings(stream_df.sparkSession, _STATE_STORE_CONF):
        return (writer.trigger(**trigger) if trigger else writer).start()


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed to the table."""
    return batch_id <= table.properties.get("batch_id", -1)


def append_once(
    table: Table,
    df: DataFrame,
    batch_id: int,
    drop_partitions: Collection[str] = (),
    **progress: Any,
) -> None:
    """Idempotently append a micro-batch, committing `progress` with it as table properties."""
    if not has_batch(table, batch_id):
        table.replace_parts(drop_partitions, df, {"batch_id": batch_id, **progress})


def merge_once(
    table: Table,
    updates: DataFrame,
    key: Sequence[str],
    parts: Collection[str],
    batch_id: int,
    may_exist: Column | None = None,
) -> None:
    """Idempotently upsert a materialized micro-batch by key.

    All existing rows with matching keys must be in the partitions listed in `parts`. Rows for which
    `may_exist` is false are known inserts, so their keys are not looked up.
    """
    if not has_batch(table, batch_id):
        updated_keys = KeySet(
            updates if may_exist is None else updates.filter(may_exist), key
        )
        append_once(
            table,
            updated_keys.others(table.read(parts)).unionByName(updates),
            batch_id,
            parts,
        )


def start_aggregation_stream(
    aggregated: DataFrame,
    table: Table,
    key: Sequence[str],
    part_by: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Continuously upsert a streaming aggregation into a table. A row's key must determine its partition."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates)
        merge_once(table, updates, key, table.parts_of(updates), batch_id)

    table.create_if_absent(aggregated.schema, part_by)
    return start_stream(aggregated, write_batch, table, trigger, output_mode="update")
