"""Incrementally update the silver and gold layers from a stream of transactions.

Late records are never dropped: after every micro-batch, the tables match what the nightly job would
build from all records received so far. See `closed_days` for the variant that evicts old state.

Spark's state store holds each ID's preferred record and the date range of its duplicates. Each micro-batch
can therefore identify every date that may gain or lose a record, and reads and rewrites only those.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelcast.columns import (
    DAILY_TOTAL_COLUMNS,
    SERIES_KEY,
    TRANSACTION_VALUE_COLUMNS,
)
from barrelcast.functions.dates import to_day_number
from barrelcast.operators import gold, silver
from barrelcast.operators.keyed import KeySet
from barrelcast.operators.ranking import hash_prefixed_key
from barrelcast.sources.scratch import materialize
from barrelcast.sources.table import Table, by_day, partition_name
from barrelcast.sources.warehouse import Warehouse
from barrelcast.streaming.sinks import (
    Division,
    Trigger,
    append_once,
    merge_once,
    start_stream,
)

_DATE_RANGE_COLUMNS = ("first_date", "last_date")


class SilverStream:
    """Deduplicates transactions, keeping the preferred record and a `copies_seen` count for each ID."""

    name = "silver"

    def __init__(self, warehouse: Warehouse, partitioner: Division = by_day):
        self._transactions = warehouse.table(f"live.{self.name}.transactions")
        self._divide = partitioner

    def start(self, records: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start consuming records. State per ID is one record and two dates, regardless of the duplicate count."""
        state_by_id = records.groupBy(*hash_prefixed_key(silver.KEY)).agg(
            F.min(F.struct(*TRANSACTION_VALUE_COLUMNS)).alias("kept"),
            F.count("*").alias("copies_seen"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        updates = state_by_id.select(
            *silver.KEY, "kept.*", "copies_seen", *_DATE_RANGE_COLUMNS
        )
        self._transactions.create_if_absent(
            updates.drop(*_DATE_RANGE_COLUMNS).schema, self._divide("transaction_date")
        )
        return start_stream(
            updates,
            self._write_batch,
            self._create_tables(),
            trigger,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Read the silver table."""
        return self._transactions.read()

    def _create_tables(self) -> Table:
        """Create the derived tables so they are readable before the first batch, and return the table written last."""
        return self._transactions

    def _derive(self, partitions: Collection[str], batch_id: int) -> None:
        """Refresh the derived tables after the given transaction partitions have changed."""

    def _write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates)
        partitions = self._touched_parts(updates)
        merge_once(
            self._transactions,
            updates.drop(*_DATE_RANGE_COLUMNS),
            silver.KEY,
            partitions,
            batch_id,
            F.col("copies_seen") > 1,
        )
        self._derive(partitions, batch_id)

    def _touched_parts(self, updates: DataFrame) -> list[str]:
        """Return the partitions that may contain a record for an updated ID.

        Only IDs seen more than twice can have a record between their first and last dates.
        """
        boundary_dates = updates.select(
            F.explode(F.array("transaction_date", *_DATE_RANGE_COLUMNS)).alias(
                "transaction_date"
            )
        )
        intermediate_dates = (
            updates.filter(F.col("copies_seen") > 2)
            .groupBy(F.expr(self._divide("first_date")).alias("first_date"))
            .agg(F.max("last_date").alias("last_date"))
            .withColumn(
                "part", F.explode(F.lit(self._stored_parts()).cast("array<string>"))
            )
            .withColumn("transaction_date", F.col("part").try_cast("date"))
            .filter(F.col("transaction_date").between(*map(F.col, _DATE_RANGE_COLUMNS)))
        )
        return self._transactions.parts_of(
            boundary_dates.union(intermediate_dates.select("transaction_date"))
        )

    def _stored_parts(self) -> list[str]:
        return self._transactions.parts


class DailyTotalsStream(SilverStream):
    """Maintains daily totals. Affected dates are re-aggregated, which retracts any superseded records."""

    name = "daily_totals"

    def __init__(self, warehouse: Warehouse, partitioner: Division = by_day):
        super().__init__(warehouse, partitioner)
        self._totals = warehouse.table(f"live.{self.name}.totals")

    def read(self) -> DataFrame:
        """Read the daily totals with their `transactions` counts."""
        return self._totals.read()

    def _create_tables(self) -> Table:
        self._totals.create_if_absent(
            self._totals_of(()).schema, self._transactions.part_by
        )
        return self._totals

    def _derive(self, partitions: Collection[str], batch_id: int) -> None:
        append_once(self._totals, self._totals_of(partitions), batch_id, partitions)

    def _stored_parts(self) -> list[str]:
        # After an interrupted batch, the totals may still have a partition already dropped from the transactions.
        return sorted({*super()._stored_parts(), *self._totals.parts})

    def _totals_of(self, partitions: Collection[str]) -> DataFrame:
        return gold.with_totals(
            gold.aggregate_daily_sums(self._transactions.read(partitions))
        ).select(*DAILY_TOTAL_COLUMNS, "transactions")


class LatestFeaturesStream(DailyTotalsStream):
    """Maintains the latest feature row per series for serving, along with the `recent` totals it is derived from."""

    name = "latest_features"

    def __init__(self, warehouse: Warehouse, partitioner: Division = by_day):
        super().__init__(warehouse, partitioner)
        self._serving = warehouse.table(f"live.{self.name}.serving")

    def read(self) -> DataFrame:
        """Read the serving table: one row per series with a non-null key and at least one non-null date.

        Rows with a null date contribute only to lag features.
        """
        return self._serving.read().dropna(subset="transaction_date").drop("recent")

    def _create_tables(self) -> Table:
        self._serving.create_if_absent(
            _compute_latest_features(
                _drop_null_series(super()._create_tables().read(()))
            ).schema
        )
        return self._serving

    def _derive(self, partitions: Collection[str], batch_id: int) -> None:
        super()._derive(partitions, batch_id)
        updated = _drop_null_series(self._totals.read(partitions))
        recent = self._serving.read().select(F.inline("recent"))
        latest = _materialize_latest_rows(
            recent.filter(
                ~partition_name(self._totals.part_by).isin(*partitions)
            ).unionByName(updated)
        )
        shortened_series = materialize(_find_shortened_series(recent, latest))
        if not shortened_series.isEmpty():
            # Only series that lost an entire recent day need their full history, to refill the feature window.
            refill_keys = KeySet(shortened_series, SERIES_KEY)
            latest = refill_keys.others(latest).unionByName(
                refill_keys.matching(_drop_null_series(self._totals.read()))
            )
        append_once(
            self._serving,
            _compute_latest_features(latest),
            batch_id,
            self._serving.parts,
        )


def _drop_null_series(totals: DataFrame) -> DataFrame:
    return totals.dropna(subset=list(SERIES_KEY)).select(*DAILY_TOTAL_COLUMNS)


def _materialize_latest_rows(totals: DataFrame) -> DataFrame:
    """Materialize the rows in each series' latest feature window, so that the totals are read only once."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*hash_prefixed_key(SERIES_KEY)).orderBy(
            F.desc("transaction_date")
        )
    )
    return materialize(
        totals.withColumn("age", recency_rank)
        .filter(F.col("age") <= gold.FEATURE_WINDOW_ROWS)
        .drop("age")
    )


def _find_shortened_series(recent: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the series that had a full window in `recent` but now have fewer rows on or after its start date."""
    previous_counts = recent.groupBy(*SERIES_KEY).agg(
        F.min(to_day_number()).alias("oldest"), F.count("*").alias("rows")
    )
    full_windows = previous_counts.filter(
        F.col("rows") == gold.FEATURE_WINDOW_ROWS
    ).join(latest, list(SERIES_KEY), "left")
    current_counts = full_windows.groupBy(*SERIES_KEY).agg(
        F.count_if(to_day_number() >= F.col("oldest")).alias("rows")
    )
    return current_counts.filter(F.col("rows") < gold.FEATURE_WINDOW_ROWS).select(
        *SERIES_KEY
    )


def _compute_latest_features(totals: DataFrame) -> DataFrame:
    latest = gold.get_latest_rows(totals, gold.FEATURE_WINDOW_ROWS)
    recent = F.collect_list(F.struct(*DAILY_TOTAL_COLUMNS)).over(gold.series_window())
    return (
        latest.withColumns({**gold.feature_columns(), "recent": recent})
        .filter(F.col("age") == 1)
        .drop("age")
    )
