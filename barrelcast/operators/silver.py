"""Silver layer: deduplicate to one record per transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import TRANSACTION_COLUMNS, TRANSACTION_VALUE_COLUMNS
from barrelcast.functions.names import exact_column
from barrelcast.operators.ranking import first_per_key, hash_prefixed_key

KEY = ("transaction_id",)


def _dedup_order(records: DataFrame) -> list[Column]:
    """Order by earliest date, then smallest values, using the other columns only as deterministic tiebreakers."""
    tiebreakers = [name for name in records.columns if name not in TRANSACTION_COLUMNS]
    return [exact_column(name) for name in (*TRANSACTION_VALUE_COLUMNS, *tiebreakers)]


def deduplicate(records: DataFrame) -> DataFrame:
    """Keep the record with the earliest date for each transaction, preserving all columns.

    Nulls sort first, so a null date counts as earliest. All null ids are treated as one transaction.
    """
    return first_per_key(records, KEY, _dedup_order(records))


def find_upserts(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return the batch records that `deduplicate` ranks strictly ahead of all target records with the same id.

    `displaced` holds the values of the target record being replaced, and is null for inserts.
    Filter `target` to the batch's ids first, because both inputs are shuffled together.
    """
    incoming = F.col("offered")
    existing = F.col("displaced")
    incoming_df = batch.select(*KEY, F.struct(*_dedup_order(batch)).alias("offered"))
    existing_df = target.select(
        *KEY, F.struct(*TRANSACTION_VALUE_COLUMNS).alias("displaced")
    )
    return (
        incoming_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*hash_prefixed_key(KEY))
        .agg(F.min(incoming).alias("offered"), F.min(existing).alias("displaced"))
        .filter(incoming.isNotNull())
        .select(*KEY, "offered.*", existing)
        .filter(existing.isNull() | (F.struct(*TRANSACTION_VALUE_COLUMNS) < existing))
    )


def get_affected_values(upserts: DataFrame) -> DataFrame:
    """Return both the new and the replaced values from the output of `find_upserts`."""
    old_values = upserts.filter(F.col("displaced").isNotNull()).select("displaced.*")
    return upserts.select(*TRANSACTION_VALUE_COLUMNS).unionByName(old_values)


def apply_change_feed(records: DataFrame) -> DataFrame:
    """Apply the records as CDC inserts, updates and deletes, and return each transaction's current state.

    The latest ingested record wins, with deletes taking precedence on ties. Records with a null id are ignored.
    """
    is_delete = F.upper(F.trim("operation_type")).eqNullSafe("DELETE")
    order = [
        F.desc_nulls_last("ingestion_timestamp"),
        is_delete.desc(),
        *_dedup_order(records),
    ]
    return first_per_key(
        records.filter(F.col("transaction_id").isNotNull()), KEY, order
    ).filter(~is_delete)
