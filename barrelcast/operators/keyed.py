"""Set operations on rows identified by key columns, using null-safe equality."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.sources.scratch import materialize
from barrelcast.sources.sizes import broadcast_if_fits, estimate_bytes, fits_broadcast


def _alias_key_columns(key: Sequence[str]) -> list[Column]:
    return [F.col(name).alias(f"_other_{name}") for name in key]


def _null_safe_join_condition(key: Sequence[str]) -> Column:
    return reduce(
        Column.__and__,
        (F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key),
    )


class KeySet:
    """A batch's keys, used to look up rows in a much larger table without shuffling that table.

    The batch is scanned once to estimate its size and again for each lookup, so it should be materialized.
    """

    def __init__(self, batch_df: DataFrame, key: Sequence[str]):
        self._key = key
        keys_df = batch_df.select(*key)
        size_bytes, min_key, max_key = keys_df.agg(
            estimate_bytes(key), F.min(key[0]), F.max(key[0])
        ).first()
        self._in_range = F.col(key[0]).isNull() | F.col(key[0]).between(
            min_key, max_key
        )
        if not fits_broadcast(size_bytes):
            keys_df = materialize(keys_df.distinct())
            (size_bytes,) = keys_df.agg(estimate_bytes(key)).first()
        self._keys = broadcast_if_fits(
            keys_df.select(*_alias_key_columns(key)), size_bytes
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set. The range predicate enables Parquet data skipping."""
        return df.filter(self._in_range).join(
            self._keys, _null_safe_join_condition(self._key), "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        return df.join(self._keys, _null_safe_join_condition(self._key), "left_anti")


def with_matching_row(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], output_column: str
) -> DataFrame:
    """Add a struct of the non-key columns from the matching `lookup_df` row, or null if there is no match."""
    value_struct = F.struct(
        *(column for column in lookup_df.columns if column not in key)
    )
    joined_df = df.join(
        lookup_df.select(*_alias_key_columns(key), value_struct.alias(output_column)),
        _null_safe_join_condition(key),
        "left",
    )
    return joined_df.drop(*(f"_other_{column}" for column in key))


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows that changed between two snapshots of a table with one row per key.

    `change_kind` is `inserted`, `updated` or `deleted`. Deleted rows contain their old values;
    inserted and updated rows contain their new values.
    """
    old_row, new_row = F.col("_old"), F.col("_new")
    return _resolve_changes(
        _join_snapshots(before_df, after_df, key).filter(~old_row.eqNullSafe(new_row)),
        only_before="deleted",
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `source_df` into `target_df` by key, setting `change_kind` to `inserted`, `updated` or `kept`."""
    return _resolve_changes(
        _join_snapshots(target_df, source_df, key), only_before="kept"
    )


def _join_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    row_struct = F.struct(*after_df.columns)
    old_rows_df = before_df.select(*_alias_key_columns(key), row_struct.alias("_old"))
    return after_df.select(*key, row_struct.alias("_new")).join(
        old_rows_df, _null_safe_join_condition(key), "full"
    )


def _resolve_changes(joined_df: DataFrame, only_before: str) -> DataFrame:
    old_row, new_row = F.col("_old"), F.col("_new")
    change_kind = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), only_before)
        .otherwise("updated")
    )
    return joined_df.select(
        F.coalesce(new_row, old_row).alias("_row"), change_kind.alias("change_kind")
    ).select("_row.*", "change_kind")
