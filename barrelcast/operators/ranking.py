"""Ranking and running totals for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.operators.keyed import with_matching_row
from barrelcast.sources.scratch import materialize

ONE_TASK_ROWS = 100_000
"""Row count up to which a single-task sort is faster than a distributed sort."""


def hash_prefixed_key(key: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to `key` to speed up sorting without changing the grouping.

    Spark's sort is slow on keys that share a common prefix.
    """
    return [F.xxhash64(*key), *key]


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in the given order, treating null as a regular key value.

    Spark applies the limit in each task before the shuffle, so a skewed key shuffles only one row per task.
    """
    window = Window.partitionBy(*hash_prefixed_key(key)).orderBy(*order)
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def get_max_group_size(df: DataFrame, group: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0


def with_row_number(
    df: DataFrame,
    name: str,
    *,
    group: Sequence[str],
    order: Sequence[str | Column],
    group_rows: int,
) -> DataFrame:
    """Add a 1-based row number within each group; see `with_running_total`."""
    return with_running_total(
        df, name, F.lit(1), group=group, order=order, group_rows=group_rows
    )


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    *,
    group: Sequence[str],
    order: Sequence[str | Column],
    group_rows: int,
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row.

    `group_rows` is an upper bound on the group size. Above `ONE_TASK_ROWS`, rows are range-partitioned
    into blocks; each block is summed independently and offset by the totals of the preceding blocks.
    """

    def running_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if group_rows <= ONE_TASK_ROWS:
        return df.withColumn(name, running_sum(*group))

    # Break ties on the input partition id so that even identical rows are spread across blocks. Range
    # boundaries are sampled, so materialize the blocks to keep them consistent for both reads below.
    blocks = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*group, *order, "_origin")
        .withColumn("_block", F.spark_partition_id())
        .drop("_origin")
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*group).orderBy("_block")
    )
    offsets = (
        blocks.groupBy(*group, "_block")
        .agg(F.sum(weight).alias("_total"))
        .select(*group, "_block", (cumulative_total - F.col("_total")).alias("_before"))
    )
    with_offsets = with_matching_row(blocks, offsets, [*group, "_block"], "_offset")
    return with_offsets.select(
        *df.columns,
        (F.col("_offset._before") + running_sum(*group, "_block")).alias(name),
    )
