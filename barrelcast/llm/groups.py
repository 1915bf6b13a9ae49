"""Skew-resistant group aggregates and running totals that avoid shuffling an entire group to one task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelcast.sources.scratch import materialize


def compute_salt(spark: SparkSession, column: str) -> Column:
    """Compute a salt by hashing `column` modulo the shuffle partition count. The column should vary within a group."""
    return F.pmod(
        F.xxhash64(column), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    ).cast("int")


def shuffle_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join between two DataFrames that both grow with the corpus.

    By default, Spark chooses broadcast joins based on compressed file size, which can be as little
    as 1% of the in-memory size.
    """
    return left.join(right.hint("merge"), key, how)


def materialize_with_row_ids(input_df: DataFrame) -> DataFrame:
    """Add a unique `row_no` and materialize the result so that the ids remain stable."""
    return materialize(input_df.withColumn("row_no", F.monotonically_increasing_id()))


def with_group_aggregates(
    input_df: DataFrame, key: str, salt_column: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by `key`, which must not be null, and join the results back to every row.

    Rows are partially aggregated before the shuffle. The results are replicated once per salt present
    in the group, so the join for a hot key is spread across tasks while a single-row group uses one.
    The input is scanned twice.
    """
    salted_df = input_df.withColumn(
        "_salt", compute_salt(input_df.sparkSession, salt_column)
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    agg_df = salted_df.groupBy(key).agg(
        F.collect_set("_salt").alias("_salt"), *agg_exprs
    )
    return shuffle_join(
        salted_df, agg_df.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def with_offsets(
    input_df: DataFrame,
    amount: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `amount`, grouped by the `within` columns, which must not be null.

    Rows are range-partitioned, and only partition totals go through a group-wide window. Partition
    boundaries do not affect the result. Ties in `order` are broken arbitrarily.
    """
    ranged_df = input_df.withColumn("_amount", amount.cast("long")).repartitionByRange(
        *within, *order
    )
    partitioned_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    group_keys = [*within, "_slice"]

    def sum_preceding(window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("_amount")

    totals_df = partitioned_df.groupBy(*group_keys).agg(
        F.sum("_amount").alias("_amount")
    )
    base_offsets_df = totals_df.select(
        *group_keys,
        sum_preceding(Window.partitionBy(*within).orderBy("_slice")).alias("_base")
    )
    offset = F.col("_base") + sum_preceding(
        Window.partitionBy(*group_keys).orderBy(*order)
    )
    return partitioned_df.join(base_offsets_df, group_keys).select(
        *input_df.columns, offset.alias("offset")
    )


def find_range_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` that are at most `value`, using binary search. Returns 0 for null."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.from_json(F.lit(json.dumps(list(boundaries))), "array<long>")
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index),
    )
