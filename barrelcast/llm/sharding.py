"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Identical texts form a group that is never split across shards, and groups are ordered by text hash.
Binary search finds the smallest shard capacity at which greedy packing fits all groups.

Per-group sizes would not fit on one machine, and the search does not need them. It uses totals per
key range, and has Spark subdivide a range only when a shard boundary falls inside it and the result
depends on its exact position.
"""

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.documents import doc_id, encode_utf8
from barrelcast.llm.groups import (
    find_range_index,
    materialize_with_row_ids,
    with_offsets,
)
from barrelcast.llm.tasks import stored_result

_BITS_PER_SPLIT = 10
_RANGES_PER_JOB = 64


@stored_result
def assign_shards(
    docs: DataFrame, n_shards: int, group_key: Column | None = None
) -> DataFrame:
    """Return one row per document with `doc_id`, `size`, `text_crc32`, `group_key`, `shard` and `slot`.

    A document's size is its UTF-8 byte length plus one. Rows with the same `group_key` (a long, by
    default the text hash) share a shard, and shards are ranges of that key. A group larger than the
    capacity gets its own shard, and the remaining groups are still balanced. Slots are numbered from
    0 within a shard, ordered by key and id; duplicate rows get adjacent slots, and null ids sort first.
    A null text is treated as empty and a null key as 0. With few groups the trailing shards stay
    empty, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key = (
        F.xxhash64(encode_utf8())
        if group_key is None
        else F.coalesce(group_key.cast("long"), F.lit(0))
    )
    size = F.length(encode_utf8()).cast("long") + 1
    df = materialize_with_row_ids(
        docs.select(
            doc_id(),
            size.alias("size"),
            F.crc32(encode_utf8()).alias("text_crc32"),
            key.alias("group_key"),
        )
    )
    sharded = df.withColumn(
        "shard",
        find_range_index(F.col("group_key"), _SizeProfile(df, n_shards).minimax_cuts()),
    )
    numbered = with_offsets(
        sharded,
        F.lit(1),
        ["group_key", "doc_id", "text_crc32", "row_no"],
        within=["shard"],
    )
    return numbered.withColumnRenamed("offset", "slot").drop("row_no")


class _KeyRange(NamedTuple):
    """A range of consecutive groups, bounded inclusively by the first and last keys present."""

    first: int
    last: int
    size: int

    @property
    def is_one_group(self) -> bool:
        return self.first == self.last


class _SizeProfile:
    """A histogram of sizes by key range, refined only where a shard boundary requires it."""

    def __init__(self, df: DataFrame, n_shards: int):
        self._rows, self._n_shards = df, n_shards
        self._ranges = [_KeyRange(-(2**63), 2**63 - 1, 0)]
        self._split(self._ranges)

    def minimax_cuts(self) -> list[int]:
        """Return the shard boundaries: the first key of every shard except the first."""
        total = self._starts[-1]
        low, high = 0, total
        while high - low > 1:
            capacity = (low + high) // 2
            low, high = (
                (low, capacity) if self._is_feasible(capacity) else (capacity, high)
            )
        while True:
            ends, unresolved = self._fill(high, hopeful=True)
            if not unresolved:
                return [
                    self._ranges[self._place_of(end)].first
                    for end in ends
                    if end < total
                ]
            self._split(unresolved)

    def _is_feasible(self, capacity: int) -> bool:
        """Check whether greedy packing fits, refining ranges until the pessimistic and optimistic bounds agree."""
        total = self._starts[-1]
        while self._fill(capacity, hopeful=False)[0][-1] < total:
            ends, unresolved = self._fill(capacity, hopeful=True)
            if ends[-1] < total:
                return False
            self._split(unresolved)
        return True

    def _fill(self, capacity: int, hopeful: bool) -> tuple[list[int], list[_KeyRange]]:
        """Pack shards greedily; return their end offsets and the multi-group ranges that need refining.

        When a shard reaches capacity inside such a range, pessimistic packing excludes the range. Optimistic
        packing (`hopeful`) assumes a group ends exactly at capacity, or that the range is one oversized group.
        """
        ends = []
        unresolved = []
        end = 0
        total = self._starts[-1]
        while len(ends) < self._n_shards and end < total:
            start, end = end, min(end + capacity, total)
            if end < total:
                index = self._place_of(end)
                key_range = self._ranges[index]
                is_first = self._starts[index] <= start
                if key_range.is_one_group:
                    end = self._starts[index + is_first]
                elif hopeful:
                    end = self._starts[index + 1] if is_first else end
                    unresolved.append(key_range)
                else:
                    end = self._starts[index]
            ends.append(end)
        return ends, sorted(set(unresolved))

    def _place_of(self, offset: int) -> int:
        return bisect_right(self._starts, offset) - 1

    def _split(self, ranges: list[_KeyRange]) -> None:
        """Split the first `_RANGES_PER_JOB` sorted ranges into about a thousand subranges each, in one aggregation."""
        ranges, key = ranges[:_RANGES_PER_JOB], F.col("group_key")
        range_index = find_range_index(key, [r.first for r in ranges]) - 1
        upper_bounds = F.lit([r.last for r in ranges])
        shifts = F.lit(
            [max((r.last - r.first).bit_length() - _BITS_PER_SPLIT, 0) for r in ranges]
        )
        in_range_df = self._rows.withColumn("number", range_index).filter(
            key <= F.get(upper_bounds, "number")
        )
        buckets = in_range_df.groupBy(
            "number", F.call_function("shiftright", key, F.get(shifts, "number"))
        )
        bucket_stats = buckets.agg(F.min(key), F.max(key), F.sum("size")).collect()
        self._ranges = sorted(
            {*self._ranges} - {*ranges} | {_KeyRange(*row[2:]) for row in bucket_stats}
        )
        self._starts = [0, *accumulate(r.size for r in self._ranges)]
