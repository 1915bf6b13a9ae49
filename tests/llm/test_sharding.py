"""Tests for shard assignment against the optimal contiguous partitioning."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from barrelcast.llm import queries
from barrelcast.llm.groups import find_range_index
from barrelcast.llm.sharding import assign_shards
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, generate_text, make_documents_df


def sum_loads_by(rows: list, column: str) -> list[int]:
    loads = Counter()
    for row in rows:
        loads[row[column]] += row["size"]
    return [loads[key] for key in sorted(loads)]


def smallest_capacity(sizes: list[int], n_shards: int) -> int:
    prefix_sums = best = [0, *accumulate(sizes)]
    for _ in range(n_shards - 1):
        best = [
            min(max(best[split], total - prefix_sums[split]) for split in range(i + 1))
            for i, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_minimax(rows: list, n_shards: int) -> None:
    shards = [
        shard for _, shard in sorted({(row.group_key, row.shard) for row in rows})
    ]
    assert shards == sorted(shards) and len(shards) == len(
        {row.group_key for row in rows}
    )
    assert 0 == shards[0] <= shards[-1] < n_shards
    assert max(sum_loads_by(rows, "shard")) == smallest_capacity(
        sum_loads_by(rows, "group_key"), n_shards
    )
    slots = [
        (shard, slot)
        for shard, count in Counter(row.shard for row in rows).items()
        for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(slots)


def test_sample_sharding_minimizes_max_shard_size(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert_minimax(rows, 16)
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}


def test_tightly_clustered_keys_are_partitioned_optimally(spark):
    rows = [((i % 3 - 1) * 2**61 + i**3, "x" * (i * 37 % 101)) for i in range(400)]
    assert_minimax(
        assign_shards(make_documents_df(spark, rows), 7, F.col("doc_id")).collect(), 7
    )


def test_isolates_hot_key_and_balances_remaining_shards(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(900)
    ]
    sharded_rows = assign_shards(make_documents_df(spark, rows), 9).collect()
    assert_minimax(sharded_rows, 9)
    hot_load, *other_loads = sorted(sum_loads_by(sharded_rows, "shard"), reverse=True)
    assert hot_load == 300 * (len(generate_text(0, 20)) + 1)
    assert len(other_loads) == 8 and other_loads[0] < sum(other_loads) / 6.5


def test_edge_cases_keep_size_and_checksum_with_more_shards_than_groups(odd_docs):
    sharded_df = assign_shards(odd_docs, 64)
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    assert_minimax(sharded_df.collect(), 64)


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 4).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(no_docs, 0)


def test_range_lookup_uses_constant_folded_boundaries(spark, capsys):
    range_index_df = spark.range(9).select(find_range_index(F.col("id"), [2, 5, 7]))
    assert [index for (index,) in range_index_df.collect()] == [
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    range_index_df.explain()
    assert "[2,5,7][" in capsys.readouterr().out
