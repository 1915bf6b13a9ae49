"""Tests for source mixing: hand-computed targets and invariants of the quota-splitting tree."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from barrelcast.llm import queries
from barrelcast.llm.mixing import (
    MixSettings,
    allocate_capped_shares,
    mix_documents,
    permute,
    plan_mix,
    compute_shard_quotas,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, generate_text, make_documents_df

# By code point, Z comes before a, and U+FF21 before U+1F6E2 although UTF-16 sorts them the other way.
DOC_COUNTS_BY_SOURCE = {"Z": 60, "a": 10, "Ａ": 5, "\U0001f6e2": 15, None: 10}
SOURCES = [
    source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [
    (doc_id, generate_text(doc_id, 10), None, source)
    for doc_id, source in enumerate(SOURCES)
]
SMALL_SHARDS = MixSettings(budget=1.5, block_words=20, shard_blocks=10)


def test_each_sample_source_meets_its_target(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    within_cap_expr = F.bool_and(F.col("taken").between(0, 2 * F.col("size")))
    totals = (
        mix_df.groupBy("source", "source_size", "target")
        .agg(F.sum("size"), F.sum("taken"), within_cap_expr)
        .collect()
    )
    assert sum(row.target for row in totals) == pytest.approx(
        1.5 * sum(row.source_size for row in totals)
    )
    for _, source_size, target, size, sampled_words, within_cap in totals:
        assert size == source_size and abs(sampled_words - target) <= 0.5 and within_cap


def test_redistributes_excess_and_shards_whole_documents_deterministically(spark):
    plan = plan_mix(make_documents_df(spark, ROWS), queries.source_weight, SMALL_SHARDS)
    totals_df = plan.taken_words().groupBy("source", "target").sum("taken")
    capped_sources = [
        ("a", 200.0, 200),
        ("Ａ", 100.0, 100),
        ("\U0001f6e2", 300.0, 300),
        (None, 200.0, 200),
    ]
    assert_rows_equal(totals_df, [("Z", 700.0, 700), *capped_sources])

    assignment_columns = ("shard", "position", "document_key.doc_id")
    draws = plan.draws.select(*assignment_columns).collect()
    shard_counts = Counter(draw.shard for draw in draws)
    assert sorted(shard_counts) == list(range(8)) and set(shard_counts.values()) == {
        18,
        20,
    }
    assert sorted(draw[:2] for draw in draws) == [
        (shard, n) for shard in range(8) for n in range(shard_counts[shard])
    ]
    reordered_plan = plan_mix(
        make_documents_df(spark, ROWS[::-1]).repartition(5),
        queries.source_weight,
        SMALL_SHARDS,
    )
    assert_rows_equal(reordered_plan.draws.select(*assignment_columns), draws)


def test_preserves_edge_case_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (*row, None, source)
        for row in make_edge_case_rows()
        for source in (None, "web", "unwanted")
    ]
    docs = make_documents_df(spark, rows)
    mixed_df = mix_documents(docs, {None: 1, "web": 5}, MixSettings(budget=9))
    assert mixed_df.columns == docs.columns
    eligible_rows = [
        row for row in rows if (row[1] or "").encode().split() and row[3] != "unwanted"
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "lang", "source"), eligible_rows * 2
    )


def test_allocated_shares_respect_caps():
    assert allocate_capped_shares(Fraction(100), [3, 1, 2, 0], [10, 1000, 50, 70]) == [
        10,
        40,
        50,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 1], [0, 30]) == [0, 30]


@pytest.mark.parametrize("n_shards", [1, 2, 7, 64])
def test_shard_quotas_assign_each_block_exactly_once(n_shards):
    quotas = np.array([500, 0, 3, 130])
    offsets, counts = map(
        np.array,
        zip(
            *(compute_shard_quotas(quotas, n_shards, n, 0) for n in range(n_shards)),
            strict=True
        ),
    )
    assert np.array_equal(counts.sum(axis=0), quotas)
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quotas_match_hypergeometric_mean_and_variance():
    block_counts = [
        compute_shard_quotas(np.array([30, 70]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(block_counts) == pytest.approx(20 * 0.3, rel=0.03)
    assert np.var(block_counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1000])
def test_permute_returns_seed_dependent_permutation(size):
    permuted = permute(np.arange(size), size, [0, 1]).tolist()
    assert sorted(permuted) == list(range(size))
    assert size < 10 or permuted != permute(np.arange(size), size, [0, 2]).tolist()
