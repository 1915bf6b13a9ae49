"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from barrelcast.llm import queries
from barrelcast.llm.components import connected_components
from barrelcast.llm.near_dedup import NearDuplicateSettings, near_duplicate_groups
from barrelcast.llm.shingles import (
    compute_minhash_signature,
    hash_shingles,
    similar_texts,
)
from barrelcast.sources.datasets import records_to_df, read_dataset
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    make_documents_df,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows: list[tuple], width: int, threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, a), (right_id, b) in combinations(shingles.items(), 2):
        if a and b and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            n_shared = len(a & b)
            if 100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in components.items()
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = (
        read_dataset(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir).select(*RESULT_COLUMNS),
        brute_force_dedup(rows, 3, 85),
    )


def test_multi_block_clusters_chains_and_edge_cases_match_brute_force(spark):
    original = generate_text(0, 200)
    long_text = generate_text(1, 20_000)
    variants = [
        replace_random_words(original, 1 + seed % 7, seed) for seed in range(140)
    ]
    derived_variants = [
        replace_random_words(variant, 3, 1000 + seed)
        for seed, variant in enumerate(variants[6::7])
    ]
    chain = [generate_text(2, 200)]
    for seed in range(20):
        chain.append(replace_random_words(chain[-1], 4, 2000 + seed))
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        *[generate_text(3)] * 90,
        long_text,
        replace_random_words(long_text, 100, 0),
    ]
    texts = [
        *edge_cases,
        *variants,
        original,
        *derived_variants,
        *chain,
        long_text[: len(long_text) // 2],
    ]
    rows = list(
        zip(
            np.random.default_rng(0).permutation(len(texts)).tolist(),
            texts,
            strict=True,
        )
    )

    settings = NearDuplicateSettings(
        shingle_words=3, similarity=0.85, leaf_size=4, max_depth=3, block_sets=16
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), settings)
    assert_rows_equal(groups_df.select(*RESULT_COLUMNS), brute_force_dedup(rows, 3, 85))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "A B"),
        (1, "c"),
        (None, "d"),
        (None, "d"),
        (2, ""),
        (2, ""),
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows)).select(
        "doc_id", "component_id", "kept", "group_size"
    )
    clustered = [
        (1, 1, True, 3),
        (1, 1, False, 3),
        (None, 1, False, 3),
        (None, None, True, 2),
        (None, None, False, 2),
    ]
    assert_rows_equal(
        groups_df, [*clustered, (1, 1, True, 1), (2, 2, True, 1), (2, 2, True, 1)]
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(22)]
    texts = [" ".join(words[:count]).encode() for count in (22, 19, 18)]
    assert similar_texts(texts, 3, Fraction(85, 100))[0].tolist() == [True, True, False]


def test_minhash_approximates_jaccard_similarity():
    pairs = [
        (
            generate_text(seed, 300),
            replace_random_words(generate_text(seed, 300), 9, seed),
        )
        for seed in range(60)
    ]
    signatures = np.array(
        [
            [
                compute_minhash_signature(hash_shingles(text.encode().split(), 3))
                for text in pair
            ]
            for pair in pairs
        ]
    )
    shingle_pairs = [[make_shingles(text, 3) for text in pair] for pair in pairs]
    mean_jaccard = np.mean([len(a & b) / len(a | b) for a, b in shingle_pairs])
    assert np.mean(signatures[:, 0] == signatures[:, 1]) == pytest.approx(
        mean_jaccard, abs=0.015
    )


def test_uses_minimum_tree_count_for_target_recall():
    settings = NearDuplicateSettings(similarity=0.85, recall=0.999, max_depth=8)
    miss_probability = 1 - 0.85**8
    assert (
        miss_probability**settings.n_trees
        <= 0.001
        < miss_probability ** (settings.n_trees - 1)
    )
    assert NearDuplicateSettings(similarity=1).n_trees == 1
    with pytest.raises(ValueError, match="similarity"):
        NearDuplicateSettings(similarity=85)


def test_path_and_star_components_resolve_to_min_vertex(spark):
    edges = [
        *((vertex, vertex + 1) for vertex in range(20)),
        *((99, vertex) for vertex in range(50, 99)),
        (200, 200),
    ]
    edges_df = records_to_df(
        spark,
        [{"vertex": vertex, "root": root} for vertex, root in edges],
        "vertex long, root long",
    )
    expected = [
        *((vertex, 0) for vertex in range(1, 21)),
        *((vertex, 50) for vertex in range(51, 100)),
    ]
    assert_rows_equal(connected_components(edges_df), expected)
