"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order, repeated up to the source's target and
split into blocks; the block count is its exact quota. A binary tree over the output shards splits
the quotas recursively with multivariate hypergeometric sampling, which gives the same distribution
as a uniform shuffle of all blocks. Each shard gets a contiguous range of a permutation of a source's
blocks, so blocks are sampled without replacement. Finally, documents are shuffled within each shard.

A task derives its shard's blocks from the seed alone by traversing the tree, so nothing larger
than the list of sources has to be collected.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.llm.documents import (
    document_key,
    fetch_documents,
    text_or_empty,
    split_words,
)
from barrelcast.llm.groups import shuffle_join, materialize_with_row_ids, with_offsets
from barrelcast.llm.tasks import Rows, map_rows
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.sizes import broadcast_if_fits

type Source = str | None
type Weights = Mapping[Source, float] | Callable[[int], float]
"""Weights by source (0 if omitted), or a function of the source's index in code point order, nulls last."""

# NumPy's hypergeometric sampler requires a population of fewer than a billion items.
_MAX_BLOCKS = 2**29
_FEISTEL_ROUNDS = 6
_SOURCE_SCHEMA = (
    "name string, source_no int, source_size long, target double, goal long"
)


@dataclass(frozen=True)
class MixSettings:
    """Sampling budget and shard layout for a mix."""

    budget: float = 1.0
    """Word count of the mix, as a multiple of the corpus word count."""
    max_repeats: int = 2
    """Maximum number of times a document can be sampled."""
    whole_documents: bool = True
    """Whether a document that crosses its source's target is kept or dropped whole rather than truncated."""
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.budget, self.seed) < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "budget and seed must not be negative, and sizes and repeats must be at least 1"
            )


class MixPlan(NamedTuple):
    """Sampling plan for the mixed corpus; `row_no` is the join key between its two DataFrames."""

    documents: DataFrame
    """One row per input row: `row_no`, `doc_id`, `source`, `size`, `source_size` and its source's `target`."""
    draws: DataFrame
    """One row per sampled copy: `shard`, `position` in the shard, `row_no`, `document_key` and `n_words` to include."""

    def taken_words(self) -> DataFrame:
        """Return the documents with `taken`, their sampled word count across all shards, including repeats."""
        word_counts = self.draws.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        return (
            shuffle_join(self.documents, word_counts, "row_no", "left")
            .fillna(0, ["taken"])
            .drop("row_no")
        )


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build a deterministic plan of how often each document is sampled and which shards get its copies.

    Each source meets its target word count exactly, or to within half a document with `whole_documents`.
    A null source is treated as a separate source. Null or blank texts have size 0 and are never sampled;
    long texts are not split. Duplicate rows and rows with null or duplicate ids are treated as ordinary
    documents. Empty input produces an empty plan.
    """
    spark = docs.sparkSession
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize_with_row_ids(
        docs.select(
            document_key(docs), F.col("source").cast("string").alias("source"), size
        )
    )
    sources = _plan_sources(
        dict(doc_sizes.groupBy("source").sum("size").collect()), weights, settings
    )
    source_table = broadcast_if_fits(records_to_df(spark, sources, _SOURCE_SCHEMA))
    documents = doc_sizes.join(source_table, F.col("source").eqNullSafe(F.col("name")))

    word_targets = [source["goal"] for source in sources]
    block_words = max(settings.block_words, math.ceil(sum(word_targets) / _MAX_BLOCKS))
    quotas = np.array(
        [math.ceil(Fraction(target, block_words)) for target in word_targets], np.int64
    )
    n_shards = math.ceil(quotas.sum() / settings.shard_blocks)
    sample_fn = partial(_sample_blocks, quotas, n_shards, settings.seed)
    blocks = map_rows(
        spark.range(n_shards), sample_fn, "shard int, source_no int, block long"
    )

    copies = _copies(documents, settings).withColumn(
        "block", F.expr(f"start DIV {block_words}")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), "source_no", "start"), "source_no", "start"
    )
    draws = shuffle_join(copies, blocks, ["source_no", "block"]).withColumn(
        "position", F.row_number().over(shard_window) - 1
    )
    return MixPlan(
        documents.select(
            "row_no", "document_key.doc_id", "source", "size", "source_size", "target"
        ),
        draws.select("shard", "position", "row_no", "document_key", "n_words"),
    )


def mix_documents(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the full input row for each copy in `plan_mix`, partitioned by shard and sorted within each shard."""
    if not settings.whole_documents:
        raise ValueError("rows are copied whole; use plan_mix to cut documents")
    draws = plan_mix(docs, weights, settings).draws
    sampled_docs = fetch_documents(docs, draws)
    return (
        sampled_docs.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("document.*")
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess proportionally until no share exceeds its cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    exact_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(exact_weights.values())
    for i in sorted(exact_weights, key=lambda i: caps[i] / exact_weights[i]):
        shares[i] = min(Fraction(caps[i]), total * exact_weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return shares


def compute_shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's block offset and block count for each source. Shard sizes differ by at most one block."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    start, end = 0, n_shards
    while end - start > 1:
        mid = (start + end) // 2
        n_left = total * mid // n_shards - total * start // n_shards
        left_quotas = np.random.default_rng(
            [seed, start, end]
        ).multivariate_hypergeometric(quotas, n_left)
        if shard < mid:
            end, quotas = mid, left_quotas
        else:
            start = mid
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
    return offsets, quotas


def permute(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Evaluate a seeded permutation of `range(size)` at `indices` without materializing it.

    Uses a Feistel network over the next power of four, reapplied to out-of-range values (cycle walking).
    """
    half_bits = np.uint64(max(math.ceil((size - 1).bit_length() / 2), 1))
    round_keys = (
        np.random.SeedSequence(seed)
        .generate_state(2 * _FEISTEL_ROUNDS, np.uint64)
        .reshape(-1, 2)
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while pending.size:
        left, right = np.divmod(values[pending], np.uint64(1) << half_bits)
        for multiplier, addend in round_keys:
            left, right = right, left ^ (
                (right * multiplier + addend) >> (np.uint64(64) - half_bits)
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _plan_sources(
    sizes: Mapping[Source, int], weights: Weights, settings: MixSettings
) -> list[dict]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = allocate_capped_shares(
        Fraction(str(settings.budget)) * sum(sizes.values()),
        [
            weights(i) if callable(weights) else weights.get(name, 0)
            for i, name in enumerate(names)
        ],
        [settings.max_repeats * sizes[name] for name in names],
    )
    return [
        {
            "name": name,
            "source_no": i,
            "source_size": sizes[name],
            "target": float(target),
            "goal": round(target),
        }
        for i, (name, target) in enumerate(zip(names, targets, strict=True))
    ]


def _copies(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document copy that starts before its source's `goal`, with `start` and `n_words`."""
    non_empty_docs = documents.filter("size > 0").drop("source", "name", "target")
    non_empty_docs = non_empty_docs.withColumn(
        "lot", F.xxhash64(F.lit(settings.seed), "document_key")
    )
    doc_offsets = with_offsets(
        non_empty_docs,
        F.col("size"),
        ["lot", "document_key", "row_no"],
        within=["source_no"],
    )
    offset = F.col("offset")
    source_size = F.col("source_size")
    size = F.col("size")
    start_offsets = F.sequence(offset, F.col("goal") - 1, source_size)
    copies = doc_offsets.filter(offset < F.col("goal")).withColumn(
        "start", F.explode(start_offsets)
    )
    truncated_size = F.least(size, F.col("goal") - F.col("start"))
    if settings.whole_documents:
        return copies.filter(2 * truncated_size >= size).withColumn("n_words", size)
    return copies.withColumn("n_words", truncated_size)


def _sample_blocks(quotas: np.ndarray, n_shards: int, seed: int, shards: Rows) -> Rows:
    for (shard,) in shards:
        offsets, counts = compute_shard_quotas(quotas, n_shards, shard, seed)
        for source_no in np.flatnonzero(counts).tolist():
            indices = offsets[source_no] + np.arange(counts[source_no])
            for block in permute(
                indices, int(quotas[source_no]), [seed, source_no]
            ).tolist():
                yield shard, source_no, block
