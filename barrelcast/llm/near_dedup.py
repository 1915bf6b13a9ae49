"""Near-duplicate detection using a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Compute each text's MinHash signature and deduplicate texts with identical words to one representative.
2. Partition the representatives with independent trees: each node picks one signature position and
   routes each shingle set to a child by its MinHash value there, until the node is small enough.
3. Compare all sets in a leaf by their sketches. Merge candidate pairs into candidate groups, so
   that each text is fetched once no matter how many trees matched it.
4. Verify edges on the full shingle sets within each group, then compute connected components.

A skewed node or group, such as a large cluster of near-duplicates, is neither capped nor sent to
a single task: see `tiles`.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.llm import shingles
from barrelcast.llm.components import connected_components
from barrelcast.llm.documents import document_key, fetch_documents, encode_utf8
from barrelcast.llm.groups import (
    shuffle_join,
    materialize_with_row_ids,
    with_group_aggregates,
)
from barrelcast.llm.tasks import Rows, map_rows, stored_result
from barrelcast.llm.tiles import link_within_groups
from barrelcast.sources.scratch import materialize

_SKETCH_SCHEMA = (
    "doc_id long, content_hash long, n_bytes long, n_shingles long, "
    "fingerprint binary, tokens array<int>, sketch binary"
)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity criteria and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    similarity: float = 0.8
    """Minimum Jaccard similarity for two documents to match, compared as an exact decimal rather than a float."""
    recall: float = 0.999
    """Worst-case probability of finding a pair: exactly at the threshold, in nodes at `max_depth`."""
    leaf_size: int = 64
    """Nodes with more sets than this are split."""
    max_depth: int = 8
    """Maximum tree depth. Sets sharing this many MinHash values are too similar to split and are compared in tiles."""
    block_sets: int = 512
    block_bytes: int = 2 * 2**20
    """A task compares two blocks at a time, each of about `block_sets` sets or this much text, whichever is less."""

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
        if (
            min(
                self.shingle_words,
                self.leaf_size,
                self.max_depth,
                self.block_sets,
                self.block_bytes,
            )
            < 1
        ):
            raise ValueError("sizes and depths must be at least 1")

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as a ratio of small integers."""
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def n_trees(self) -> int:
        """The number of trees needed for `recall`. A pair's collision probability per split equals its similarity."""
        miss_prob = 1 - self.similarity**self.max_depth
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )


@stored_result
def near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id`, `kept`, `group_size` and `document_key`.

    A document's shingle set is its distinct n-grams of `shingle_words` words, with A-Z lowercased; a
    shorter text is a single shingle. `component_id` is the smallest id in the connected component, and
    the row with that id is kept. Null, empty or blank texts have no shingles and match nothing, not
    even a duplicate row. Long texts are compared in full. Rows with null or duplicate ids are handled
    like any others: exactly one row per component is kept, and a row with a null id is kept only if
    all ids in the component are null. Empty input produces no rows.
    """
    texts = docs.select(document_key(docs), encode_utf8().alias("payload"))
    sketches = _sketch_documents(texts, settings.shingle_words)
    sets = sketches.filter(
        (F.col("row_no") == F.col("vertex")) & (F.col("n_shingles") > 0)
    )

    verified_edges = _verify_candidates(
        _find_candidate_groups(sets, settings), sets, texts, settings
    )
    duplicate_edges = sketches.select(
        F.col("row_no").alias("vertex"), F.col("vertex").alias("root")
    )
    components = connected_components(
        verified_edges.unionByName(duplicate_edges)
    ).withColumnRenamed("vertex", "row_no")

    members = shuffle_join(
        sketches.select("row_no", "document_key", "n_shingles"),
        components,
        "row_no",
        "left",
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "row_no")))
    canonical_row = F.min(
        F.struct(F.col("document_key.doc_id").isNull(), "document_key", "row_no")
    )
    return with_group_aggregates(
        members, "root", "row_no", first=canonical_row, group_size=F.count("*")
    ).select(
        "document_key.doc_id",
        "n_shingles",
        F.col("first.document_key.doc_id").alias("component_id"),
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        "group_size",
        "document_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all columns. A hash of the columns breaks ties on id."""
    kept_keys = (
        near_duplicate_groups(docs, settings).filter("kept").select("document_key")
    )
    return fetch_documents(docs, kept_keys).select("document.*")


@stored_result
def _sketch_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's MinHash signature, sketch, `row_no` and `vertex` (the first row with identical words)."""
    flattened = texts.select("document_key.*", "payload")
    sketches = materialize_with_row_ids(
        map_rows(flattened, partial(_sketch_rows, width), _SKETCH_SCHEMA)
    )
    sketches = with_group_aggregates(
        sketches, "fingerprint", "row_no", first_row=F.min("row_no")
    )
    return sketches.select(
        "row_no",
        F.when(F.col("n_shingles") > 0, F.col("first_row"))
        .otherwise(F.col("row_no"))
        .alias("vertex"),
        F.struct("doc_id", "content_hash").alias("document_key"),
        *("n_bytes", "n_shingles", "tokens", "sketch"),
    )


def _sketch_rows(width: int, rows: Rows) -> Rows:
    for doc_id, content_hash, text in rows:
        if words := text.lower().split():
            hashes = shingles.hash_shingles(words, width)
            signature = shingles.compute_minhash_signature(hashes)
            sketch_fields = (
                hashlib.sha256(b" ".join(words)).digest(),
                signature.view(np.int32),
                shingles.signature_to_sketch(signature),
            )
            yield doc_id, content_hash, len(text), len(hashes), *sketch_fields
        else:
            yield doc_id, content_hash, len(text), 0, b"", None, None


def _compute_chosen_paths(
    sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return one row per set and tree, with the root node and the MinHash value chosen at each depth.

    A node's id determines its signature position, and a child's id is a hash of the parent id and the
    chosen value. Paths can therefore be precomputed, which avoids shuffling the full signature.
    """
    roots = sets.select(
        "vertex",
        "tokens",
        F.explode(F.sequence(F.lit(1), F.lit(settings.n_trees))).alias("tree"),
    )
    paths = roots.withColumn("node", F.xxhash64("tree"))
    token_cols = [f"token_{depth}" for depth in range(settings.max_depth)]
    for token_col in token_cols:
        index = F.pmod("node", F.lit(shingles.SIGNATURE_LENGTH)).cast("int")
        paths = paths.withColumn(token_col, F.get("tokens", index)).withColumn(
            "node", F.xxhash64("node", token_col)
        )
    return paths.select("vertex", F.xxhash64("tree").alias("node"), *token_cols)


def _find_leaf_nodes(sets: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Split all trees level by level and return `node`, `vertex` and `size` for leaves with more than one set."""
    frontier, leaves = _compute_chosen_paths(sets, settings), []
    is_leaf = F.col("size") <= settings.leaf_size
    for depth in range(settings.max_depth):
        token_col = f"token_{depth}"
        children = frontier.withColumn("node", F.xxhash64("node", token_col)).drop(
            token_col, "size"
        )
        level = materialize(
            with_group_aggregates(children, "node", "vertex", size=F.count("*")).filter(
                "size > 1"
            )
        )
        leaves.append(level.filter(is_leaf))
        frontier = level.filter(~is_leaf)
        if frontier.isEmpty():
            break
    return reduce(
        DataFrame.union,
        (nodes.select("node", "vertex", "size") for nodes in [*leaves, frontier]),
    )


@stored_result
def _find_candidate_groups(
    sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return `group` and `vertex` for sets connected by candidate pairs that may meet the similarity threshold."""
    members = _find_leaf_nodes(sets, settings).select(
        F.col("node").alias("group"),
        "vertex",
        F.lit(1 / settings.block_sets).alias("load"),
        (F.col("size") / settings.block_sets).alias("group_load"),
    )
    # Keep the sketch filter's false negative rate negligible compared with the rate allowed for the trees.
    min_matches = shingles.min_signature_matches(
        settings.threshold, (1 - settings.recall) / 100
    )
    sketches = sets.select("vertex", F.col("sketch").alias("payload"))
    candidate_edges = link_within_groups(
        members, sketches, partial(shingles.agreeing_sketches, agreement=min_matches)
    )
    components = connected_components(candidate_edges).select(
        F.col("root").alias("group"), "vertex"
    )
    return components.union(components.select("group", "group").distinct())


@stored_result
def _verify_candidates(
    neighbours: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return edges between candidates whose full shingle sets meet the similarity threshold."""
    load = F.greatest(
        F.lit(1 / settings.block_sets),
        F.least(F.col("n_bytes") / settings.block_bytes, F.lit(1.0)),
    )
    members = materialize(
        shuffle_join(
            neighbours,
            sets.select("vertex", "document_key", load.alias("load")),
            "vertex",
        )
    )
    candidate_texts = shuffle_join(
        texts, members.select("document_key", "vertex"), "document_key"
    )
    payloads = materialize(
        candidate_texts.select("vertex", "payload").dropDuplicates(["vertex"])
    )
    members = materialize(
        with_group_aggregates(
            members.drop("document_key"), "group", "vertex", group_load=F.sum("load")
        )
    )
    compare_fn = partial(
        shingles.similar_texts,
        width=settings.shingle_words,
        threshold=settings.threshold,
    )
    return link_within_groups(members, payloads, compare_fn)
