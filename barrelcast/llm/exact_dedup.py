"""Exact deduplication with an extendible hash index (Fagin et al., 1979), using only DataFrame operations.

The index consists of two Parquet tables in a shared folder:

- `directory` has one `cell` per key prefix of `global_depth` bits, with the `bucket` that holds
  those keys and its `local_depth`. A bucket is identified by the first key of its range.
- `buckets` has one row per key with its collision `chain`: one entry per distinct text with that key.

Equality is never decided by hash alone. When documents share a key, the chain entries store their
texts for bytewise comparison. The text is omitted only for documents with a unique key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.documents import (
    document_key,
    fetch_documents,
    lowercase_ascii,
    text_or_empty,
)
from barrelcast.llm.groups import shuffle_join, compute_salt, materialize_with_row_ids
from barrelcast.llm.tasks import stored_result
from barrelcast.sources.scratch import materialize, scratch_folder


@dataclass(frozen=True)
class IndexLayout:
    """Hash index sizing parameters. These do not affect deduplication results."""

    bucket_keys: int = 1024
    """Maximum number of keys in a bucket before it is split."""
    key_bits: int = 63
    """Key width in bits. Fewer bits produce longer collision chains."""

    def __post_init__(self):
        if self.bucket_keys < 1 or not 1 <= self.key_bits <= 63:
            raise ValueError("a bucket must hold at least one key, of 1 to 63 bits")

    def cell_at(self, depth: int) -> Column:
        """Return the leading `depth` bits of the `key` column."""
        return F.shiftright("key", self.key_bits - depth).alias("cell")


@stored_result
def exact_duplicate_groups(
    docs: DataFrame, index_path: str | None = None, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `document_key` for each document.

    Documents are duplicates if their full texts match after lowercasing A-Z, with null treated as
    empty. The row with the largest id is kept, with null ids ranked lowest. If rows tie on id,
    including fully identical rows, exactly one is kept. Empty input returns no rows.
    If `index_path` is given, the index is persisted there; it must be a new path.
    """
    spark = docs.sparkSession
    index_path = index_path or scratch_folder(spark).path
    records_df = _build_index_records(docs, layout)
    # Grouping by text compares bytes. With map-side aggregation, each task shuffles a hot text only once.
    survivor = F.max(F.struct("document_key", "row_no")).alias("keeper")
    entries_df = materialize(
        records_df.groupBy("key", "text_sha256", "text").agg(
            survivor, F.count("*").alias("group_size")
        )
    )

    directory_df, depth = _grow_directory(
        materialize(entries_df.select("key").distinct()), layout
    )
    directory_df.write.parquet(f"{index_path}/directory")
    directory_df = spark.read.parquet(f"{index_path}/directory").select(
        "cell", "bucket"
    )

    def with_bucket(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("cell", layout.cell_at(depth))
            .join(directory_df, "cell")
            .drop("cell")
        )

    _build_bucket_chains(materialize(with_bucket(entries_df))).write.parquet(
        f"{index_path}/buckets"
    )
    probes_df = with_bucket(records_df.select("key", "salt").distinct())
    chains_df = shuffle_join(
        probes_df, spark.read.parquet(f"{index_path}/buckets"), ["bucket", "key"]
    )
    matching_entry = F.get(
        F.filter("chain", lambda entry: entry["text"].eqNullSafe(F.col("text"))), 0
    )
    return (
        shuffle_join(records_df, chains_df, ["key", "salt"])
        .withColumn("link", matching_entry)
        .select(
            "document_key.doc_id",
            F.col("link.keeper.document_key.doc_id").alias("keep_id"),
            "link.group_size",
            (F.col("row_no") == F.col("link.keeper.row_no")).alias("kept"),
            "text_sha256",
            "document_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the full rows kept by `exact_duplicate_groups`. Ties on id are broken by a hash of all columns."""
    survivor_keys_df = (
        exact_duplicate_groups(docs).filter("kept").select("document_key")
    )
    return fetch_documents(docs, survivor_keys_df).select("document.*")


def _build_index_records(docs: DataFrame, layout: IndexLayout) -> DataFrame:
    """Compute each document's key, salt and digest, retaining the normalised `text` only for non-unique keys."""
    salt = compute_salt(docs.sparkSession, "doc_id").alias("salt")
    keyed_df = docs.select(
        document_key(docs),
        salt,
        lowercase_ascii(text_or_empty()).cast("binary").alias("text"),
    )
    keyed_df = keyed_df.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("text"), 64 - layout.key_bits)
    )
    key_counts_df = keyed_df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.collect_set("salt").alias("salts")
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter("n_rows > 1").select(
            "key", "n_rows", F.explode("salts").alias("salt")
        )
    )
    return materialize_with_row_ids(
        shuffle_join(keyed_df, duplicate_keys_df, ["key", "salt"], "left").select(
            *("document_key", "key", "salt"),
            F.sha2("text", 256).alias("text_sha256"),
            F.when(F.col("n_rows").isNotNull(), F.col("text")).alias("text"),
        )
    )


def _grow_directory(keys_df: DataFrame, layout: IndexLayout) -> tuple[DataFrame, int]:
    """Double the directory until no bucket overflows, and return it with its global depth.

    Each doubling splits only the overflowing buckets; both halves of any other cell still point to
    the same bucket. The initial depth is the largest at which the average bucket is still full.
    """
    depth = max((keys_df.count() // layout.bucket_keys).bit_length() - 1, 0)
    cells_df = keys_df.sparkSession.range(2**depth).select(
        F.col("id").alias("cell"), F.lit(depth).alias("local_depth")
    )
    while True:
        cell_counts_df = keys_df.groupBy(layout.cell_at(depth)).count()
        overflow_df = materialize(
            cell_counts_df.filter(F.col("count") > layout.bucket_keys)
        )
        if overflow_df.isEmpty():
            break
        cells_df = cells_df.join(overflow_df, "cell", "left").select(
            F.explode(F.array(F.col("cell") * 2, F.col("cell") * 2 + 1)).alias("cell"),
            (F.col("local_depth") + F.col("count").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1
    first_key = F.expr(
        f"shiftleft(shiftright(cell, {depth} - local_depth), {layout.key_bits} - local_depth)"
    )
    return (
        cells_df.withColumns({"global_depth": F.lit(depth), "bucket": first_key}),
        depth,
    )


def _build_bucket_chains(entries_df: DataFrame) -> DataFrame:
    """Range-partition by bucket, collect each key's entries into a chain, and sort the keys within partitions."""
    chain = F.sort_array(
        F.collect_list(F.struct("text_sha256", "text", "keeper", "group_size"))
    ).alias("chain")
    partitioned_df = entries_df.repartitionByRange("bucket")
    return (
        partitioned_df.groupBy("bucket", "key")
        .agg(chain)
        .sortWithinPartitions("bucket", "key")
    )
