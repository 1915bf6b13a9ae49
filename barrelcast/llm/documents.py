"""Shared helpers for word splitting, case folding and looking up documents by key."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.functions.names import exact_column
from barrelcast.llm.groups import shuffle_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches runs of characters other than ASCII whitespace, consistent with Python's `bytes.split()` on UTF-8."""


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key(docs: DataFrame) -> Column:
    """Build a key from `doc_id` and a hash of all columns, to distinguish rows that share both id and text."""
    # xxhash64 skips nulls and rejects maps, so add null flags and cast to string.
    hash_inputs = (
        expr
        for column in map(exact_column, docs.columns)
        for expr in (column.isNull(), column.cast("string"))
    )
    return F.struct(doc_id(), F.xxhash64(*hash_inputs).alias("content_hash")).alias(
        "document_key"
    )


def fetch_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join `selected_df` to `docs` on `document_key`, adding the full source row as the `document` struct.

    Duplicate rows share a key and are deduplicated before the shuffle. The join reuses that
    partitioning, so the text is shuffled only once.
    """
    # All fields of a stored key are nullable. Without this cast, the join would add an implicit cast and a shuffle.
    join_key = (
        document_key(docs)
        .cast(selected_df.schema["document_key"].dataType)
        .alias("document_key")
    )
    keyed_df = docs.select(join_key, F.struct("*").alias("document"))
    return shuffle_join(
        selected_df, keyed_df.dropDuplicates(["document_key"]), "document_key"
    )
