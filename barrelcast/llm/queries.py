"""Run each corpus operator with its production parameters on a directory of Parquet datasets.

`documents` has `doc_id`, `text`, `lang` and `source`; `pages` has `page_id`, `url` and `html`.
Tokenizer files are read from TOKENIZER_DIR. Archives, token files and quality metrics are written
to `output`, which defaults to a scratch directory that exists for the lifetime of the application.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.llm import byte_bpe, language, mixing, quality, token_files, warc
from barrelcast.llm.exact_dedup import exact_duplicate_groups
from barrelcast.llm.near_dedup import NearDuplicateSettings, near_duplicate_groups
from barrelcast.llm.sharding import assign_shards
from barrelcast.llm.token_counts import count_tokens
from barrelcast.llm.vocabularies import vocabulary_path
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.scratch import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

N_SHARDS = 16
CONTEXT_TOKENS = 2048
END_ID = 2
MIX_SETTINGS = mixing.MixSettings(budget=1.5, max_repeats=2)


def source_weight(place: int) -> int:
    """Return a source's weight, cycling through 3, 1, 2 over the sources sorted by name."""
    return (3, 1, 2)[place % 3]


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on three-word shingles, marking each group's first as kept."""
    settings = NearDuplicateSettings(shingle_words=3, similarity=0.85)
    return near_duplicate_groups(_read_documents(spark, data_dir), settings).drop(
        "document_key"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    `law` is the balancing metric. Changing the shard count moves every boundary, so `grown_shard` is always null.
    """
    return assign_shards(_read_documents(spark, data_dir), N_SHARDS).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "group_key",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the model's context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), vocabulary_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return the record metadata."""
    output = output or scratch_folder(spark).path
    warc.write_archives(read_dataset(spark, data_dir, "pages"), output)
    records = warc.read_archives(spark, output, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the last of each group as kept."""
    return exact_duplicate_groups(_read_documents(spark, data_dir), output).drop(
        "document_key"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the quality metrics and evaluate each document against the base and current policies."""
    metrics = quality.write_quality_metrics(
        _read_documents(spark, data_dir),
        output or scratch_folder(spark).path_of("ledger"),
    )
    return quality.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.accepts()).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def compressed_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token files, read them back and return each document's offset and checksum."""
    output = output or scratch_folder(spark).path
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        output,
        vocabulary_path(WORD_TOKENIZER),
        END_ID,
    )
    stored_tokens = token_files.read_token_files(spark, output)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their exact target word counts and return each document's sampled word count."""
    docs = _read_documents(spark, data_dir, "source")
    plan = mixing.plan_mix(
        docs, source_weight, replace(MIX_SETTINGS, whole_documents=False)
    )
    return plan.taken_words().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's byte-level BPE `ids`, token count, and SHA-256 digests of the ids and decoded bytes."""
    return byte_bpe.encode_documents(
        docs, vocabulary_path(BYTE_RANKS), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE and return the digests of both results."""
    return encode_with_digests(_read_documents(spark, data_dir)).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict the language of every document."""
    docs = _read_documents(spark, data_dir, "lang")
    is_held_out = language.is_in_fold(2, n_folds=4)
    model = language.fit_language_model(
        docs.filter(~is_held_out), vocabulary_path(MULTILINGUAL_RANKS)
    )
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
