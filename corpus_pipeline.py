"""From raw documents to the token ids of a training mix.

Every stage takes `(spark, docs, sf_dir)`, processes all rows of `docs`, and reads no other table.
All but the last return unmodified rows of `docs`, preserving every input column regardless of
its name. Texts are never truncated, nulls are allowed in any column, and empty input produces
empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <datasets> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barrelcast.llm import queries
from barrelcast.llm.exact_dedup import drop_exact_duplicates
from barrelcast.llm.mixing import mix_documents
from barrelcast.llm.near_dedup import drop_near_duplicates
from barrelcast.llm.quality import drop_rejected
from barrelcast.session import build_session
from barrelcast.sources.datasets import read_dataset
from barrelcast.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts. Does not deduplicate."""
    return drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Ignores ASCII case and treats null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, 80% similarity) and keep one row with the smallest id in each.

    Texts without words never match another document and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Texts without words are excluded."""
    return mix_documents(docs, queries.source_weight, queries.MIX_SETTINGS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE ids (empty for null text), with digests of the ids and the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`; each result is written as Parquet and read by the next."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("datasets", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.datasets).write.parquet(args.output)


if __name__ == "__main__":
    main()
