"""Small test corpora covering edge cases. All texts, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.sources.datasets import records_to_df

COLUMNS = ("doc_id", "text", "lang", "source")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  it's they'LL 'd ''s 1234.5\u00a0x\u2003y\u2028z\x85 \n\n  end  ",
    "\x00\x01 \x1c\x1d\x1e\x1f \x7f",
    "École E\u0301cole İstanbul ΟΔΟΣ Straße \u0301 \u212a",
    "日本語の文 \U0001f6e2\ufe0f مرحبا ٣² ▁\ufffdĀ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <unk> <s> x</w>",
    "a" * 3001,
    "ab " * 700,
)

# Names that collide with the operators' internal columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "document_key",
    "row_no",
    "size",
    "shard",
    "key",
    "kept",
    "vertex",
    "payload",
    "n_words",
    "_salt",
    "a.b",
)

_SYLLABLES = {
    "north": ("ka", "ri", "sto", "ven", "mur", "dal", "tik", "hol"),
    "south": ("la", "mi", "cio", "que", "ña", "bo", "ez", "ue"),
    "east": ("жи", "но", "ск", "ра", "ть", "ве"),
}


def generate_text(seed: int, n_words: int = 80, lang: str = "north") -> str:
    """Generate synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + (" " if position % 12 else "\n")
        for position, word in enumerate(words, 1)
    ).rstrip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by random strings."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = "".join(rng.choices("bcdfgjpwxz", k=7))
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of the leading `COLUMNS`, adding columns with conflicting names."""
    records = [dict(zip(COLUMNS, row, strict=False)) for row in rows]
    docs = records_to_df(
        spark, records, "doc_id long, text string, lang string, source string"
    ).coalesce(2)
    return docs.select(
        "*",
        *(
            F.create_map(F.lit(1), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows: `EDGE_CASE_TEXTS`, a long text, a duplicate row, and duplicate, null and extreme ids."""
    duplicate_and_null_id_rows = [
        (100, "again"),
        (100, "again"),
        (100, "other"),
        (None, "no id"),
        (None, None),
    ]
    extreme_id_rows = [
        (-(2**63), generate_text(1)),
        (2**63 - 1, generate_text(2, 20_000)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *duplicate_and_null_id_rows, *extreme_id_rows]
