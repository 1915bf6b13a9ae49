"""Document quality metrics and rule failure bitmasks, computed with DataFrame operations only.

The texts are read once. Each rule sets one bit on failure, whether or not it is enforced, and a
policy is a mask over those bits. Applying another policy or ablating a rule therefore scans only
the small metrics table, never the corpus.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.documents import WORD_PATTERN, doc_id, text_or_empty, split_words

RULES: Mapping[str, str] = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "abusive": "n_insults >= 2 AND 200 * n_insults >= n_words",
}
"""Failure condition for each rule. Append only: a rule's index is its bit position in stored metrics tables."""

# Common English insults, which the `abusive` rule counts as whole words, case-insensitively.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Never modify a published version; add a new one instead."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the enforced rules."""
        return reduce(operator.or_, map(bit_of, self.rules), 0)

    def accepts(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
FORM_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)
CURRENT_POLICY = QualityPolicy(3, (*FORM_POLICY.rules, "abusive"))


def bit_of(rule: str) -> int:
    """Return the bit flag for a rule."""
    return 1 << list(RULES).index(rule)


def evaluate_rules(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return the metrics table: each document's `doc_id`, any `passthrough_cols`, its metrics and `failure_bits`.

    - `n_words` and `word_chars`: the word count and the total code points in those words;
    - `n_symbols`, `n_letters`, `n_capitals` and `n_insults`;
    - `n_lines` and `n_dup_lines`: the non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: the words covered by word trigrams that occur more than once.

    Texts are measured in full regardless of length. Null or blank texts have all-zero metrics and fail
    `too_short`. Rows are evaluated independently, so null ids and duplicate rows pass through, and
    empty input produces no rows. No shuffle is required.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(
        text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
    )
    # The optimizer inlines plain expressions into downstream filters, but won't push those filters below a generator.
    metrics = docs.select(
        doc_id(),
        *passthrough_cols,
        F.inline(F.transform(F.array(parts), _compute_metrics))
    )
    bits = (
        F.when(F.expr(condition), bit_of(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", reduce(operator.add, bits))


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the output of `evaluate_rules` as Parquet to a new directory and return the rows read back from it."""
    evaluate_rules(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's pass/fail flag `kept` and its `policy_version` to the metrics table."""
    return metrics.withColumns(
        {"kept": policy.accepts(), "policy_version": F.lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy. All input columns are passed through evaluation to avoid a join."""
    metrics = evaluate_rules(docs, F.struct("*").alias("document"))
    return apply_policy(metrics, policy).filter("kept").select("document.*")


def ablate_rules(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report each rule's impact under a policy. An empty metrics table produces no rows.

    For each `rule`, returns `is_enforced`, the number of failing documents (`n_failed`), the documents and
    words whose outcome depends on it alone (`n_decided`, `words_decided`), and a bitmask of co-occurring
    failures. Removing an enforced rule recovers the `n_decided` documents; enforcing a new rule drops them.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(bit_of(rule)).alias("bit"))
            for rule in RULES
        )
    )
    fails_rule = F.col("failure_bits").bitwiseAND(F.col("bit")) != 0
    other_failure_bits = F.col("failure_bits").bitwiseAND(F.bitwise_not("bit"))
    is_deciding_rule = fails_rule & (other_failure_bits.bitwiseAND(policy.mask) == 0)
    return (
        failure_counts.select("*", F.inline(rules))
        .groupBy(
            "rule", (F.col("bit").bitwiseAND(policy.mask) != 0).alias("is_enforced")
        )
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_deciding_rule, F.col("n_docs")).otherwise(0)).alias(
                "n_decided"
            ),
            F.sum(F.when(is_deciding_rule, F.col("n_words")).otherwise(0)).alias(
                "words_decided"
            ),
            F.bit_or(F.when(fails_rule, other_failure_bits).otherwise(0)).alias(
                "fails_with_bits"
            ),
        )
    )


def _compute_metrics(parts: Column) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    word_chars = F.length(F.concat_ws("", words))
    metrics = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_insults": F.size(
            F.filter(
                F.split(F.lower(text), r"\P{L}+"), lambda word: word.isin(*INSULTS)
            )
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Candidates are found by hash, which sorts faster, then verified by text."""

    def get_ngram(index: Column) -> list[Column]:
        return [words[index + offset] for offset in range(_PHRASE_WORDS)]

    def pack_hash_and_index(_: Column, index: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(index)).cast("long"), 32) + index

    def to_ngram_struct(packed: Column) -> Column:
        index = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(index)).alias("phrase"), index.alias("place")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _PHRASE_WORDS + 1, F.lit(0))
    )
    candidates = _find_duplicate_items(
        F.transform(start_words, pack_hash_and_index),
        lambda packed: F.shiftright(packed, 32),
    )
    start_indices = _find_duplicate_items(
        F.transform(candidates, to_ngram_struct), lambda item: item["phrase"]
    )["place"]
    covered_indices = F.transform(
        start_indices, lambda start: F.sequence(start, start + _PHRASE_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_indices)))


def _find_duplicate_items(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the array items whose key occurs more than once. Items must sort primarily by that key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, has_adjacent_duplicate)

    # Bind the array to a lambda variable so that it is sorted once, however often it is referenced.
    return F.transform(F.array(F.sort_array(items)), keep_duplicates)[0]
