"""Language identification using unigram models over a fixed vocabulary, marginalised over segmentations.

Each language has its own distribution over the pieces of a public byte-level vocabulary. Words are
lowercased and prefixed with a space. A word's likelihood is the sum over all its segmentations,
and a text's likelihood is the product over its words. The probabilities are fitted by
expectation-maximisation (EM) on the word counts of all labelled documents.

To bound memory use, long words are split into 1024-byte chunks, each treated as a separate word.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.documents import doc_id, encode_utf8
from barrelcast.llm.lattice import Lattice, PieceTrie
from barrelcast.llm.memos import CachedWordMapper
from barrelcast.llm.tasks import Rows, batched_by_size, map_rows
from barrelcast.llm.vocabularies import parse_rank_file
from barrelcast.sources.scratch import materialize, scratch_scope
from barrelcast.sources.sizes import fits_broadcast

UNDETERMINED = "und"

_MAX_WORD_CHUNK_BYTES = 1024
_LATTICE_BYTES = 2**16
_TEXT_BATCH_BYTES = 6 * 2**20
# Word scores use about one byte per language for each byte of text.
_SCORE_BATCH_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 100
_MAX_COUNTER_BYTES = 2**25
_MAX_COUNTER_WORDS = 500_000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: language labels, rank file contents, and one column of piece log probabilities per language."""

    languages: tuple[str, ...]
    ranks_file: bytes
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, ranks_path: str, n_iterations: int = 2, smoothing: float = 1e-3
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`, including duplicate rows.

    Texts without letters are ignored; if none remain, the model has no languages. `smoothing` is
    the probability mass each language distributes uniformly over all pieces. Model size is the
    vocabulary size times the number of languages, independent of corpus size.
    """
    ranks_file = Path(ranks_path).read_bytes()
    n_pieces = len(parse_rank_file(ranks_file))
    labelled_df = docs.select(
        F.col("lang").cast("string"), encode_utf8().alias("text")
    ).filter(F.col("lang").isNotNull())
    with scratch_scope():
        partial_counts_df = map_rows(
            labelled_df, _count_words, "lang string, word binary, n long"
        )
        word_counts_df = materialize(
            partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        languages = tuple(
            sorted(
                lang for (lang,) in word_counts_df.select("lang").distinct().collect()
            )
        )
        if not fits_broadcast(np.float32().nbytes * n_pieces * len(languages)):
            raise ValueError(
                f"a model of {len(languages)} languages is too large to broadcast"
            )
        uniform_log_probabilities = np.full(
            (n_pieces, len(languages)), -np.log(n_pieces), np.float32
        )
        model = LanguageModel(languages, ranks_file, uniform_log_probabilities)
        for _ in range(n_iterations if languages else 0):
            model = _run_em_step(model, word_counts_df, smoothing)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (the posterior probability under a uniform prior) per document.

    Predictions use the full text and no other columns. The result is `UNDETERMINED` with score 0 if
    the text is null or has no letters, or if the model has no languages. Ties go to the language
    that sorts first. Rows are scored independently without a shuffle, so null ids and duplicate
    rows are preserved. Empty input returns no rows.
    """
    predict = partial(
        _predict_row_languages, docs.sparkSession.sparkContext.broadcast(model)
    )
    texts_df = docs.select(doc_id(), encode_utf8().alias("text"))
    return map_rows(texts_df, predict, "doc_id long, lang_pred string, score double")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `n_folds` equals `fold`. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text, or return empty bytes if it contains no letters."""
    decoded = text.decode(errors="replace")
    return decoded.lower().encode() if any(map(str.isalpha, decoded)) else b""


@lru_cache(maxsize=1)
def _get_trie(ranks_file: bytes) -> PieceTrie:
    return PieceTrie(parse_rank_file(ranks_file))


def _chunk_word(word: bytes) -> list[bytes]:
    """Prefix a word with a space and split it into chunks. Natural-language words fit in a single chunk."""
    prefixed = b" " + word
    return [
        prefixed[start : start + _MAX_WORD_CHUNK_BYTES]
        for start in range(0, len(prefixed), _MAX_WORD_CHUNK_BYTES)
    ]


def _count_words(rows: Rows) -> Rows:
    """Count words per language, flushing partial counts to bound memory use."""
    counts, n_bytes = defaultdict(Counter), 0

    def iter_counts() -> Rows:
        return (
            (lang, word, n)
            for lang, word_counts in counts.items()
            for word, n in word_counts.items()
        )

    for lang, text in rows:
        counts[lang].update(_normalize_text(text).split())
        n_bytes += len(text)
        if (
            n_bytes > _MAX_COUNTER_BYTES
            or sum(map(len, counts.values())) > _MAX_COUNTER_WORDS
        ):
            yield from iter_counts()
            counts, n_bytes = defaultdict(Counter), 0
    yield from iter_counts()


def _run_em_step(
    model: LanguageModel, word_counts_df: DataFrame, smoothing: float
) -> LanguageModel:
    """Run one expectation-maximisation step and return the updated model."""
    model_broadcast = word_counts_df.sparkSession.sparkContext.broadcast(model)
    sorted_df = word_counts_df.sortWithinPartitions("lang", "word")
    expected_counts_df = map_rows(
        sorted_df,
        partial(_compute_expected_counts, model_broadcast),
        "piece int, language int, n double",
    )
    piece_ids, language_ids, sums = (
        expected_counts_df.groupBy("piece", "language").sum("n").toArrow().columns
    )
    model_broadcast.destroy()
    counts = np.zeros(model.log_probabilities.shape)
    counts[piece_ids.to_numpy(), language_ids.to_numpy()] = sums.to_numpy()
    probabilities = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(
        counts
    )
    return LanguageModel(
        model.languages, model.ranks_file, np.log(probabilities).astype(np.float32)
    )


def _compute_expected_counts(shared: Broadcast, rows: Rows) -> Rows:
    model = shared.value
    for lang, language_rows in groupby(rows, itemgetter(0)):
        language_id = model.languages.index(lang)
        log_probabilities = np.ascontiguousarray(
            model.log_probabilities[:, language_id]
        )
        expected = np.zeros(len(log_probabilities))
        chunk_counts = (
            (chunk, n) for _, word, n in language_rows for chunk in _chunk_word(word)
        )
        for batch in batched_by_size(
            chunk_counts, lambda pair: len(pair[0]), _LATTICE_BYTES
        ):
            words, counts = zip(*batch, strict=True)
            expected += Lattice(_get_trie(model.ranks_file), words).expected_counts(
                log_probabilities, np.array(counts)
            )
        yield from (
            (piece_id, language_id, float(expected[piece_id]))
            for piece_id in np.flatnonzero(expected).tolist()
        )


@lru_cache(maxsize=1)
def _get_word_scorer(model: LanguageModel) -> CachedWordMapper:
    """Return a mapper from words to per-language log likelihoods, cached per process for reuse across tasks."""

    def score_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
        for batch in batched_by_size(chunks, len, _LATTICE_BYTES):
            scores = Lattice(_get_trie(model.ranks_file), batch).log_likelihoods(
                model.log_probabilities
            )
            yield from map(np.ndarray.tobytes, scores.astype(np.float32))

    def score_words(words: list[bytes]) -> Iterator[bytes]:
        scores = score_chunks(chain.from_iterable(map(_chunk_word, words)))
        return (
            b"".join(islice(scores, len(word) // _MAX_WORD_CHUNK_BYTES + 1))
            for word in words
        )

    return CachedWordMapper(score_words)


def _predict_row_languages(shared: Broadcast, rows: Rows) -> Rows:
    model = shared.value
    n_languages = len(model.languages)
    max_batch_bytes = min(_TEXT_BATCH_BYTES, _SCORE_BATCH_BYTES // max(n_languages, 1))
    for batch in batched_by_size(
        rows, lambda row: len(row[1]) + _ROW_OVERHEAD_BYTES, max_batch_bytes
    ):
        word_scores = _get_word_scorer(model).translate(
            [_normalize_text(text) if n_languages else b"" for _, text in batch]
        )
        for (document_id, _), packed_scores in zip(batch, word_scores, strict=True):
            if packed_scores:
                scores = (
                    np.frombuffer(packed_scores, np.float32)
                    .reshape(-1, n_languages)
                    .sum(axis=0, dtype=np.float64)
                )
                yield document_id, model.languages[scores.argmax()], float(
                    1 / np.exp(scores - scores.max()).sum()
                )
            else:
                yield document_id, UNDETERMINED, 0.0
