"""Tests for language identification: held-out accuracy and lattice parity with brute-force segmentation."""

from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql import functions as F

from barrelcast.llm import queries
from barrelcast.llm.language import fit_language_model, identify_languages
from barrelcast.llm.lattice import Lattice, PieceTrie
from barrelcast.sources.datasets import read_dataset
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, generate_text, make_documents_df

LANGUAGES = ("east", "north", "south")
PIECES = [b"a", b"b", b"\0", b"ab", b"ba", b"aa", b"abab", b"b\0a"]


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark, byte_ranks):
    rows = [
        (None, generate_text(seed, 60, lang), lang)
        for seed in (0, 0, 1, 2, 3)
        for lang in LANGUAGES
    ]
    invalid_rows = [
        (1, None, "null text"),
        (2, "12 !?", "no letter"),
        (3, generate_text(9), None),
    ]
    return fit_language_model(make_documents_df(spark, rows + invalid_rows), byte_ranks)


def test_lattice_sums_over_all_segmentations():
    words = [b"ababab", b"b", b"aab\0aba", b"aaaaaaa"]
    counts = np.array([1, 2, 3, 4])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie(PIECES), words)
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts, strict=True):
        likelihoods.append(
            sum(
                piece_probs[piece_ids].prod(axis=0) for piece_ids in segmentations(word)
            )
        )
        for piece_ids in segmentations(word):
            np.add.at(
                expected_counts,
                piece_ids,
                count * piece_probs[piece_ids, 0].prod() / likelihoods[-1][0],
            )
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(piece_probs[:, 0]), counts) == pytest.approx(
        expected_counts
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = read_dataset(spark, sample_dir, "documents")
    predictions = queries.document_languages(spark, sample_dir).join(docs, "doc_id")
    n_held_out, n_correct = (
        predictions.filter("held_out")
        .agg(F.count("*"), F.expr("count_if(lang_pred = lang)"))
        .first()
    )
    assert n_held_out > 30 and n_correct >= 0.95 * n_held_out


def test_identifies_short_uppercase_texts_and_does_not_truncate_long_texts(
    spark, model
):
    assert model.languages == LANGUAGES
    assert np.exp(model.log_probabilities).sum(axis=0, dtype=float) == pytest.approx(
        1, abs=1e-4
    )
    cases = [
        (generate_text(seed, 4, lang).upper(), lang)
        for seed in range(100, 120)
        for lang in LANGUAGES
    ]
    cases.append(
        (
            f"{generate_text(0, 5000, 'north')} {generate_text(0, 15_000, 'south')}",
            "south",
        )
    )
    cases.append(("".join(cases[-1][0].split()), "south"))
    predictions = identify_languages(
        make_documents_df(spark, enumerate(text for text, _ in cases)), model
    )
    assert_rows_equal(
        predictions.filter("score > 0.9").drop("score"),
        enumerate(lang for _, lang in cases),
    )


def test_only_texts_without_letters_are_undetermined(odd_docs, no_docs, model):
    predictions = identify_languages(odd_docs, model).filter(
        F.col("score").between(0, 1)
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        predictions.select("doc_id", F.col("lang_pred") == "und"), expected
    )
    assert identify_languages(no_docs, model).isEmpty()


def test_model_fit_on_empty_input_predicts_undetermined(odd_docs, no_docs, byte_ranks):
    predictions = identify_languages(odd_docs, fit_language_model(no_docs, byte_ranks))
    assert_rows_equal(
        predictions, [(doc_id, "und", 0.0) for doc_id, _ in make_edge_case_rows()]
    )


def test_language_ties_break_alphabetically(spark, byte_ranks):
    docs = make_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert_rows_equal(
        identify_languages(docs, fit_language_model(docs, byte_ranks, 1)),
        [(1, "a", 0.5), (2, "a", 0.5)],
    )
