"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib

import pytest

import corpus_pipeline
from barrelcast.llm.documents import document_key, fetch_documents
from barrelcast.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    first, second, third = (generate_text(seed, 200) for seed in range(3))
    texts = [
        None,
        "too short",
        first.upper(),
        first.title(),
        first,
        second,
        replace_random_words(second, 2, 0),
        third,
        third,
    ]
    docs = make_documents_df(
        spark,
        [(min(doc_id, 7), text, None, "web") for doc_id, text in enumerate(texts)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_digests = {
        (doc_id, hashlib.sha256(texts[doc_id].encode()).hexdigest())
        for doc_id in (4, 5, 7)
    }
    assert {(row.doc_id, row.decoded_sha256) for row in rows} == expected_digests
    assert len(rows) == 5


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", make_edge_case_rows()[:-2]),
        ("exact_dedup", [(0, None), (None, None), (100, "again")]),
        ("near_dedup", [(100, "again")]),
    ],
)
def test_filter_stages_drop_expected_rows_and_preserve_columns(
    spark, odd_docs, stage, dropped
):
    expected_rows = make_edge_case_rows()
    for row in dropped:
        expected_rows.remove(row)
    result_df = STAGES[stage](spark, odd_docs, "")
    assert result_df.dtypes == odd_docs.dtypes
    assert_rows_equal(result_df, make_documents_df(spark, expected_rows))


@pytest.mark.parametrize(
    ("stage", "text"), [("near_dedup", None), ("source_mix", "same words")]
)
def test_rows_differing_only_in_metadata_stay_distinct(spark, stage, text):
    languages = ["north", "south", "null", None]
    docs = make_documents_df(spark, [(None, text, lang, "web") for lang in languages])
    assert {row.lang for row in STAGES[stage](spark, docs, "").collect()} == set(
        languages
    )


@pytest.mark.parametrize("stage", ["exact_dedup", "near_dedup"])
def test_id_tie_break_is_independent_of_row_order(spark, stage):
    rows = [(1, "same words", None, source) for source in ("books", "news", "web")]
    result, reversed_result = (
        STAGES[stage](spark, make_documents_df(spark, input_rows), "").collect()
        for input_rows in (rows, rows[::-1])
    )
    assert len(result) == 1
    assert result == reversed_result


def test_document_key_distinguishes_null_positions(spark):
    docs = make_documents_df(
        spark, [(1, "web", None, None), (1, None, "web", None), (1, None, None, "web")]
    )
    assert docs.select(document_key(docs)).distinct().count() == 3


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input_returns_empty_output(spark, no_docs, stage):
    assert STAGES[stage](spark, no_docs, "").collect() == []


def test_fetch_documents_shuffles_each_join_side_once(odd_docs, capsys):
    fetch_documents(
        odd_docs, materialize(odd_docs.select(document_key(odd_docs)))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
