"""Tests for quality metrics and policies. The low-quality and abusive texts are synthetic."""

import duckdb
from pyspark.sql import functions as F

from barrelcast.llm import quality, queries
from barrelcast.llm.definitions import QUALITY_VERDICTS_SQL
from barrelcast.sources.datasets import read_dataset
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.llm.corpus import make_edge_case_rows, generate_text, make_documents_df

CLEAN = generate_text(0, 100)
FAILING_ONLY = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": " ".join(generate_text(0, 40).split() * 2),
    "many_symbols": CLEAN.replace(" ", "# "),
    "repeated_lines": CLEAN + "\nagain" * 12,
    "odd_word_length": " ".join(word * 4 for word in CLEAN.split()),
    "few_letters": CLEAN.replace(" ", "123456 "),
    "shouting": CLEAN.upper(),
    "abusive": CLEAN + " Idiot, moron!",
}


def test_sample_matches_sql_definition_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    with connect_duckdb(sample_dir) as connection:
        assert_rows_equal(verdicts_df, connection.sql(QUALITY_VERDICTS_SQL).fetchall())
    labelled_df = verdicts_df.join(
        read_dataset(spark, sample_dir, "labels"), "doc_id"
    ).filter("toxic = 0 AND NOT base_failed")
    assert_rows_equal(
        labelled_df.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )


def test_edge_cases_match_sql_definition(spark, no_docs):
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), *enumerate(FAILING_ONLY.values(), 200)]
    )
    verdicts_df = quality.apply_policy(quality.evaluate_rules(docs))
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(QUALITY_VERDICTS_SQL).select(
            "* EXCLUDE (base_failed)"
        )
        assert_rows_equal(verdicts_df.select(*expected.columns), expected.fetchall())
    assert quality.ablate_rules(quality.evaluate_rules(no_docs)).isEmpty()


def test_metrics_match_hand_computed_values(spark):
    multiline_text = "<\U0001f6e2>\n \n<\U0001f6e2>\r\n \n<\U0001f6e2>"
    texts = [None, "a b c x a b c", "a a a a", "a a a", "a b c A b c", multiline_text]
    metrics_df = quality.evaluate_rules(make_documents_df(spark, enumerate(texts)))
    actual_df = metrics_df.orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    expected = [
        (0, 0, 0, 0, 0),
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (6, 6, 0, 0, 0),
        (3, 9, 6, 1, 0),
    ]
    assert actual_df.collect() == expected


def test_rules_have_distinct_bits_and_policies_and_ablations_use_stored_metrics(
    spark, tmp_path
):
    texts = [*FAILING_ONLY.values(), generate_text(0, 50), generate_text(0, 10).upper()]
    metrics_df = quality.write_quality_metrics(
        make_documents_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    failure_masks = [
        mask
        for (mask,) in metrics_df.orderBy("doc_id").select("failure_bits").collect()
    ]
    assert failure_masks == [1, 2, 4, 8, 16, 32, 64, 128, 0, 65]
    policies = quality.BASE_POLICY, quality.FORM_POLICY, quality.CURRENT_POLICY
    assert [
        quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in policies
    ] == [7, 2, 1]

    ablation_df = quality.ablate_rules(metrics_df, quality.BASE_POLICY).filter(
        F.col("rule").isin("too_short", "shouting")
    )
    assert_rows_equal(
        ablation_df,
        [("too_short", True, 2, 2, 59, 64), ("shouting", False, 2, 1, 100, 1)],
    )


def test_filter_computes_metrics_once_without_shuffle_or_python_udf(
    spark, sample_dir, capsys
):
    quality.drop_rejected(read_dataset(spark, sample_dir, "documents")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("hash(") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
