"""Tests for model versions, the quality gate, and the champion and challenger aliases."""

from barrelcast.models.selection import QualityGate, build_champion_history
from barrelcast.operators.evaluation import RegressionMetrics
from tests.comparing import assert_rows_equal


def replay_promotion_history(
    spark, scores: list[tuple], gate: QualityGate
) -> list[tuple]:
    runs_df = spark.createDataFrame(
        [
            (f"run-{version}", "model", version, mae, r2)
            for version, (mae, r2) in enumerate(scores, 1)
        ],
        "run_id string, model_name string, model_version bigint, validation_mae double, validation_r2 double",
    )
    history_df = build_champion_history(runs_df, gate).orderBy("model_version")
    return history_df.select("champion_version", "challenger_version").collect()


def test_promotion_requires_lower_mae_and_passing_quality_gate(spark):
    scores = [
        (5.0, 0.1),
        (5.0, 0.95),
        (1.0, 0.89),
        (4.0, 0.90),
        (None, 0.99),
        (3.0, None),
    ]
    assert replay_promotion_history(spark, scores, QualityGate()) == [
        (1, None),
        (1, 2),
        (1, 3),
        (4, 1),
        (4, 5),
        (4, 6),
    ]


def test_champion_with_null_mae_is_never_replaced(spark):
    assert replay_promotion_history(
        spark, [(None, 0.95), (2.0, 0.95), (1.0, 0.95)], QualityGate()
    ) == [(1, None), (1, 2), (1, 3)]


def test_strict_quality_gate_applies_to_first_champion(spark):
    scores = [(1.0, 0.5), (5.0, 0.95), (4.0, 0.95)]
    assert replay_promotion_history(spark, scores, QualityGate(strict=True)) == [
        (None, 1),
        (2, None),
        (3, 2),
    ]
