"""Hyperparameter tuning, backtesting, feature importance and re-evaluation for random forests."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.columns import (
    LABEL_COLUMN,
    MODEL_FEATURE_TYPES,
    NUMERIC_FEATURES,
    PREDICTION_COLUMN,
    PREDICTION_TABLE_COLUMNS,
)
from barrelcast.functions.dates import month_start
from barrelcast.functions.reports import aggregate_lines
from barrelcast.models.forest import (
    ForestSettings,
    fit_forest,
    grow_forests,
    run_fits,
    training_bins,
)
from barrelcast.models.scoring import Forest, Scorer, load_run_forest
from barrelcast.models.vectors import Vectorizer
from barrelcast.operators.evaluation import RegressionMetrics, score
from barrelcast.session import map_concurrently
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.scratch import materialize

_SHUFFLE_BUCKET_ROWS = 20_000
_FOREST_BATCH_SIZE = 4
_RESCORE_SCHEMA = "run_id string, is_champion boolean, scored_rows bigint, mae double, mse double, r2 double"


@dataclass(frozen=True)
class Trial:
    """A tuning trial: its hyperparameters, fitted forest and validation metrics."""

    settings: ForestSettings
    forest: Forest
    scores: RegressionMetrics


def tune_forest(
    training_df: DataFrame,
    validation_df: DataFrame,
    base_settings: ForestSettings,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
) -> list[Trial]:
    """Grid search over depth and leaf size. Return trials by ascending MAE, with simpler forests first on ties."""
    param_grid = [
        replace(base_settings, max_depth=depth, min_samples_leaf=leaf_size)
        for depth in sorted(depths)
        for leaf_size in sorted(leaf_sizes, reverse=True)
    ]
    vectorizer = Vectorizer.fit(training_df, base_settings.excluded_inputs)
    with training_bins(training_df, vectorizer, base_settings) as binned:

        def run_trial(settings: ForestSettings) -> Trial:
            forest = Forest(vectorizer.encoder, grow_forests(binned, settings))
            with Scorer(forest) as scorer:
                return Trial(settings, forest, score(scorer.predict(validation_df)))

        trials = run_fits(
            training_df.sparkSession, run_trial, param_grid, base_settings
        )
    return sorted(trials, key=lambda trial: trial.scores.mae or 0.0)


def rolling_backtest(
    training_set: DataFrame, settings: ForestSettings, n_folds: int = 3
) -> DataFrame:
    """Predict each of the last `n_folds` months with an encoder and forest fitted on all earlier labelled rows."""
    dated_df = training_set.filter(F.col("transaction_date").isNotNull())
    label_counts_by_month = dict(
        dated_df.groupBy(month_start()).agg(F.count(LABEL_COLUMN)).collect()
    )
    unscored_df = dated_df.withColumns(
        {"fold_start": month_start(), PREDICTION_COLUMN: F.lit(None).cast("double")}
    )

    def select_fold_columns(df: DataFrame, training_count: int) -> DataFrame:
        return df.select(
            "fold_start",
            F.lit(training_count).cast("bigint").alias("training_rows"),
            *PREDICTION_TABLE_COLUMNS,
        )

    def predict_fold(fold_start: dt.date) -> DataFrame:
        fold_df = unscored_df.filter(F.col("fold_start") == fold_start)
        training_count = sum(
            count
            for month, count in label_counts_by_month.items()
            if month < fold_start
        )
        if training_count:
            training_df = dated_df.filter(
                (F.col("transaction_date") < fold_start)
                & F.col(LABEL_COLUMN).isNotNull()
            )
            with Scorer(fit_forest(training_df, settings)) as scorer:
                fold_df = materialize(
                    scorer.predict(fold_df).select(
                        "fold_start", *PREDICTION_TABLE_COLUMNS
                    )
                )
        return select_fold_columns(fold_df, training_count)

    latest_months = sorted(label_counts_by_month)[-n_folds:]
    fold_predictions = run_fits(
        dated_df.sparkSession, predict_fold, latest_months, settings
    )
    return (
        reduce(DataFrame.unionByName, fold_predictions)
        if fold_predictions
        else select_fold_columns(unscored_df, 0)
    )


def compute_gain_importance(forest: Forest) -> dict[str, float]:
    """Return each feature's share of a newly fitted forest's squared-error reduction, summed over one-hot categories."""
    feature_name = F.coalesce(
        "source_column", F.get(F.lit(list(NUMERIC_FEATURES)), "input_index")
    )
    gain_by_index = forest.nodes.groupBy("input_index").agg(
        F.sum("error_removed").alias("gain")
    )
    gains = dict(
        gain_by_index.join(forest.encoder, "input_index", "left")
        .groupBy(feature_name)
        .sum("gain")
        .collect()
    )
    total_gain = sum(gains.values())
    return {
        name: (
            gains.get(name, 0.0) / total_gain
            if total_gain
            else 1 / len(MODEL_FEATURE_TYPES)
        )
        for name in MODEL_FEATURE_TYPES
    }


def compute_feature_importance(
    forest: Forest, validation_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Return each feature's `gain_share` and permutation importance (validation MAE before and after permuting it)."""
    gain_shares = compute_gain_importance(forest)
    labelled_df = validation_df.filter(F.col(LABEL_COLUMN).isNotNull()).select(
        LABEL_COLUMN, *MODEL_FEATURE_TYPES
    )
    variants = [
        F.struct(
            F.lit(permuted_feature).alias("shuffled"),
            *(
                F.col("donor")[name].alias(name) if name == permuted_feature else name
                for name in MODEL_FEATURE_TYPES
            ),
        )
        for permuted_feature in ("nothing", *MODEL_FEATURE_TYPES)
    ]
    predictions = Scorer(forest).predict(
        _with_permuted_features(labelled_df, seed).select(
            LABEL_COLUMN, F.inline(F.array(*variants))
        )
    )
    abs_error = F.abs(F.col(PREDICTION_COLUMN) - F.col(LABEL_COLUMN))
    is_baseline = F.col("shuffled") == "nothing"
    feature_aggregates = (
        [
            F.lit(name).alias("input_name"),
            F.lit(share).alias("gain_share"),
            F.count_if(is_baseline).alias("validation_rows"),
            F.avg(F.when(is_baseline, abs_error)).alias("base_mae"),
            F.avg(F.when(F.col("shuffled") == name, abs_error)).alias("shuffled_mae"),
        ]
        for name, share in gain_shares.items()
    )
    return aggregate_lines(predictions, feature_aggregates)


def _with_permuted_features(df: DataFrame, seed: int) -> DataFrame:
    """Add a `donor` struct with the features of another row, sampled without replacement.

    Rows are assigned to random buckets, and features are cyclically shifted by one row within each bucket.
    """
    bucket_count = df.count() // _SHUFFLE_BUCKET_ROWS + 1
    bucketed_df = materialize(df.withColumn("draw", F.rand(seed) * bucket_count))
    bucket_window = Window.partitionBy(F.floor("draw")).orderBy("draw")
    features = F.struct(*MODEL_FEATURE_TYPES)
    return bucketed_df.withColumn(
        "donor",
        F.coalesce(
            F.lead(features).over(bucket_window), F.first(features).over(bucket_window)
        ),
    )


def rescore_saved_forests(
    df: DataFrame, encoders: DataFrame, nodes: DataFrame, champion_run_id: str | None
) -> DataFrame:
    """Evaluate every saved forest on the same labelled rows, each with its own encoder.

    Only a few forests are broadcast at a time, regardless of the size of the registry.
    """
    spark = df.sparkSession
    labelled_df = df.filter(F.col(LABEL_COLUMN).isNotNull())

    def evaluate_run(run_id: str) -> dict[str, object]:
        with Scorer(load_run_forest(run_id, encoders, nodes)) as scorer:
            metrics = score(scorer.predict(labelled_df))
        return {
            "run_id": run_id,
            "is_champion": run_id == champion_run_id,
            **metrics._asdict(),
        }

    run_ids = [run_id for (run_id,) in nodes.select("run_id").distinct().collect()]
    results = map_concurrently(spark, evaluate_run, run_ids, _FOREST_BATCH_SIZE)
    return records_to_df(spark, results, _RESCORE_SCHEMA)
