"""Queries that build training data from `stored_features` and `stored_labels`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.columns import (
    DEMAND_HISTORY_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    SERIES_KEY,
)
from barrelcast.operators import diagnostics, evaluation, splits
from barrelcast.plans import inputs

log = logging.getLogger(__name__)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join labels to features by key, filling missing lags with zero."""
    return inputs.training_set(spark, data_dir)


def training_set_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set, excluding labels with no matching feature row."""
    return inputs.training_set(spark, data_dir, matched_only=True)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each split."""
    return splits.summarize_splits(
        inputs.load_split_rows(spark, data_dir, model_inputs=())
    )


def approx_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set's dated rows roughly 64/16/20 at approximate cutoffs, keeping each day in one split."""
    split_df = splits.split_at_estimated_dates(inputs.training_set(spark, data_dir))
    return split_df.select(
        "feature_uid", "transaction_date", LABEL_COLUMN, "split_name"
    )


def naive_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive forecasts on the validation and test splits as baselines for a model to beat."""
    return evaluation.compute_baseline_metrics(
        inputs.load_split_rows(spark, data_dir, DEMAND_HISTORY_COLUMNS)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between the training and test splits."""
    return diagnostics.compute_feature_drift(
        inputs.load_split_rows(spark, data_dir, NUMERIC_FEATURES)
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric features and the label to detect redundancy and target leakage."""
    return diagnostics.compute_correlations(
        splits.filter_splits(
            inputs.load_split_rows(spark, data_dir, NUMERIC_FEATURES), splits.TRAINING
        )
    )
