"""Feature diagnostics to run before model training or inference."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.columns import (
    LABEL_COLUMN,
    MODEL_FEATURE_TYPES,
    NUMERIC_FEATURES,
    SERIES_KEY,
)
from barrelcast.functions.reports import aggregate_lines, with_blank_row
from barrelcast.functions.statistics import correlation
from barrelcast.operators.ranking import get_max_group_size, with_running_total
from barrelcast.operators.splits import TESTING, TRAINING
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.scratch import materialize
from barrelcast.sources.table import SchemaMismatchError


def validate_feature_schema(
    df: DataFrame, expected_types: Mapping[str, str] = MODEL_FEATURE_TYPES
) -> None:
    """Raise `SchemaMismatchError` listing any feature columns that are missing or have the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError("model input " + "; ".join(mismatches))


def profile_features(df: DataFrame, encoder_df: DataFrame) -> DataFrame:
    """Report each feature's type and null count, plus unseen-category counts for the two categorical features."""
    validate_feature_schema(df)
    null_counts_df = aggregate_lines(
        df,
        (
            [
                F.lit(name).alias("input_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("checked_rows"),
                F.count_if(F.col(name).isNull()).alias("null_rows"),
            ]
            for name, data_type in MODEL_FEATURE_TYPES.items()
        ),
    )
    categories_df = df.unpivot(
        [], list(SERIES_KEY), "source_column", "category"
    ).dropna()
    unseen_counts_df = (
        categories_df.groupBy("source_column", "category")
        .count()
        .join(encoder_df, ["source_column", "category"], "left")
        .filter(F.col("input_index").isNull())
        .groupBy(F.col("source_column").alias("input_name"))
        .agg(F.sum("count").alias("unseen_rows"), F.count("*").alias("unseen_values"))
    )
    is_categorical = F.col("input_name").isin(*SERIES_KEY)
    return null_counts_df.join(unseen_counts_df, "input_name", "left").withColumns(
        {
            name: F.when(is_categorical, F.zeroifnull(name))
            for name in ("unseen_rows", "unseen_values")
        }
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label in a single pass."""
    names = sorted([LABEL_COLUMN, *NUMERIC_FEATURES])
    left_names, right_names = zip(*combinations(names, 2), strict=True)
    pairs_sql = ", ".join(
        f"(double({left}) AS a, double({right}) AS b)"
        for left, right in combinations(names, 2)
    )
    pairs_df = with_blank_row(df.select(*names)).select(
        F.posexplode(F.expr(f"array({pairs_sql})")).alias("place", "pair")
    )
    return (
        pairs_df.groupBy("place")
        .agg(
            F.regr_count("pair.a", "pair.b").alias("pair_count"),
            correlation("pair.a", "pair.b").alias("correlation"),
        )
        .select(
            F.get(F.lit(list(left_names)), "place").alias("column_a"),
            F.get(F.lit(list(right_names)), "place").alias("column_b"),
            "pair_count",
            "correlation",
        )
    )


def compute_feature_drift(splits_df: DataFrame) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) between the training and test splits.

    Bin edges are the exact training deciles. Each bin count is smoothed by adding 0.5 so the
    logarithm is defined for empty bins.
    """
    bins_df = _count_by_decile_bin(splits_df)
    feature_window = Window.partitionBy("input_name")
    bin_count = F.count("*").over(feature_window)

    def bin_proportion(split: str) -> Column:
        return (F.col(split) + 0.5) / (
            F.sum(split).over(feature_window) + 0.5 * bin_count
        )

    psi_term = (bin_proportion(TESTING) - bin_proportion(TRAINING)) * F.ln(
        bin_proportion(TESTING) / bin_proportion(TRAINING)
    )
    return (
        bins_df.withColumn("shift", psi_term)
        .groupBy("input_name")
        .agg(
            F.sum(TRAINING).alias("training_rows"),
            F.sum(TESTING).alias("testing_rows"),
            F.count("*").cast("int").alias("bin_count"),
            F.when((F.sum(TRAINING) > 0) & (F.sum(TESTING) > 0), F.sum("shift")).alias(
                "psi"
            ),
        )
    )


def _count_by_decile_bin(splits_df: DataFrame) -> DataFrame:
    """Count the `training` and `testing` values per feature and decile bin.

    A value's bin index is ten times the fraction of training values below it, rounded down and
    capped at 9. A single cumulative count over the distinct values therefore assigns all bins
    without looking up their edges.
    """
    feature_values_df = splits_df.filter(
        F.col("split_name").isin(TRAINING, TESTING)
    ).unpivot("split_name", list(NUMERIC_FEATURES), "input_name", "value")
    count_exprs = [
        F.count_if(F.col("split_name") == split).alias(split)
        for split in (TRAINING, TESTING)
    ]
    value_counts_df = materialize(
        feature_values_df.dropna(subset="value")
        .groupBy("input_name", "value")
        .agg(*count_exprs)
    )
    totals_df = value_counts_df.groupBy("input_name").agg(
        F.sum(TRAINING).alias("training_total")
    )
    max_distinct_values = get_max_group_size(value_counts_df, ["input_name"])
    cumulative_df = with_running_total(
        value_counts_df,
        "up_to",
        F.col(TRAINING),
        group=["input_name"],
        order=["value"],
        group_rows=max_distinct_values,
    )
    bin_index = F.expr(
        f"IF(training_total = 0, 9, least(9, (up_to - {TRAINING}) * 10 DIV training_total))"
    )
    # The totals have one row per feature, so they are safe to broadcast.
    binned_df = cumulative_df.join(F.broadcast(totals_df), "input_name").select(
        "input_name", bin_index.alias("bin"), TRAINING, TESTING
    )
    # Always include the bin above the last edge, even if it is empty.
    top_bins_df = records_to_df(
        splits_df.sparkSession,
        [
            {"input_name": name, "bin": 9, TRAINING: 0, TESTING: 0}
            for name in NUMERIC_FEATURES
        ],
        f"input_name string, bin bigint, {TRAINING} bigint, {TESTING} bigint",
    )
    sum_exprs = [F.sum(split).alias(split) for split in (TRAINING, TESTING)]
    return (
        binned_df.unionByName(top_bins_df).groupBy("input_name", "bin").agg(*sum_exprs)
    )
