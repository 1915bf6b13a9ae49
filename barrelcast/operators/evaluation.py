"""Forecast evaluation: metrics by run and series, pairwise run comparisons and naive baselines."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.columns import (
    DEMAND_HISTORY_COLUMNS,
    LABEL_COLUMN,
    PREDICTION_COLUMN,
    PREDICTION_TABLE_COLUMNS,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from barrelcast.functions.decimals import DecimalSum
from barrelcast.functions.reports import aggregate_lines
from barrelcast.functions.statistics import error_metrics, r_squared
from barrelcast.operators.ranking import first_per_key, with_row_number
from barrelcast.operators.splits import TESTING, TRAINING, VALIDATION, filter_splits
from barrelcast.sources.scratch import materialize


class RegressionMetrics(NamedTuple):
    """Error metrics over rows with both a label and a prediction. Metrics are None if no rows qualify."""

    scored_rows: int
    mae: float | None
    mse: float | None
    r2: float | None


def score(predictions_df: DataFrame) -> RegressionMetrics:
    """Compute regression metrics for `predicted_demand` against `total_demand`."""
    return RegressionMetrics(
        *predictions_df.agg(
            *error_metrics(F.col(LABEL_COLUMN), F.col(PREDICTION_COLUMN))
        ).first()
    )


def compute_forecast_errors(forecast_log_df: DataFrame) -> DataFrame:
    """Select the latest forecast per run and key, drop it if unlabeled, and add its signed `error`."""
    keyed_df = forecast_log_df.filter(F.col("feature_uid").isNotNull())
    latest_df = first_per_key(
        keyed_df,
        ["run_id", "feature_uid"],
        [F.desc("scored_at"), F.desc("forecast_id")],
    )
    return latest_df.filter(F.col(LABEL_COLUMN).isNotNull()).withColumn(
        "error", F.col(PREDICTION_COLUMN) - F.col(LABEL_COLUMN)
    )


def compute_metrics_by_run(scored_df: DataFrame) -> DataFrame:
    """Compute MAE, MSE, RMSE and R2 for each run.

    `r2_swapped` divides by the variance of the predictions instead of the labels. It is included
    for comparison with older reports that were computed that way.
    """
    r2_swapped = r_squared(F.col("error"), F.col(PREDICTION_COLUMN)).alias("r2_swapped")
    run_metrics_df = scored_df.groupBy("run_id").agg(
        *error_metrics(F.col(LABEL_COLUMN), F.col(PREDICTION_COLUMN)), r2_swapped
    )
    return run_metrics_df.select(
        "run_id",
        "scored_rows",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "r2",
        "r2_swapped",
    )


def compute_error_by_series(scored_df: DataFrame) -> DataFrame:
    """Compute over- and under-forecast totals per run and series, ranking series by total absolute error."""
    error = F.col("error")
    # Use an exact decimal sum so the ranking of tied series does not depend on row order.
    total_absolute_error = DecimalSum.of("absolute_error").total()
    series_metrics_df = materialize(
        scored_df.withColumn("absolute_error", F.abs(error))
        .groupBy("run_id", *SERIES_KEY)
        .agg(
            F.count("*").alias("scored_rows"),
            (total_absolute_error / F.count("*")).alias("mae"),
            F.sum(F.greatest(error, F.lit(0.0))).alias("over_forecast"),
            F.sum(F.greatest(-error, F.lit(0.0))).alias("under_forecast"),
            F.try_divide(total_absolute_error, F.sum(F.abs(LABEL_COLUMN))).alias(
                "wape"
            ),
            total_absolute_error.alias("absolute_total"),
        )
    )
    rank_order = [F.desc("absolute_total"), *SERIES_KEY]
    ranked_df = with_row_number(
        series_metrics_df,
        "error_rank",
        group=["run_id"],
        order=rank_order,
        group_rows=series_metrics_df.count(),
    )
    return ranked_df.drop("absolute_total")


def tracking_signal(scored_df: DataFrame, limit: float = 4.0) -> DataFrame:
    """Compute the daily tracking signal (cumulative error divided by running MAE) per run and series.

    Offsetting errors keep the signal near 0. `is_biased` is set when its absolute value exceeds
    `limit`, indicating persistent over- or under-forecasting that MAE alone does not reveal.
    """
    daily_errors_df = (
        scored_df.filter(F.col("transaction_date").isNotNull())
        .groupBy("run_id", *SERIES_DAY_KEY)
        .agg(
            F.sum("error").alias("error"),
            F.sum(F.abs("error")).alias("absolute_error"),
            F.count("*").alias("rows"),
        )
    )
    running_window = Window.partitionBy("run_id", *SERIES_KEY).orderBy(
        "transaction_date"
    )
    running_error, running_abs_error, running_count = (
        F.sum(name).over(running_window) for name in ("error", "absolute_error", "rows")
    )
    signal = F.try_divide(running_error * running_count, running_abs_error)
    signal_df = daily_errors_df.select(
        "run_id",
        *SERIES_DAY_KEY,
        running_error.alias("summed_error"),
        signal.alias("tracking_signal"),
    )
    return signal_df.withColumn(
        "is_biased", (F.abs("tracking_signal") > limit).eqNullSafe(True)
    )


def compare_runs_pairwise(scored_df: DataFrame) -> DataFrame:
    """Compute MAE and win counts for each pair of runs over the keys that both scored.

    Each key has at most one error per run, so group size is bounded by the number of registered
    runs. To avoid producing a row per key and run pair, each batch of keys is pre-aggregated as a
    keys-by-runs matrix, and only the partial aggregates are summed.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("entries")
            run_ids, absolute_errors = entries.flatten().flatten()
            encoded_runs = run_ids.dictionary_encode()
            error_matrix = np.full(
                (batch.num_rows, len(encoded_runs.dictionary)), np.nan
            )
            error_matrix[entries.value_parent_indices(), encoded_runs.indices] = (
                absolute_errors
            )
            for run_index, run_id in enumerate(encoded_runs.dictionary):
                errors_b = error_matrix[~np.isnan(error_matrix[:, run_index])]
                errors_a = errors_b[:, [run_index]]
                shared_mask = ~np.isnan(errors_b)
                yield pa.record_batch(
                    {
                        "run_a": pa.repeat(run_id, len(encoded_runs.dictionary)),
                        "run_b": encoded_runs.dictionary,
                        "shared_rows": shared_mask.sum(axis=0),
                        "error_a": np.where(shared_mask, errors_a, 0.0).sum(axis=0),
                        "error_b": np.nansum(errors_b, axis=0),
                        "wins_a": (errors_a < errors_b).sum(axis=0),
                        "wins_b": (errors_b < errors_a).sum(axis=0),
                    }
                )

    errors_by_key_df = scored_df.groupBy("feature_uid").agg(
        F.collect_list(F.struct("run_id", F.abs("error"))).alias("entries")
    )
    partial_aggregates_df = errors_by_key_df.select("entries").mapInArrow(
        aggregate_batches,
        "run_a string, run_b string, shared_rows bigint, error_a double, error_b double, wins_a bigint, wins_b bigint",
    )
    shared_rows = F.sum("shared_rows")
    return (
        partial_aggregates_df.filter("run_a < run_b AND shared_rows > 0")
        .groupBy("run_a", "run_b")
        .agg(
            shared_rows.alias("shared_rows"),
            (F.sum("error_a") / shared_rows).alias("mae_a"),
            (F.sum("error_b") / shared_rows).alias("mae_b"),
            F.sum("wins_a").alias("wins_a"),
            F.sum("wins_b").alias("wins_b"),
        )
    )


def compute_baseline_metrics(splits_df: DataFrame) -> DataFrame:
    """Compute error metrics for four naive baseline forecasts on the validation and test splits."""
    (training_mean,) = (
        filter_splits(splits_df, TRAINING).agg(F.avg(LABEL_COLUMN)).first()
    )
    holdout_df = splits_df.filter(F.col("split_name") != TRAINING)
    metric_exprs = [
        [
            F.lit(split).alias("split_name"),
            F.lit(predictor).alias("predictor"),
            *error_metrics(
                F.col(LABEL_COLUMN),
                F.when(F.col("split_name") == split, F.col(predictor)),
            ),
        ]
        for split in (VALIDATION, TESTING)
        for predictor in (*DEMAND_HISTORY_COLUMNS, "training_mean")
    ]
    return aggregate_lines(
        holdout_df.withColumn("training_mean", F.lit(training_mean).cast("double")),
        metric_exprs,
    )


def with_prediction_intervals(
    test_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Add 90% split-conformal intervals to test predictions, calibrated only on validation errors.

    A series with at least nine errors gets its own `half_width`; the others fall back to the
    half-width of the pooled errors.
    """
    absolute_error = F.abs(F.col(PREDICTION_COLUMN) - F.col(LABEL_COLUMN))
    errors_df = materialize(
        validation_df.select(*SERIES_KEY, absolute_error.alias("error"))
    ).dropna(subset="error")
    series_widths_df = _compute_conformal_widths(errors_df, list(SERIES_KEY))
    overall_width_df = _compute_conformal_widths(
        errors_df.withColumn("is_error", F.col("error") >= 0), ["is_error"]
    )

    has_series_width = F.col("width").isNotNull()
    intervals_df = test_df.join(series_widths_df, list(SERIES_KEY), "left").select(
        *PREDICTION_TABLE_COLUMNS,
        F.coalesce("width", overall_width_df.select("width").scalar()).alias(
            "half_width"
        ),
        F.when(has_series_width, "series").otherwise("overall").alias("width_source"),
    )
    return intervals_df.withColumn("is_covered", absolute_error <= F.col("half_width"))


def _compute_conformal_widths(
    errors_df: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Return the error at rank ceil(0.9 * (n + 1)) in each group of n errors, omitting groups with n < 9."""
    group_sizes_df = materialize(errors_df.groupBy(*group_columns).count())
    (max_group_size,) = group_sizes_df.agg(F.max("count")).first()
    ranked_df = with_row_number(
        errors_df.join(group_sizes_df, group_columns),
        "place",
        group=group_columns,
        order=["error"],
        group_rows=max_group_size or 0,
    )
    quantiles_df = ranked_df.filter(
        F.col("place") == F.expr("(9 * (count + 1) + 9) DIV 10")
    )
    return materialize(
        quantiles_df.select(*group_columns, F.col("error").alias("width"))
    )
