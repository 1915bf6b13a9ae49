"""Model experiments that log their runs to the registry without updating any model alias."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, PREDICTION_COLUMN
from barrelcast.config import JobConfig
from barrelcast.models.experiments import tune_forest
from barrelcast.models.families import fit_model_families
from barrelcast.models.forest import FOREST_FAMILY
from barrelcast.models.registry import Run
from barrelcast.models.scoring import Scorer
from barrelcast.operators.evaluation import score
from barrelcast.operators.splits import (
    TRAINING,
    VALIDATION,
    count_records_per_split,
    filter_splits,
)
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.files import Folder
from barrelcast.sources.scratch import materialize

log = logging.getLogger(__name__)

_TRIAL_SCHEMA = """
    max_depth int, min_samples_leaf int, n_estimators int,
    scored_rows bigint, mae double, mse double, r2 double, is_best boolean
"""


def run_grid_search(
    splits_df: DataFrame,
    config: JobConfig,
    run_key: str,
    depths: Sequence[int] = (5, 10, 15),
    leaf_sizes: Sequence[int] = (2, 10),
) -> DataFrame:
    """Evaluate each (depth, leaf size) pair on the validation set, log a run for each and save the best forest."""
    spark = splits_df.sparkSession
    train_df = filter_splits(splits_df, TRAINING)
    validation_df = filter_splits(splits_df, VALIDATION)
    trials = tune_forest(train_df, validation_df, config.forest, depths, leaf_sizes)

    base_run = Run.start(
        config.model_name, run_key, split_sizes=count_records_per_split(splits_df)
    )
    runs = [
        base_run.variant(
            repr(trial.settings), settings=trial.settings, scores=trial.scores
        )
        for trial in trials
    ]
    registry = config.open_registry(spark)
    registry.save_forest(runs[0].run_id, trials[0].forest)
    registry.record(runs)

    results = [
        {**asdict(run.settings), **run.scores._asdict(), "is_best": run is runs[0]}
        for run in runs
    ]
    return records_to_df(spark, results, _TRIAL_SCHEMA).withColumnRenamed(
        "scored_rows", "validation_rows"
    )


def compare_model_families(
    splits_df: DataFrame, config: JobConfig, run_key: str
) -> DataFrame:
    """Fit a random forest, boosted trees and a linear model on the same data, log each run and save the best model.

    Returns each family's validation predictions, with `validation_mae` and `is_best` columns.
    """
    spark = splits_df.sparkSession
    forest, other_models = fit_model_families(
        filter_splits(splits_df, TRAINING), config.forest
    )
    with Scorer(forest) as scorer:
        predictions_by_family = {
            family: materialize(
                model.predict(filter_splits(splits_df, VALIDATION)).select(
                    "feature_uid", LABEL_COLUMN, PREDICTION_COLUMN
                )
            )
            for family, model in {FOREST_FAMILY: scorer, **other_models}.items()
        }

    base_run = Run.start(
        config.model_name, run_key, split_sizes=count_records_per_split(splits_df)
    )
    runs = {
        family: base_run.variant(family, model_family=family, scores=score(df))
        for family, df in predictions_by_family.items()
    }
    runs[FOREST_FAMILY] = replace(runs[FOREST_FAMILY], settings=config.forest)
    best_family = min(runs, key=lambda family: (runs[family].scores.mae or 0.0, family))
    log.info("best family: %s, %s", best_family, runs[best_family].scores)

    registry = config.open_registry(spark)
    if best_family == FOREST_FAMILY:
        registry.save_forest(runs[best_family].run_id, forest)
    else:
        model_folder = Folder(spark, config.warehouse) / "models" / uuid.uuid4().hex
        other_models[best_family].save(model_folder)
        runs[best_family] = replace(runs[best_family], model_folder=model_folder.path)
    registry.record(list(runs.values()))

    result_dfs = (
        _with_run_results(df, runs[family], family == best_family)
        for family, df in predictions_by_family.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)


def _with_run_results(predictions_df: DataFrame, run: Run, is_best: bool) -> DataFrame:
    return predictions_df.select(
        F.lit(run.model_family).alias("model_family"),
        "*",
        F.lit(run.scores.mae).cast("double").alias("validation_mae"),
        F.lit(is_best).alias("is_best"),
    )
