"""Batch inference with saved forests.

A forest is represented by two DataFrames, its encoder and its nodes, so saved and newly fitted
forests share the same scoring path. Scoring is map-only: input rows are never joined or shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import (
    LAG_COLUMNS,
    MODEL_FEATURE_TYPES,
    NUMERIC_FEATURES,
    PREDICTION_COLUMN,
    SERIES_KEY,
)
from barrelcast.models import tree_walk
from barrelcast.operators.diagnostics import validate_feature_schema
from barrelcast.operators.series_features import advance_one_day, with_forecast_inputs
from barrelcast.session import run_actions_concurrently
from barrelcast.sources.scratch import materialize

cloudpickle.register_pickle_by_value(tree_walk)

ENCODER_COLUMNS = ("input_index", "source_column", "category")
NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "input_index",
    "threshold",
    "missing_left",
    "left_node",
    "right_node",
    "node_value",
)

MAX_BROADCAST_NODES = 2_500_000
"""Maximum number of nodes per broadcast, about 100 MB. Larger forests are scored in multiple passes."""

# Contribution column for each numeric feature; the last entry covers both categorical features.
_FEATURE_CONTRIBUTION_GROUPS = (
    "from_price",
    "from_inventory",
    "from_calendar",
    "from_calendar",
    "from_lags",
    "from_lags",
    "from_moving_avg",
    "from_names",
)
CONTRIBUTION_COLUMNS = tuple(dict.fromkeys(_FEATURE_CONTRIBUTION_GROUPS))


@dataclass(frozen=True)
class Forest:
    """A regression forest with the encoder and feature types it was trained with."""

    encoder: DataFrame
    nodes: DataFrame
    inputs: Mapping[str, str] = field(default_factory=MODEL_FEATURE_TYPES.copy)


def load_run_forest(
    run_id: str | None, encoders: DataFrame, nodes: DataFrame
) -> Forest:
    """Load a run's forest from the encoder and node tables. Return an empty forest if `run_id` is None."""
    run_filter = F.col("run_id") == F.lit(run_id)
    return Forest(
        encoders.filter(run_filter).select(*ENCODER_COLUMNS),
        nodes.filter(run_filter).select(*NODE_COLUMNS),
    )


def prepare_numeric_features() -> dict[str, Column]:
    """Return expressions that cast the numeric features to double and fill null lags with 0."""
    return {
        name: (F.zeroifnull(name) if name in LAG_COLUMNS else F.col(name)).cast(
            "double"
        )
        for name in NUMERIC_FEATURES
    }


class Scorer:
    """Broadcasts a forest to the executors so it can score any number of DataFrames.

    An empty forest predicts null. As a context manager, the scorer destroys its broadcast on exit, so
    materialize predictions inside the block. Otherwise, Spark releases the broadcast once it is unreferenced.
    """

    def __init__(
        self,
        forest: Forest,
        explain: bool = False,
        broadcast_nodes: int = MAX_BROADCAST_NODES,
    ):
        self._forest = forest
        self._explain = explain
        root_value = F.max(F.when(F.col("node_no") == 0, F.col("node_value"))).alias(
            "root_value"
        )
        tree_stats = sorted(
            forest.nodes.groupBy("tree_no")
            .agg(F.count("*").alias("size"), root_value)
            .collect()
        )
        self._root_values = [tree.root_value for tree in tree_stats]
        trees_per_pass = max(
            1, broadcast_nodes // max((tree.size for tree in tree_stats), default=1)
        )
        self._passes = [
            (batch[0].tree_no, batch[-1].tree_no)
            for batch in batched(tree_stats, trees_per_pass)
        ]
        # Only the last pass keeps its broadcast; earlier passes are broadcast on demand and destroyed after use.
        self._last_pass = self._broadcast(*self._passes.pop()) if tree_stats else None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._last_pass:
            self._last_pass.destroy()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_demand`, the mean of the row's leaf values across all trees.

        If `explain` is set, also add `base_value` and the `CONTRIBUTION_COLUMNS`, which sum to the prediction.
        """
        validate_feature_schema(df, self._forest.inputs)
        summed_df = df.drop("_sums")
        for tree_range in self._passes:
            broadcast_trees = self._broadcast(*tree_range)
            summed_df = materialize(self._add_leaf_sums(summed_df, broadcast_trees))
            broadcast_trees.destroy()
        summed_df = self._add_leaf_sums(summed_df, self._last_pass)

        tree_count = max(1, len(self._root_values))
        output_columns = {PREDICTION_COLUMN: F.col("_sums")[0] / tree_count}
        if self._explain:
            base_value = (
                sum(self._root_values) / tree_count if self._root_values else None
            )
            output_columns["base_value"] = F.lit(base_value).cast("double")
            output_columns |= {
                name: F.col("_sums")[index] / tree_count
                for index, name in enumerate(CONTRIBUTION_COLUMNS, 1)
            }
        return summed_df.withColumns(output_columns).drop("_sums")

    def _broadcast(self, first_tree: int, last_tree: int) -> Broadcast:
        nodes = self._forest.nodes.filter(
            F.col("tree_no").between(first_tree, last_tree)
        ).select(*NODE_COLUMNS)
        # Collect only the categories used in splits, so their count is bounded by the number of nodes.
        split_features = nodes.select("input_index").distinct()
        used_categories = self._forest.encoder.join(
            F.broadcast(split_features), "input_index", "left_semi"
        )
        category_table, node_table = run_actions_concurrently(
            nodes.sparkSession, used_categories.toArrow, nodes.toArrow
        )
        encoders = [
            category_table.filter(pc.field("source_column") == name)
            for name in SERIES_KEY
        ]
        contribution_groups = (
            [
                CONTRIBUTION_COLUMNS.index(group)
                for group in _FEATURE_CONTRIBUTION_GROUPS
            ]
            if self._explain
            else []
        )
        trees = tree_walk.build_trees(
            node_table, encoders, len(NUMERIC_FEATURES), contribution_groups
        )
        return nodes.sparkSession.sparkContext.broadcast(tuple(trees))

    @staticmethod
    def _add_leaf_sums(df: DataFrame, broadcast_trees: Broadcast | None) -> DataFrame:
        if broadcast_trees is None:
            return df.withColumn("_sums", F.lit(None).cast("array<double>"))
        numeric_count = len(NUMERIC_FEATURES)

        @F.arrow_udf("array<double>")
        def leaf_sums(*features: pa.Array) -> pa.Array:
            numeric_features = features[:numeric_count]
            categorical_features = features[numeric_count:]
            sums = tree_walk.sum_leaf_outputs(
                tree_walk.Trees(*broadcast_trees.value),
                numeric_features,
                categorical_features,
            )
            return pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
            )

        # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
        sums = leaf_sums.asNondeterministic()(
            *prepare_numeric_features().values(), *SERIES_KEY
        )
        return df.withColumn(
            "_sums",
            (
                F.zip_with("_sums", sums, Column.__add__)
                if "_sums" in df.columns
                else sums
            ),
        )


def forecast_recursively(
    states: DataFrame, scorer: Scorer, horizon_days: int = 7
) -> DataFrame:
    """Forecast each series in `states` one day at a time, feeding each prediction back as history.

    Each day is materialized before the next. If the days were pipelined in one task, each would
    hold its own Python worker with a copy of the forest.
    """
    daily_forecasts = []
    for horizon in range(1, horizon_days + 1):
        predictions = materialize(scorer.predict(with_forecast_inputs(states)))
        daily_forecasts.append(
            predictions.select(
                *SERIES_KEY,
                F.lit(horizon).alias("horizon"),
                "forecast_date",
                PREDICTION_COLUMN,
            )
        )
        states = advance_one_day(predictions, F.col(PREDICTION_COLUMN))
    return reduce(DataFrame.unionByName, daily_forecasts)
