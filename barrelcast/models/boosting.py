"""Gradient-boosted trees with squared-error loss, trained on the same binned data as the random forests."""

import json
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, PREDICTION_COLUMN
from barrelcast.models.forest import ForestSettings, training_bins
from barrelcast.models.growing import boost_trees
from barrelcast.models.histograms import Rules
from barrelcast.models.scoring import Forest, Scorer
from barrelcast.models.vectors import Vectorizer
from barrelcast.sources.files import Folder


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters, with the same semantics as in MLlib's `GBTRegressor`."""

    rounds: int = 20
    max_depth: int = 5
    step_size: float = 0.2
    min_samples_leaf: int = 5
    max_bins: int = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Boosted trees and their encoder. Node values are scaled so the trees can be averaged like a random forest."""

    trees: Forest
    label_range: tuple[float, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        vectorizer: Vectorizer,
        forest_settings: ForestSettings,
        settings: BoostingSettings = BoostingSettings(),
    ) -> Self:
        """Fit on labelled training data, using the seed, partition count and memory budget from `forest_settings`."""
        label_range = tuple(
            training_df.agg(F.min(LABEL_COLUMN), F.max(LABEL_COLUMN)).first()
        )
        with training_bins(
            training_df,
            vectorizer,
            replace(forest_settings, max_bins=settings.max_bins),
        ) as binned:
            feature_counts = np.array([binned.forests[0].width])
            min_leaf_size = settings.min_samples_leaf
            rules = Rules(
                settings.max_depth,
                2 * min_leaf_size,
                min_leaf_size,
                forest_settings.seed,
                False,
                feature_counts,
                offered=feature_counts,
            )
            # The gradient of the squared error is twice the residual.
            nodes = boost_trees(
                binned,
                rules,
                settings.rounds,
                2 * settings.step_size,
                forest_settings.histogram_mb,
            )
        scaled_nodes = nodes.withColumn(
            "node_value", F.col("node_value") * settings.rounds
        )
        return cls(Forest(vectorizer.encoder, scaled_nodes), label_range)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_demand`, clipped to the range of the training labels."""
        min_label, max_label = map(F.lit, self.label_range)
        return (
            Scorer(self.trees)
            .predict(df)
            .withColumn(
                PREDICTION_COLUMN,
                F.greatest(min_label, F.least(PREDICTION_COLUMN, max_label)),
            )
        )

    def save(self, folder: Folder) -> None:
        """Save the trees and their encoder to a new folder."""
        self.trees.nodes.write.parquet(folder.path_of("nodes"))
        self.trees.encoder.write.parquet(folder.path_of("encoder"))
        folder.publish_text(
            "inputs.json", json.dumps({"label_range": self.label_range})
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written by `save`."""
        trees = Forest(
            *(
                folder.spark.read.parquet(folder.path_of(name))
                for name in ("encoder", "nodes")
            )
        )
        return cls(
            trees, tuple(json.loads(folder.read_text("inputs.json"))["label_range"])
        )
