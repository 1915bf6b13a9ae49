"""Alternatives to the random forest: boosted trees and a linear model trained on the same features."""

import json
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, PREDICTION_COLUMN
from barrelcast.models.boosting import BoostedTrees
from barrelcast.models.forest import ForestSettings, grow_forests, training_bins
from barrelcast.models.scoring import Forest
from barrelcast.models.vectors import VECTOR, Vectorizer
from barrelcast.operators.diagnostics import validate_feature_schema
from barrelcast.session import run_actions_concurrently
from barrelcast.sources.files import Folder


def build_alternative_estimators(seed: int) -> dict[str, Estimator]:
    """Return unfitted MLlib estimators keyed by model family. `BoostedTrees` fits the GBT model without dense rows."""
    column_params = {
        "featuresCol": VECTOR,
        "labelCol": LABEL_COLUMN,
        "predictionCol": PREDICTION_COLUMN,
    }
    return {
        "boosted_trees": GBTRegressor(
            **column_params,
            maxIter=20,
            maxDepth=5,
            stepSize=0.2,
            minInstancesPerNode=5,
            seed=seed
        ),
        # A column's one-hot features sum to 1; light regularization keeps the fit solvable despite the collinearity.
        "linear": LinearRegression(**column_params, regParam=0.01),
    }


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib regressor together with its encoder."""

    vectorizer: Vectorizer
    model: PipelineModel
    label_range: tuple[float, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, vectors: DataFrame, vectorizer: Vectorizer
    ) -> Self:
        """Fit the estimator on the output of `Vectorizer.training_vectors`."""
        label_range = tuple(
            vectors.agg(F.min(LABEL_COLUMN), F.max(LABEL_COLUMN)).first()
        )
        return cls(vectorizer, Pipeline(stages=[estimator]).fit(vectors), label_range)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_demand`, clipped to the range of the training labels to limit the effect of feature outliers."""
        validate_feature_schema(df)
        min_label, max_label = map(F.lit, self.label_range)
        predictions = self.model.transform(self.vectorizer.transform(df)).drop(VECTOR)
        return predictions.withColumn(
            PREDICTION_COLUMN,
            F.greatest(min_label, F.least(PREDICTION_COLUMN, max_label)),
        )

    def save(self, folder: Folder) -> None:
        """Save the model and its encoder to a new folder."""
        self.model.save(folder.path_of("model"))
        self.vectorizer.encoder.write.parquet(folder.path_of("encoder"))
        vectorizer_state = {
            name: getattr(self.vectorizer, name)
            for name in ("category_counts", "medians")
        }
        folder.publish_text(
            "inputs.json",
            json.dumps(
                {"vectorizer": vectorizer_state, "label_range": self.label_range}
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written by `save`."""
        metadata = json.loads(folder.read_text("inputs.json"))
        encoder = folder.spark.read.parquet(folder.path_of("encoder"))
        vectorizer_state = metadata["vectorizer"]
        vectorizer = Vectorizer(
            encoder, vectorizer_state["category_counts"], vectorizer_state["medians"]
        )
        return cls(
            vectorizer,
            PipelineModel.load(folder.path_of("model")),
            tuple(metadata["label_range"]),
        )


def fit_model_families(
    training_df: DataFrame, settings: ForestSettings
) -> tuple[Forest, dict[str, BoostedTrees | MLlibModel]]:
    """Fit all model families concurrently on the same features. Return the forest and the alternatives by family name."""
    vectorizer = Vectorizer.fit(training_df, settings.excluded_inputs)

    def fit_random_forest() -> Forest:
        with training_bins(training_df, vectorizer, settings) as binned:
            return Forest(vectorizer.encoder, grow_forests(binned, settings))

    def fit_linear() -> MLlibModel:
        partition_count = max(
            settings.partitions,
            training_df.sparkSession.sparkContext.defaultParallelism,
        )
        with vectorizer.training_vectors(training_df, partition_count) as vectors:
            return MLlibModel.fit(
                build_alternative_estimators(settings.seed)["linear"],
                vectors,
                vectorizer,
            )

    fit_boosted = partial(BoostedTrees.fit, training_df, vectorizer, settings)
    forest, boosted, linear = run_actions_concurrently(
        training_df.sparkSession, fit_random_forest, fit_boosted, fit_linear
    )
    return forest, {"boosted_trees": boosted, "linear": linear}
