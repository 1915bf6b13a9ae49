"""Streaming jobs that score incoming feature rows and join forecasts to labels as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barrelcast.columns import LABEL_COLUMN, PREDICTION_COLUMN, SERIES_DAY_KEY
from barrelcast.models.scoring import Forest, Scorer
from barrelcast.sources.scratch import materialize
from barrelcast.sources.sizes import broadcast_if_fits
from barrelcast.sources.table import KEY_DATE_EXPR, by_day
from barrelcast.sources.warehouse import Warehouse
from barrelcast.streaming.sinks import Division, Trigger, append_once, start_stream


class ScoringStream:
    """Appends one prediction per incoming feature row, using a run's saved forest model."""

    def __init__(self, warehouse: Warehouse, run_id: str | None, forest: Forest):
        self._table = warehouse.table("live.scoring.predictions")
        self._run_id = F.lit(run_id).cast("string").alias("run_id")
        self._scorer = Scorer(forest)

    def start(self, features: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start scoring a stream of feature rows."""
        keys = features.select("feature_uid", *SERIES_DAY_KEY, self._run_id)
        self._table.create_if_absent(
            StructType(list(keys.schema)).add(PREDICTION_COLUMN, "double")
        )
        return start_stream(features, self._write_batch, self._table, trigger)

    def read(self) -> DataFrame:
        """Read the predictions table."""
        return self._table.read()

    def _write_batch(self, features: DataFrame, batch_id: int) -> None:
        predictions = self._scorer.predict(features).select(
            "feature_uid", *SERIES_DAY_KEY, self._run_id, PREDICTION_COLUMN
        )
        append_once(self._table, predictions, batch_id)


class RealisedErrorStream:
    """Joins each forecast to every distinct label with the same key, regardless of arrival order.

    Rows are deduplicated in Spark's state store. A match can arrive arbitrarily late, and a stream-stream
    join would keep all rows of a hot key in one task. Instead, past rows are stored in a table partitioned
    by the date in their key, and each micro-batch is joined only to the partitions for its dates.
    """

    def __init__(self, warehouse: Warehouse, partitioner: Division = by_day):
        self._matches = warehouse.table("live.realised_errors.matches")
        self._seen = warehouse.table("live.realised_errors.seen_rows")
        self._part_by = partitioner(KEY_DATE_EXPR)

    def start(
        self, forecasts: DataFrame, labels: DataFrame, trigger: Trigger = None
    ) -> StreamingQuery:
        """Start joining a stream of logged forecasts to a stream of labels."""
        valid_labels = labels.select(
            "feature_uid", F.col(LABEL_COLUMN).alias("label_demand")
        ).dropna()
        valid_forecasts = forecasts.select(
            "feature_uid", "forecast_id", "run_id", PREDICTION_COLUMN
        ).dropna(subset="feature_uid")
        combined = valid_forecasts.unionByName(valid_labels, allowMissingColumns=True)
        self._seen.create_if_absent(combined.schema, self._part_by)
        self._matches.create_if_absent(
            _join_forecasts_to_labels(self._seen.read(()), self._seen.read(())).schema
        )
        return start_stream(
            combined.dropDuplicates(), self._write_batch, self._seen, trigger
        )

    def read(self) -> DataFrame:
        """Read all matched forecast-label pairs with their `forecast_error`."""
        return self._matches.read()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        incoming = broadcast_if_fits(batch_df)
        history = self._seen.read(self._seen.parts_of(batch_df))
        append_once(
            self._matches,
            _join_forecasts_to_labels(
                incoming, history.unionByName(batch_df)
            ).unionByName(_join_forecasts_to_labels(history, incoming)),
            batch_id,
        )
        append_once(self._seen, batch_df, batch_id)


def _join_forecasts_to_labels(
    forecast_source: DataFrame, label_source: DataFrame
) -> DataFrame:
    is_label = F.col("label_demand").isNotNull()
    forecasts = forecast_source.filter(~is_label).drop("label_demand")
    labels = label_source.filter(is_label).select("feature_uid", "label_demand")
    error = (F.col(PREDICTION_COLUMN) - F.col("label_demand")).alias("forecast_error")
    matched = forecasts.join(labels, "feature_uid")
    return matched.select(
        "forecast_id", "label_demand", "run_id", "feature_uid", PREDICTION_COLUMN, error
    )
