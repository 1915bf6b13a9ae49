"""Champion/challenger selection of the active model version.

The run table has one row per training run, so its size is independent of data volume.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODEL_NAME = "demand_forest"
CHAMPION, CHALLENGER = ALIASES = ("champion", "challenger")
FOREST_HYPERPARAMETERS = (
    "n_estimators",
    "max_depth",
    "min_samples_split",
    "min_samples_leaf",
)

type Choice = str | int | None
"""A model selector: one of the `ALIASES`, a version number, or None for no model."""


@dataclass(frozen=True)
class QualityGate:
    """The minimum validation R2 required for promotion to champion.

    A model's first version is promoted regardless of its score, unless the gate is `strict`.
    """

    min_r2: float = 0.90
    strict: bool = False

    def passed(self) -> Column:
        """Return a boolean column indicating whether a run meets `min_r2`. A null score fails."""
        return (F.col("validation_r2") >= self.min_r2).eqNullSafe(True)


DEFAULT_GATE = QualityGate()


def build_champion_history(
    runs: DataFrame, gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Annotate each registered version with its promotion outcome and the resulting aliases.

    A version replaces the champion if it passes the gate with a strictly lower validation MAE.
    The champion's MAE is therefore a running minimum, so window functions can reconstruct the full history.
    """
    version_window = Window.partitionBy("model_name").orderBy("model_version", "run_id")
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    passed, promoted, mae, version = map(
        F.col, ("passed_gate", "promoted", "validation_mae", "model_version")
    )

    can_be_first_champion = passed if gate.strict else F.lit(True)
    history = runs.filter(version.isNotNull()).withColumn("passed_gate", gate.passed())
    history = history.withColumn(
        "is_first",
        can_be_first_champion
        & (F.count_if(can_be_first_champion).over(preceding_window) == 0),
    )

    is_first = F.col("is_first")
    first_has_mae = F.count_if(is_first & mae.isNotNull()).over(preceding_window) > 0
    champion_mae = F.when(
        first_has_mae, F.min(F.when(is_first | passed, mae)).over(preceding_window)
    )
    history = history.withColumn(
        "promoted", is_first | (passed & (mae < champion_mae)).eqNullSafe(True)
    )

    champion_version = F.max(F.when(promoted, version))
    aliases = {
        "champion_version": champion_version.over(cumulative_window),
        "challenger_version": F.when(
            promoted, champion_version.over(preceding_window)
        ).otherwise(version),
    }
    return history.withColumns(aliases).drop("is_first")


def get_current_aliases(runs: DataFrame, gate: QualityGate = DEFAULT_GATE) -> DataFrame:
    """Return each model's current champion (version, run ID and metrics), challenger and promotion count."""
    sort_key = F.struct("model_version", "run_id")

    def get_champion_value(column: str) -> Column:
        return F.max_by(column, F.when(F.col("promoted"), sort_key))

    return (
        build_champion_history(runs, gate)
        .groupBy("model_name")
        .agg(
            get_champion_value("model_version").alias("champion_version"),
            get_champion_value("run_id").alias("champion_run_id"),
            get_champion_value("validation_mae").alias("champion_mae"),
            get_champion_value("validation_r2").alias("champion_r2"),
            F.max_by("challenger_version", sort_key).alias("challenger_version"),
            F.count_if("promoted").alias("promotions"),
        )
    )


def get_champion_run_id(aliases: DataFrame, model_name: str) -> str | None:
    """Return the model's champion run ID from the output of `get_current_aliases`, or None if it has no champion."""
    row = (
        aliases.filter(F.col("model_name") == model_name)
        .select("champion_run_id")
        .first()
    )
    return row.champion_run_id if row else None


def get_previous_champion_version(
    runs: DataFrame, model_name: str, gate: QualityGate = DEFAULT_GATE
) -> int | None:
    """Return the model's previous champion version for rollback, or None if there was no previous champion."""
    promoted_runs = build_champion_history(runs, gate).filter(
        F.col("promoted") & (F.col("model_name") == model_name)
    )
    row = promoted_runs.orderBy(F.desc("model_version")).offset(1).first()
    return row.model_version if row else None


def build_settings_leaderboard(
    runs: DataFrame, gate: QualityGate = DEFAULT_GATE
) -> DataFrame:
    """Summarize finished runs by model and hyperparameters, including the best run in each group."""
    finished_runs = runs.filter(
        (F.col("run_status") == "FINISHED") & F.col("validation_mae").isNotNull()
    )
    return finished_runs.groupBy("model_name", *FOREST_HYPERPARAMETERS).agg(
        F.count("*").alias("run_count"),
        F.count_if(gate.passed()).alias("gate_passes"),
        F.avg("validation_mae").alias("mean_mae"),
        F.min("validation_mae").alias("best_mae"),
        F.min_by("run_id", F.struct("validation_mae", "started_at", "run_id")).alias(
            "best_run_id"
        ),
    )
