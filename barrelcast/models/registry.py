"""The model registry: training runs, their saved forests, and the champion and challenger aliases."""

import datetime as dt
import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import MODEL_FEATURE_TYPES
from barrelcast.models import selection
from barrelcast.models.scoring import ENCODER_COLUMNS, NODE_COLUMNS, Forest
from barrelcast.operators.evaluation import RegressionMetrics
from barrelcast.session import run_actions_concurrently
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.table import Table
from barrelcast.tables import Tables

_RUN_SCHEMA = """
    run_id string, model_name string, model_version bigint, started_at timestamp_ntz, run_status string,
    n_estimators int, max_depth int, min_samples_split int, min_samples_leaf int,
    total_records bigint, training_records bigint, validation_records bigint, testing_records bigint,
    validation_mae double, validation_mse double, validation_r2 double,
    model_family string, model_folder string, model_status string,
    seed bigint, max_features string, max_bins int, partitions int, histogram_mb int, excluded_inputs array<string>
"""
_ENCODER_SCHEMA = "input_index int, source_column string, category string"
_NODE_SCHEMA = """
    tree_no int, node_no int, input_index int, threshold double, missing_left boolean,
    left_node int, right_node int, node_value double
"""
_INPUT_SCHEMA = "input_name string, data_type string"


def make_run_id(*parts: str) -> str:
    """Hash `parts` into a deterministic 32-character hex ID that is stable across reruns."""
    return hashlib.blake2b("\0".join(parts).encode(), digest_size=16).hexdigest()


class RegistrationResult(NamedTuple):
    """A registered run's model version, promotion outcome and the validation metrics behind that decision."""

    run_id: str
    model_version: int
    promoted: bool
    validation_mae: float | None
    validation_mse: float | None
    validation_r2: float | None


class ResolvedModel(NamedTuple):
    """The version and run ID that an alias or version number resolves to; both are None if there is no match."""

    model_version: int | None = None
    run_id: str | None = None
