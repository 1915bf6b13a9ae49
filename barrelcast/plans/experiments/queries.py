"""Model experiments on `stored_features` and `stored_labels`.

Experiments that record runs and save models accept a `warehouse` directory to persist them beyond the session.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, PREDICTION_COLUMN, PREDICTION_TABLE_COLUMNS
from barrelcast.functions.statistics import error_metrics
from barrelcast.jobs.experiments import compare_model_families, run_grid_search
from barrelcast.jobs.per_product import train_per_product
from barrelcast.models.experiments import compute_feature_importance, rolling_backtest
from barrelcast.models.scoring import Scorer
from barrelcast.operators.evaluation import score
from barrelcast.operators.splits import TESTING, TRAINING, VALIDATION, filter_splits
from barrelcast.plans import inputs
from barrelcast.sources.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)
