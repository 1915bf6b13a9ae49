"""Training and scoring with a separate random forest per product.

Encoders and medians are computed for all products with grouped aggregations, all forests are trained
in the same Spark jobs and saved in one write, and all rows are scored in one pass. Data skew toward
one product does not produce an oversized task.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barrelcast.columns import (
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    PREDICTION_COLUMN,
    PREDICTION_TABLE_COLUMNS,
)
from barrelcast.config import JobConfig
from barrelcast.models import tree_walk
from barrelcast.models.binning import ForestInputs, binned_rows
from barrelcast.models.encoder import INPUT_COLUMNS
from barrelcast.models.forest import ForestSettings, grow_forests
from barrelcast.models.registry import Run
from barrelcast.models.scoring import NODE_COLUMNS, Forest, prepare_numeric_features
from barrelcast.models.vectors import median_of
from barrelcast.operators.ranking import get_max_group_size, with_row_number
from barrelcast.operators.splits import TESTING, TRAINING, VALIDATION, filter_splits
from barrelcast.sources.datasets import records_to_df
from barrelcast.sources.scratch import materialize
from barrelcast.sources.sizes import broadcast_if_fits

_SCORED_ROWS_PER_TASK = 500_000
_CITY_COLUMN = "destination_city"


def train_per_product(
    splits_df: DataFrame, config: JobConfig, run_key: str, min_rows: int = 30
) -> DataFrame:
    """Fit and save one forest per product, and score each test row with its product's forest.

    Products with fewer than `min_rows` labelled training rows fall back to a naive forecast (`demand_lag_1`).
    """
    spark = splits_df.sparkSession
    settings = config.forest.without("product_name")
    profiles_df = materialize(_build_product_profiles(splits_df))
    has_model = F.col("training_rows") >= min_rows
    counts_df = broadcast_if_fits(profiles_df.drop("medians"))
    test_df = (
        filter_splits(splits_df, TESTING)
        .join(counts_df, "product_name", "left")
        .fillna({"training_rows": 0})
    )
    fallback_df = _format_results(
        test_df.filter(~has_model).withColumn(PREDICTION_COLUMN, F.col("demand_lag_1")),
        "last_demand",
    )

    eligible_df = profiles_df.filter(has_model)
    products = eligible_df.orderBy(F.desc("training_rows"), "part").collect()
    if not products:
        return fallback_df
    train_df = filter_splits(splits_df, TRAINING).join(
        counts_df.filter(has_model).select("product_name", "part"), "product_name"
    )
    encoders_df = _fit_encoders(train_df, settings)
    nodes_df = _fit_product_forests(train_df, encoders_df, products, settings)

    runs = {
        product.part: Run.start(
            f"{config.model_name}/{product.product_name}",
            run_key,
            settings=settings,
            split_sizes={TRAINING: product.training_rows},
        )
        for product in products
    }
    run_ids = [
        {"part": product_key, "run_id": run.run_id} for product_key, run in runs.items()
    ]
    run_ids_df = records_to_df(spark, run_ids, "part string, run_id string")
    registry = config.open_registry(spark)
    forests = Forest(
        encoders_df.join(run_ids_df, "part"), nodes_df.join(run_ids_df, "part")
    )
    registry.save_forests([run.run_id for run in runs.values()], forests)
    registry.record(list(runs.values()))
    return fallback_df.unionByName(
        _format_results(
            _predict(test_df.filter(has_model), nodes_df, encoders_df), "product_forest"
        )
    )


def _format_results(predictions_df: DataFrame, model_kind: str) -> DataFrame:
    return predictions_df.select(
        *PREDICTION_TABLE_COLUMNS,
        "training_rows",
        F.lit(model_kind).alias("model_kind"),
    )


def _build_product_profiles(splits_df: DataFrame) -> DataFrame:
    """Compute each product's path-safe `part` key, labelled `training_rows`, their `medians` and scoring task count."""
    is_labelled_training_row = (F.col("split_name") == TRAINING) & F.col(
        LABEL_COLUMN
    ).isNotNull()
    train_test_df = splits_df.filter(
        F.col("product_name").isNotNull() & (F.col("split_name") != VALIDATION)
    )
    return train_test_df.groupBy(
        "product_name", F.md5("product_name").alias("part")
    ).agg(
        F.count_if(is_labelled_training_row).alias("training_rows"),
        F.array(
            *(
                median_of(F.when(is_labelled_training_row, F.col(name)))
                for name in NUMERIC_FEATURES
            )
        ).alias("medians"),
        (
            F.floor(F.count_if(F.col("split_name") == TESTING) / _SCORED_ROWS_PER_TASK)
            + 1
        ).alias("n_tasks"),
    )


def _fit_encoders(train_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Assign one-hot indices to the cities of each `part`, in code point order after the numeric features."""
    encodable_df = train_df.filter(
        F.col(_CITY_COLUMN).isNotNull()
        & F.lit(_CITY_COLUMN not in settings.excluded_inputs)
    )
    cities_df = materialize(
        encodable_df.select("part", F.col(_CITY_COLUMN).alias("category")).distinct()
    )
    max_cities = get_max_group_size(cities_df, ["part"])
    ranked_df = with_row_number(
        cities_df, "place", group=["part"], order=["category"], group_rows=max_cities
    )
    input_index = (
        (len(NUMERIC_FEATURES) + F.col("place") - 1).cast("int").alias("input_index")
    )
    return materialize(
        ranked_df.select(
            "part", input_index, F.lit(_CITY_COLUMN).alias("source_column"), "category"
        )
    )


def _fit_product_forests(
    train_df: DataFrame,
    encoders_df: DataFrame,
    products: list[Row],
    settings: ForestSettings,
) -> DataFrame:
    """Fit a forest on each product's rows and return the tree nodes with the product's `part` and `n_tasks`."""
    city_counts = dict(encoders_df.groupBy("part").count().collect())
    forest_inputs = [
        ForestInputs(
            product.training_rows,
            len(NUMERIC_FEATURES) + city_counts.get(product.part, 0),
            product.medians,
        )
        for product in products
    ]
    records = [
        {**product.asDict(), "forest": index} for index, product in enumerate(products)
    ]
    schema = "part string, forest int, n_tasks bigint, medians array<double>"
    forest_lookup_df = F.broadcast(
        records_to_df(train_df.sparkSession, records, schema)
    )
    city_lookup_df = encoders_df.select(
        "part",
        F.col("category").alias(_CITY_COLUMN),
        F.col("input_index").alias(INPUT_COLUMNS[_CITY_COLUMN]),
    )
    numeric_features = {
        name: (
            F.lit(0.0)
            if name in settings.excluded_inputs
            else F.coalesce(name, F.col("medians")[index])
        )
        for index, name in enumerate(NUMERIC_FEATURES)
    }
    encoded_df = (
        train_df.filter(F.col(LABEL_COLUMN).isNotNull())
        .join(forest_lookup_df, "part")
        .join(broadcast_if_fits(city_lookup_df), ["part", _CITY_COLUMN], "left")
        .withColumns(
            {**numeric_features, INPUT_COLUMNS["product_name"]: F.lit(None).cast("int")}
        )
    )
    with binned_rows(
        encoded_df, forest_inputs, settings.max_bins, settings.seed, settings.partitions
    ) as binned:
        return grow_forests(binned, settings).join(
            forest_lookup_df.drop("medians"), "forest"
        )


def _predict(df: DataFrame, nodes_df: DataFrame, encoders_df: DataFrame) -> DataFrame:
    """Score rows by salting each product across its tasks and replicating its forest to each task."""
    passthrough_columns = [
        name
        for name in (*PREDICTION_TABLE_COLUMNS, "training_rows")
        if name != PREDICTION_COLUMN
    ]

    def predict_group(group_rows: pa.Table, group_nodes: pa.Table) -> pa.Table:
        city_encoder = group_nodes.select(["input_index", "category"]).drop_null()
        trees = tree_walk.build_trees(
            group_nodes.select(NODE_COLUMNS), [city_encoder], len(NUMERIC_FEATURES)
        )
        *numeric_arrays, city_array = (
            group_rows[name].combine_chunks()
            for name in (*NUMERIC_FEATURES, _CITY_COLUMN)
        )
        predictions = tree_walk.sum_leaf_outputs(trees, numeric_arrays, [city_array])[
            :, 0
        ] / len(trees.roots)
        return group_rows.select(passthrough_columns).append_column(
            PREDICTION_COLUMN, [predictions]
        )

    salt = F.pmod(F.xxhash64("feature_uid", LABEL_COLUMN), F.col("n_tasks"))
    salted_df = df.withColumns({**prepare_numeric_features(), "task": salt})
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_tasks") - 1))
    replicated_nodes_df = nodes_df.join(
        encoders_df, ["part", "input_index"], "left"
    ).withColumn("task", all_salts)
    cogrouped = salted_df.groupBy("part", "task").cogroup(
        replicated_nodes_df.groupBy("part", "task")
    )
    return cogrouped.applyInArrow(
        predict_group,
        df.select(*passthrough_columns)
        .schema.toNullable()
        .add(PREDICTION_COLUMN, "double"),
    )
