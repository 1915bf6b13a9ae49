"""Build the keyed feature and label tables and join them into a training set."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.columns import (
    FEATURE_TABLE_COLUMNS,
    LABEL_COLUMN,
    LAG_COLUMNS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TRAINING_SET_COLUMNS,
)
from barrelcast.functions.names import feature_uid

KEY = ("feature_uid",)


def _may_violate_key() -> Column:
    """Match rows whose key is null or could collide with another series' key.

    Keys collide only if a product or city name contains the separator, e.g. A_B + C and A + B_C.
    """
    return (
        F.col("feature_uid").isNull()
        | F.col("product_name").contains("_")
        | F.col("destination_city").contains("_")
    )


def _find_key_violation_candidates(keyed_df: DataFrame) -> DataFrame:
    """Return rows that may violate the primary key, with `rows_with_key`. Only this small subset is shuffled."""
    has_key = F.col("feature_uid").isNotNull()
    key_window = Window.partitionBy(
        "feature_uid", F.when(~has_key, F.xxhash64(*SERIES_DAY_KEY))
    )
    return keyed_df.filter(_may_violate_key()).withColumn(
        "rows_with_key", F.when(has_key, F.count("*").over(key_window))
    )


def key_violations(daily_df: DataFrame) -> DataFrame:
    """Return daily rows with a null or duplicate key, annotated with `problem` and `rows_with_key`."""
    violation_type = F.when(F.col("feature_uid").isNull(), "null_key").when(
        F.col("rows_with_key") > 1, "shared_key"
    )
    candidates_df = _find_key_violation_candidates(
        daily_df.withColumn("feature_uid", feature_uid())
    ).withColumn("problem", violation_type)
    return candidates_df.filter(F.col("problem").isNotNull()).select(
        *daily_df.columns, *KEY, "problem", "rows_with_key"
    )


def feature_rows(daily_features_df: DataFrame) -> DataFrame:
    """Build the feature table rows: add the key, drop the label and exclude `key_violations`."""
    keyed_df = daily_features_df.withColumn("feature_uid", feature_uid()).select(
        *FEATURE_TABLE_COLUMNS
    )
    valid_candidates_df = (
        _find_key_violation_candidates(keyed_df)
        .filter(F.col("rows_with_key") == 1)
        .select(*FEATURE_TABLE_COLUMNS)
    )
    return keyed_df.filter(~_may_violate_key()).unionByName(valid_candidates_df)


def label_rows(daily_df: DataFrame) -> DataFrame:
    """Return the key and demand of every daily row. The label table has no primary key, so no rows are dropped."""
    return daily_df.select(feature_uid().alias("feature_uid"), LABEL_COLUMN)


def fill_missing_lags(df: DataFrame) -> DataFrame:
    """Fill the null lags at the start of a series with zero demand."""
    return df.fillna(0.0, subset=list(LAG_COLUMNS))


def training_set(
    labels_df: DataFrame, features_df: DataFrame, matched_only: bool = False
) -> DataFrame:
    """Join labels to features by key, keeping unmatched labels unless `matched_only` is set.

    Null keys never match, so they bypass the join. Both sides are joined as stored, which lets
    adaptive query execution split skewed join keys.
    """
    labels_df = labels_df.select(*KEY, LABEL_COLUMN)
    has_key = F.col("feature_uid").isNotNull()
    joined_df = labels_df.filter(has_key).join(
        features_df, "feature_uid", "inner" if matched_only else "left"
    )
    if not matched_only:
        joined_df = joined_df.unionByName(
            labels_df.filter(~has_key), allowMissingColumns=True
        )
    return fill_missing_lags(joined_df.select(*TRAINING_SET_COLUMNS))


def audit_feature_label_consistency(
    features_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Report inconsistencies between the feature and label tables, one row per key and problem.

    The problems are `no_label`, `no_features`, `repeated_label` and `stale_lag`. A lag is stale
    when the previous row in the series has exactly one label and the stored lag differs from it.
    """
    label_stats_df = labels_df.groupBy(*KEY).agg(
        F.count("*").alias("label_rows"), F.min(LABEL_COLUMN).alias(LABEL_COLUMN)
    )
    stored_features_df = features_df.select(
        *KEY, *SERIES_DAY_KEY, "demand_lag_1", F.lit(True).alias("is_stored")
    )
    joined_df = stored_features_df.join(label_stats_df, "feature_uid", "full").fillna(
        {"label_rows": 0, "is_stored": False}
    )

    # Labels without features have a null series key, so partition them by feature_uid to avoid skew.
    preceding_days_window = (
        Window.partitionBy(
            *SERIES_KEY, F.when(~F.col("is_stored"), F.col("feature_uid"))
        )
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    previous_row = F.last(F.struct("label_rows", LABEL_COLUMN)).over(
        preceding_days_window
    )
    joined_df = joined_df.withColumn(
        "previous", F.when(F.col("is_stored"), previous_row)
    )
    problem_conditions = {
        "no_label": F.col("label_rows") == 0,
        "no_features": ~F.col("is_stored"),
        "repeated_label": F.col("feature_uid").isNotNull() & (F.col("label_rows") > 1),
        "stale_lag": (F.col("previous.label_rows") == 1)
        & ~F.col("demand_lag_1").eqNullSafe(F.col("previous")[LABEL_COLUMN]),
    }
    problem = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    return joined_df.select(*KEY, problem.alias("problem"), "label_rows").filter(
        F.col("problem").isNotNull()
    )
