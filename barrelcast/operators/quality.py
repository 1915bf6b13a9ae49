"""Data quality checks on raw transactions and the layers derived from them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN, SERIES_KEY, TRANSACTION_COLUMNS
from barrelcast.functions.dates import month_start
from barrelcast.functions.decimals import exact_sum_or_zero
from barrelcast.functions.names import exact_column, normalize_name, is_blank
from barrelcast.sources.scratch import materialize


def compute_dedup_stats(records: DataFrame) -> DataFrame:
    """Return one row with record counts before and after deduplication and a breakdown of the duplicates."""
    has_id = F.col("transaction_id").isNotNull()
    distinct_rows = records.groupBy(*map(exact_column, records.columns)).agg(
        F.count("*").alias("_copies")
    )
    per_id = distinct_rows.groupBy("transaction_id").agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("variants")
    )
    rows_before = F.zeroifnull(F.sum("rows"))
    return per_id.agg(
        rows_before.alias("rows_before"),
        F.count("*").alias("rows_after"),
        (rows_before - F.count("*")).alias("rows_removed"),
        F.zeroifnull(F.sum(F.when(~has_id, F.col("rows")))).alias("null_id_rows"),
        F.count_if(has_id & (F.col("rows") > 1)).alias("repeated_ids"),
        (rows_before - F.zeroifnull(F.sum("variants"))).alias("exact_repeats"),
    )


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Find transactions with conflicting duplicates, where deduplication loses information.

    Most ids are unique, so a count on the id column alone filters them out first.
    """
    id_counts = (
        records.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter(F.col("count") > 1).select("transaction_id")
    )
    duplicates = records.join(duplicate_ids, "transaction_id", "left_semi")
    # Grouping by a struct avoids reusing the join's partitioning, so AQE can split skewed ids in the join.
    variants = (
        duplicates.groupBy(F.struct(*TRANSACTION_COLUMNS).alias("variant"))
        .count()
        .select("variant.*", "count")
    )
    # Wrap values in a struct, which is never null, so that the distinct counts include null.
    per_id = variants.groupBy("transaction_id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        F.count_distinct(F.struct("transaction_date")).alias("distinct_dates"),
        F.count_distinct(F.struct(*SERIES_KEY)).alias("distinct_series"),
        F.min("demand_quantity").alias("min_quantity"),
        F.max("demand_quantity").alias("max_quantity"),
    )
    return per_id.filter(F.col("variants") > 1)


def _rule_failure_conditions() -> dict[str, Column]:
    def is_null_or_invalid(column: str, is_valid: Column) -> Column:
        return F.col(column).isNull() | ~is_valid

    return {
        "missing_id": is_blank("transaction_id"),
        "missing_date": F.col("transaction_date").isNull(),
        "missing_product": is_blank("product_name"),
        "missing_city": is_blank("destination_city"),
        "bad_quantity": is_null_or_invalid(
            "demand_quantity", F.col("demand_quantity") >= 0
        ),
        "bad_price": is_null_or_invalid("unit_price_usd", F.col("unit_price_usd") > 0),
        "bad_inventory": is_null_or_invalid(
            "available_inventory", F.col("available_inventory") >= 0
        ),
    }


def _fails_any_rule() -> Column:
    return reduce(Column.__or__, _rule_failure_conditions().values())


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return records that have an id, date, product and city, and a valid quantity, price and inventory."""
    return records.filter(~_fails_any_rule())


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return each invalid record once, listing the rules it violates in `failed_rules`."""
    failed_rules = F.array_compact(
        F.array(
            *(F.when(fails, name) for name, fails in _rule_failure_conditions().items())
        )
    )
    return records.filter(_fails_any_rule()).withColumn("failed_rules", failed_rules)


def build_validation_report(records: DataFrame) -> DataFrame:
    """Count the records checked, failing the rule and failing any rule, per source system and rule."""
    per_rule = (
        F.struct(F.lit(name).alias("rule_name"), F.count_if(fails).alias("failed_rows"))
        for name, fails in _rule_failure_conditions().items()
    )
    per_source = records.groupBy("source_system").agg(
        F.count("*").alias("checked_rows"),
        F.count_if(_fails_any_rule()).alias("quarantined_rows"),
        F.array(*per_rule).alias("rules"),
    )
    return per_source.select("*", F.inline("rules")).select(
        "source_system", "rule_name", "checked_rows", "failed_rows", "quarantined_rows"
    )


def find_name_variants(records: DataFrame) -> DataFrame:
    """Find product and city spellings that normalize to the same name, and map each to the most frequent one."""
    spellings = (
        records.unpivot([], list(SERIES_KEY), "source_column", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("source_column", "spelling")
        .agg(F.count("*").alias("row_count"))
        .select(
            "source_column",
            "spelling",
            normalize_name(F.col("spelling")).alias("folded_name"),
            "row_count",
        )
    )
    name_window = Window.partitionBy("source_column", "folded_name")
    canonical = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).over(
        name_window
    )
    with_canonical = spellings.withColumns(
        {"usual_spelling": canonical, "spellings": F.count("*").over(name_window)}
    )
    return with_canonical.filter(F.col("spellings") > 1).drop("spellings")


def canonicalize_names(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace product and city names with their most frequent spelling.

    Pass the materialized output of `find_name_variants` so that Spark has size statistics for the join.
    """
    for column in SERIES_KEY:
        lookup = variants.filter(F.col("source_column") == column).withColumnRenamed(
            "spelling", column
        )
        joined = df.join(lookup.select(column, "usual_spelling"), column, "left")
        df = joined.withColumn(column, F.coalesce("usual_spelling", column)).select(
            *df.columns
        )
    return df


def reconcile_layers(
    raw: DataFrame, silver: DataFrame, gold: DataFrame, features: DataFrame
) -> DataFrame:
    """Compare monthly row counts and demand totals across layers to show where they diverge."""
    layers = {
        "raw": (raw, "demand_quantity"),
        "silver": (silver, "demand_quantity"),
        "gold": (gold, LABEL_COLUMN),
    }
    month = month_start().alias("month_start")
    monthly = [
        df.groupBy(month).agg(
            F.count("*").alias(f"{name}_rows"),
            exact_sum_or_zero(demand_col).alias(f"{name}_demand"),
        )
        for name, (df, demand_col) in layers.items()
    ]
    monthly.append(features.groupBy(month).agg(F.count("*").alias("feature_rows")))
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), monthly
    )
    return combined.groupBy("month_start").agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in combined.columns[1:])
    )
