"""Chronological train/validation/test splits of the training set."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import LABEL_COLUMN
from barrelcast.functions.dates import NULL_DAY_NUMBER, to_day_number
from barrelcast.functions.reports import aggregate_lines
from barrelcast.operators.ranking import with_row_number
from barrelcast.sources.scratch import materialize

TRAINING, VALIDATION, TESTING = SPLITS = ("training", "validation", "testing")


def split_by_time(training_set: DataFrame) -> DataFrame:
    """Add `split_name`, assigning the last 20% of rows to testing and the last 20% of the rest to validation.

    Rows are ordered by date, key and label, nulls first, and the cutoffs are exact. To avoid a global
    sort, whole days are assigned from daily row counts, and row numbers are computed only for the one
    or two days that contain a cutoff. The data is materialized in files sorted by date and each split
    is a date range, so reading one split needs no shuffle and skips the data pages of the others.
    """
    date = F.col("transaction_date")
    df = materialize(training_set.sortWithinPartitions(date))
    # Safe to collect: there is one row per calendar day, regardless of input size.
    rows_per_day = sorted(df.groupBy(to_day_number()).count().collect())
    validation_end = sum(count for _, count in rows_per_day) * 4 // 5
    training_end = validation_end * 4 // 5
    cutoffs = [
        _locate_position(position, rows_per_day)
        for position in (training_end, validation_end)
    ]

    cutoff_days = [day for day, _ in cutoffs]
    train_cutoff, val_cutoff = (
        F.date_from_unix_date(F.lit(None if day == NULL_DAY_NUMBER else day))
        for day in cutoff_days
    )
    boundary_df = with_row_number(
        df.filter(date.eqNullSafe(train_cutoff) | date.eqNullSafe(val_cutoff)),
        "_place",
        group=["transaction_date"],
        order=["feature_uid", LABEL_COLUMN],
        group_rows=max(
            (count for day, count in rows_per_day if day in cutoff_days), default=0
        ),
    )
    split_name = (
        F.when(_is_at_or_before(*cutoffs[0]), TRAINING)
        .when(_is_at_or_before(*cutoffs[1]), VALIDATION)
        .otherwise(TESTING)
    )
    date_filters = {
        TRAINING: _is_before(date, train_cutoff),
        VALIDATION: _is_before(train_cutoff, date) & _is_before(date, val_cutoff),
        TESTING: _is_before(val_cutoff, date),
    }
    split_dfs = (
        df.filter(in_split).withColumn("split_name", F.lit(split))
        for split, in_split in date_filters.items()
    )
    return reduce(
        DataFrame.union,
        split_dfs,
        materialize(boundary_df.select(*df.columns, split_name.alias("split_name"))),
    )


def _locate_position(
    position: int, rows_per_day: list[tuple[int, int]]
) -> tuple[int, int]:
    """Convert a global row position to a day number and a row number within that day."""
    for day, count in rows_per_day:
        if position <= count:
            return day, position
        position -= count
    return NULL_DAY_NUMBER, 0


def _is_before(earlier: Column, later: Column) -> Column:
    return (earlier < later) | (earlier.isNull() & later.isNotNull())


def _is_at_or_before(day: int, row_number: int) -> Column:
    return (to_day_number() < day) | (
        (to_day_number() == day) & (F.col("_place") <= row_number)
    )


def filter_splits(split_df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in the given splits, dropping the `split_name` column."""
    return split_df.filter(F.col("split_name").isin(*split_names)).drop("split_name")


def summarize_splits(split_df: DataFrame) -> DataFrame:
    """Compute row counts and the date range for each split and the `total`. Always returns four rows."""

    def build_aggs(name: str, in_split: Column) -> list[Column]:
        date = F.when(in_split, F.col("transaction_date"))
        return [
            F.lit(name).alias("split_name"),
            F.count_if(in_split).alias("records"),
            F.count_if(in_split & F.col(LABEL_COLUMN).isNotNull()).alias(
                "labelled_records"
            ),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        ]

    summaries = [
        *(build_aggs(name, F.col("split_name") == name) for name in SPLITS),
        build_aggs("total", F.lit(True)),
    ]
    return aggregate_lines(split_df, summaries)


def count_records_per_split(split_df: DataFrame) -> dict[str, int]:
    """Return the row counts from `summarize_splits` in the format recorded with a training run."""
    return dict(summarize_splits(split_df).select("split_name", "records").collect())


def split_at_estimated_dates(training_set: DataFrame) -> DataFrame:
    """Split rows with a non-null date roughly 64/16/20 at approximate date percentiles, keeping each day in one split."""
    day = F.unix_date("transaction_date")
    dated_df = training_set.filter(day.isNotNull())
    (cutoffs,) = dated_df.agg(F.percentile_approx(day, [0.64, 0.80], 10_000)).first()
    train_cutoff, val_cutoff = cutoffs or (0, 0)
    split_name = (
        F.when(day <= train_cutoff, TRAINING)
        .when(day <= val_cutoff, VALIDATION)
        .otherwise(TESTING)
    )
    return dated_df.withColumn("split_name", split_name)
