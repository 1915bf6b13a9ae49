"""Date and time expressions. Timestamps are timezone-naive UTC, regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nightly run for a date starts at the following midnight in Asia/Kolkata: 18:30 UTC that day.
_NIGHTLY_RUN_OFFSET = dt.timedelta(hours=18, minutes=30)

NULL_DAY_NUMBER = -(2**31)


def to_day_number(date_column: str = "transaction_date") -> Column:
    """Convert a date to days since the Unix epoch. Null maps to `NULL_DAY_NUMBER`, which sorts first."""
    return F.coalesce(F.unix_date(date_column), F.lit(NULL_DAY_NUMBER))


def dates_between(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def calendar_features(date: Column) -> dict[str, Column]:
    """Return the `day_of_week` (1 = Sunday, 7 = Saturday) and `month` features."""
    return {"day_of_week": F.dayofweek(date), "month": F.month(date)}


def month_start(date_column: str = "transaction_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")


def nightly_run_start(run_date: Column) -> Column:
    """Return the scheduled start time of the nightly run for `run_date`."""
    return run_date.cast("timestamp_ntz") + F.lit(_NIGHTLY_RUN_OFFSET)


def next_run_date(ingestion_time: Column) -> Column:
    """Return the date of the first nightly run that includes a record ingested at `ingestion_time`."""
    return F.date_add((ingestion_time - F.lit(_NIGHTLY_RUN_OFFSET)).cast("date"), 1)


def latest_due_run_date(now: dt.datetime) -> dt.date:
    """Return the latest date whose nightly run is due. It is stable for a day, so a restart gets the same date."""
    return (now.astimezone(dt.UTC) - _NIGHTLY_RUN_OFFSET).date()


def utc_literal(timestamp: dt.datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(dt.UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to the equivalent `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), utc_literal(dt.datetime(1970, 1, 1))
    )
