"""Bronze layer: parse CSV lines into typed records using each file's own header."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelcast.columns import AUDIT_COLUMNS, TRANSACTION_COLUMNS
from barrelcast.functions.csv_fields import (
    NUMBER_TYPES,
    TYPE_NAMES,
    infer_type_index,
    read_date,
    read_integer,
    read_number,
    split_fields,
)
from barrelcast.sources.deliveries import Delivery
from barrelcast.sources.sizes import broadcast_if_fits

_NUMERIC_PARSERS = {
    "demand_quantity": read_number,
    "unit_price_usd": read_number,
    "available_inventory": read_integer,
}
_COLUMN_PARSERS = {"transaction_date": read_date, **_NUMERIC_PARSERS}

LINE_DETAIL_COLUMNS = ("line_no", "reason", "line_text")
_RESERVED_COLUMNS = (
    "file_name",
    *TRANSACTION_COLUMNS,
    *LINE_DETAIL_COLUMNS,
    "bronze_ingestion_timestamp",
    "silver_ingestion_timestamp",
)


def get_file_layouts(delivery: Delivery) -> DataFrame:
    """Return each file's header as `column_names` and any absent required columns as `missing_columns`."""
    headers_df = delivery.headers.select(
        "file_key", "file_name", split_fields(F.col("line_text")).alias("column_names")
    )
    return headers_df.withColumn(
        "missing_columns",
        F.array_except(F.lit(list(TRANSACTION_COLUMNS)), "column_names"),
    )


def refused_files(delivery: Delivery) -> DataFrame:
    """Return the files rejected for missing a required column. These files yield no records."""
    return (
        get_file_layouts(delivery)
        .filter(F.size("missing_columns") > 0)
        .select("file_name", "missing_columns")
        .distinct()
    )


def parse_records(delivery: Delivery) -> DataFrame:
    """Parse every accepted file into one row per record, including duplicates.

    The seven transaction columns are typed; empty, missing and unparseable values become null.
    Audit columns are dropped, and all other source columns are kept as strings.
    """
    valid_layouts_df = get_file_layouts(delivery).filter(F.size("missing_columns") == 0)
    return _read_records(delivery, valid_layouts_df).drop(*LINE_DETAIL_COLUMNS)


def validate_records(delivery: Delivery) -> DataFrame:
    """Return typed records from all files, with their source line and validation failure `reason`.

    The reason is the first failed check among `missing_column` (in the header), `field_count`,
    `bad_date` and `bad_number`, or null for a valid record. The line number is null unless the
    delivery is an archive.
    """
    # Exploding a one-element array stops the optimizer from inlining the parsing into a downstream filter.
    return _read_records(delivery, get_file_layouts(delivery)).withColumn(
        "reason", F.explode(F.array("reason"))
    )


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Infer the narrowest type that fits all non-empty fields, per file and header position."""
    type_stats_df = (
        delivery.body.withColumn("fields", split_fields(F.col("line_text")))
        .select("file_key", F.posexplode_outer("fields").alias("offset", "text"))
        .withColumn("type_no", infer_type_index(F.col("text")))
        .groupBy("file_key", "offset")
        .agg(
            F.count("type_no").alias("filled"),
            F.min("type_no").alias("narrowest"),
            F.max("type_no").alias("widest"),
        )
    )
    header_columns_df = get_file_layouts(delivery).select(
        "file_key",
        "file_name",
        F.posexplode("column_names").alias("offset", "column_name"),
    )
    is_same_type_family = (F.col("narrowest") < len(NUMBER_TYPES)) == (
        F.col("widest") < len(NUMBER_TYPES)
    )
    return header_columns_df.join(type_stats_df, ["file_key", "offset"], "left").select(
        "file_name",
        (F.col("offset") + 1).alias("column_no"),
        "column_name",
        F.when(is_same_type_family, F.get(F.lit(list(TYPE_NAMES)), "widest"))
        .otherwise("string")
        .alias("inferred_type"),
        F.zeroifnull("filled").alias("filled_fields"),
    )


def _read_records(delivery: Delivery, layouts_df: DataFrame) -> DataFrame:
    layouts_df = layouts_df.withColumn(
        "column_names", _disambiguate_headers(F.col("column_names"))
    )
    extra_columns = _resolve_column_names(_find_extra_columns(layouts_df))
    # Header names are arbitrary, so use positional aliases until the final select.
    aliases = {
        name: f"slot_{index}"
        for index, name in enumerate([*TRANSACTION_COLUMNS, *extra_columns])
    }
    offsets = (
        (F.array_position("column_names", name) - 1).cast("int").alias(alias)
        for name, alias in aliases.items()
    )
    has_missing_columns = F.size("missing_columns") > 0
    files_df = layouts_df.select(
        "file_key",
        "file_name",
        F.size("column_names").alias("width"),
        has_missing_columns.alias("is_refused"),
        *offsets,
    )
    records_df = (
        delivery.body.filter(F.col("line_text") != "")
        .join(broadcast_if_fits(files_df), "file_key")
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(
            {
                alias: F.expr(f"nullif(get(fields, {alias}), '')")
                for alias in aliases.values()
            }
        )
        .withColumns(
            {
                name: parser(F.col(aliases[name]))
                for name, parser in _COLUMN_PARSERS.items()
            }
        )
    )

    def has_parse_error(*names: str) -> Column:
        return reduce(
            Column.__or__,
            (F.col(aliases[name]).isNotNull() & F.col(name).isNull() for name in names),
        )

    reason = (
        F.when(F.col("is_refused"), "missing_column")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(has_parse_error("transaction_date"), "bad_date")
        .when(has_parse_error(*_NUMERIC_PARSERS), "bad_number")
    )
    columns = (
        (
            name
            if name in _COLUMN_PARSERS
            else F.col(alias).alias(extra_columns.get(name, name))
        )
        for name, alias in aliases.items()
    )
    return records_df.select(
        "file_name", *columns, "line_no", reason.alias("reason"), "line_text"
    )


def _disambiguate_headers(names: Column) -> Column:
    """Append the position to empty and duplicate header names so their fields are preserved."""
    return F.transform(
        names,
        lambda name, offset: F.when(
            (name != "") & (F.array_position(names, name) == offset + 1), name
        ).otherwise(F.concat_ws("_", name, offset + 1)),
    )


def _find_extra_columns(layouts_df: DataFrame) -> list[str]:
    names_df = layouts_df.filter(F.size("missing_columns") == 0).select(
        F.explode("column_names").alias("name")
    )
    return sorted(
        name
        for (name,) in names_df.filter(
            ~F.col("name").isin(*TRANSACTION_COLUMNS, *AUDIT_COLUMNS)
        )
        .distinct()
        .collect()
    )


def _resolve_column_names(header_names: Iterable[str]) -> dict[str, str]:
    """Map header names to column names, appending `_` to resolve case-insensitive collisions."""
    used_names = {*_RESERVED_COLUMNS, *AUDIT_COLUMNS}
    column_mapping = {}
    for name in sorted(header_names, key=lambda name: name != name.lower()):
        column_mapping[name] = name
        while column_mapping[name].lower() in used_names:
            column_mapping[name] += "_"
        used_names.add(column_mapping[name].lower())
    return column_mapping
