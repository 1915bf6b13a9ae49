"""Expressions for product, city and column names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_uid() -> Column:
    """Build the feature key `yyyy-MM-dd_product_city`, which is null if any component is null."""
    separator = F.lit("_")
    return F.concat(
        F.col("transaction_date").cast("string"),
        separator,
        "product_name",
        separator,
        "destination_city",
    )


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(column), F.lit("")) == ""


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling embedded dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def normalize_name(name: Column) -> Column:
    """Normalize a name's Unicode form, case and spacing, treating `_` as a space.

    Spark has no built-in Unicode normalization, so that step runs in a Python UDF. Apply this to
    distinct names rather than to every record.
    """

    @F.arrow_udf("string")
    def to_lowercase_nfc(names: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFC", text).lower()
            for text in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return F.trim(F.regexp_replace(to_lowercase_nfc(name), "[ _]+", " "))
