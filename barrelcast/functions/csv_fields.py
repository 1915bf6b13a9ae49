"""Expressions that split CSV lines into fields and parse typed values.

Spark's built-in casts are too lenient for raw files: they accept `2024` as a date and `NaN` or
`1d` as numbers, and failed casts are slow. Each parser here validates the format first and
returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered narrowest first: each type can represent all values of the preceding types in its family.
NUMBER_TYPES = ("int", "bigint", "double")
TYPE_NAMES = (*NUMBER_TYPES, "date", "timestamp", "string")

# Possessive quantifiers keep the regex engine from recursing on fields with thousands of characters.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_ENCLOSING_QUOTES = rf'\A"({_QUOTED_TEXT})"?'

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_OPTIONAL_TIME = r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def _anchor_with_padding(pattern: str) -> str:
    return rf"\A *{pattern} *\z"


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, _ENCLOSING_QUOTES, "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    Fields may be double-quoted, with embedded quotes escaped by doubling; backslash is not an
    escape character. An unterminated quoted field extends to the end of the line.
    """
    # Fast paths: most writers quote either no fields or all fields, and such lines are much cheaper to split.
    inner = line.substr(F.lit(2), F.length(line) - 2)
    is_fully_quoted = line.like('"%"') & ~F.replace(inner, F.lit('","')).contains('"')
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(is_fully_quoted, F.split(inner, '","'))
        .otherwise(F.transform(raw_fields, _unquote))
    )


def read_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer within the range of `data_type`."""
    return F.when(text.rlike(_anchor_with_padding(_INTEGER)), text.try_cast(data_type))


def read_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_anchor_with_padding(_DECIMAL)) & (F.abs(number) < float("inf")),
        number,
    )


def read_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, dropping an optional HH:mm:ss suffix."""
    return F.when(
        text.rlike(_anchor_with_padding(_DATE + _OPTIONAL_TIME)),
        F.substring(F.trim(text), 1, 10).try_cast("date"),
    )


def infer_type_index(text: Column) -> Column:
    """Return the index in `TYPE_NAMES` of the first type that matches the field, or null if it is empty."""
    type_index = TYPE_NAMES.index
    trimmed = F.trim(text)
    temporal_index = F.when(F.length(trimmed) == 10, type_index("date")).otherwise(
        type_index("timestamp")
    )
    integer_index = F.coalesce(
        *(
            F.when(read_integer(text, name).isNotNull(), type_index(name))
            for name in ("int", "bigint")
        )
    )
    double_index = F.when(
        text.rlike(_anchor_with_padding(_DECIMAL)), type_index("double")
    )
    # Cheap character checks limit most fields to at most one parse attempt.
    inferred_index = (
        F.when(F.ascii(trimmed) > ord("9"), None)
        .when(
            (F.substring(trimmed, 5, 1) == "-") & read_date(text).isNotNull(),
            temporal_index,
        )
        .when(trimmed.contains("."), double_index)
        .otherwise(F.coalesce(integer_index, double_index))
    )
    return F.when(text != "", F.coalesce(inferred_index, F.lit(type_index("string"))))
