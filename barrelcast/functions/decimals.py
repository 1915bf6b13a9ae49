"""Exact sums and means of doubles, computed on their decimal representations.

Quantities and prices are decimal amounts stored as doubles. Floating-point addition makes the
result depend on row order and rounds some half cents incorrectly: the mean of 1.00 and 1.01
must round to 1.01.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = "DECIMAL(37, 18)"
# Doubles this large lack cent precision, and summing them would overflow the decimal type.
_OVERFLOW_THRESHOLD = "1e15"


def _fits_scaled_integer(column: str, scale_factor: int, below: float) -> str:
    return f"(abs({column}) < {below}D AND rint({column} * {scale_factor}) / {scale_factor} = {column})"


def _to_scaled_integer(column: str, scale_factor: int) -> str:
    return f"CAST(rint({column} * {scale_factor}) AS BIGINT)"


def _multiply_wide_decimals(left: str, right: str) -> str:
    """Multiply integer and fractional parts separately, since Spark rounds wide decimal products to six places."""

    def split_decimal(column: str) -> tuple[str, str]:
        value = f"CAST({column} AS {_DECIMAL})"
        return (
            f"CAST({value} DIV 1 AS DECIMAL(16, 0))",
            f"CAST({value} % 1 AS DECIMAL(18, 18))",
        )

    return " + ".join(
        f"CAST({a} * {b} AS DECIMAL(34, 18))"
        for a in split_decimal(left)
        for b in split_decimal(right)
    )


@dataclass(frozen=True)
class DecimalSum:
    """A sum with three additive components, so partial aggregates can be rolled up into larger groups.

    `exact` is the decimal sum, `rest` is a double sum of the rare values too large for the decimal
    type, and `count` is the number of non-null values.
    """

    exact: Column
    rest: Column
    count: Column

    @classmethod
    def of(cls, column: str) -> Self:
        """Aggregate a double column.

        Nearly all values are whole cents and are summed as integers. Only the remaining values
        need the much slower cast to a wide decimal.
        """
        is_whole_cents = _fits_scaled_integer(column, 100, below=1e5)
        is_oversized = f"abs({column}) >= {_OVERFLOW_THRESHOLD}"
        cents_sum = f"sum(IF({is_whole_cents}, {_to_scaled_integer(column, 100)}, 0))"
        decimal_sum = f"sum(IF({is_whole_cents} OR {is_oversized}, NULL, CAST({column} AS {_DECIMAL})))"
        return cls(
            F.expr(
                f"CAST({cents_sum} * 0.01 AS {_DECIMAL}) + CAST(coalesce({decimal_sum}, 0) AS {_DECIMAL})"
            ),
            F.expr(f"sum(IF({is_oversized}, {column}, 0))"),
            F.count(column),
        )

    @classmethod
    def of_products(cls, left: str, right: str) -> Self:
        """Aggregate the product of two double columns.

        Factors in whole cents are multiplied as integers, and all others as wide decimals.
        """
        are_whole_cents = " AND ".join(
            _fits_scaled_integer(column, 100, below=1e7) for column in (left, right)
        )
        is_oversized = f"greatest(abs({left}), abs({right}), abs({left} * {right})) >= {_OVERFLOW_THRESHOLD}"
        scaled_product = f"CAST({_to_scaled_integer(left, 100)} * {_to_scaled_integer(right, 100)} AS DECIMAL(19, 0))"
        scaled_sum = f"sum(IF({are_whole_cents}, {scaled_product}, 0))"
        decimal_sum = f"sum(IF({are_whole_cents} OR {is_oversized}, NULL, {_multiply_wide_decimals(left, right)}))"
        return cls(
            F.expr(
                f"CAST({scaled_sum} * 0.0001 AS {_DECIMAL}) + CAST(coalesce({decimal_sum}, 0) AS {_DECIMAL})"
            ),
            F.expr(f"coalesce(sum(IF({is_oversized}, {left} * {right}, 0)), 0)"),
            F.expr(f"count({left} * {right})"),
        )

    @classmethod
    def from_columns(cls, prefix: str) -> Self:
        """Build a sum from the columns produced by `as_columns`."""
        return cls(
            F.col(f"{prefix}_exact"), F.col(f"{prefix}_rest"), F.col(f"{prefix}_count")
        )

    def as_columns(self, prefix: str) -> list[Column]:
        """Return the three components, aliased with `prefix` for storage."""
        return [
            self.exact.alias(f"{prefix}_exact"),
            self.rest.alias(f"{prefix}_rest"),
            self.count.alias(f"{prefix}_count"),
        ]

    def total(self) -> Column:
        """Return the unrounded sum, or null if there are no values."""
        return F.when(self.count > 0, self.exact.cast("double") + self.rest)

    def rounded_total(self) -> Column:
        """Return the sum rounded to cents (half away from zero), or null if there are no values."""
        return F.when(self.count > 0, F.round(self.exact, 2).cast("double") + self.rest)

    def rounded_mean(self) -> Column:
        """Return the mean rounded to cents (half away from zero), or null if there are no values."""
        return F.when(
            self.count > 0,
            F.round(self.exact / self.count, 2).cast("double") + self.rest / self.count,
        )


def exact_sum_or_zero(column: str) -> Column:
    """Return the exact sum of a double column, or 0 if there are no values."""
    return F.coalesce(DecimalSum.of(column).total(), F.lit(0.0))


def to_cents(amount: Column) -> Column:
    """Convert an amount already rounded to cents to a whole number of cents, which sums exactly as a double."""
    return F.rint(amount * 100)


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount, rounding to whole cents (half away from zero)."""
    return F.round(cents) / 100
