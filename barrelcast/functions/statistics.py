"""Aggregate expressions for forecast errors and correlations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(values: Column) -> Column:
    """Check whether the values vary. Variance is unreliable here: rounding error leaves it slightly above zero."""
    return F.min(values) < F.max(values)


def r_squared(error: Column, actual: Column) -> Column:
    """Compute the coefficient of determination, or null if `actual` is constant."""
    return F.when(
        is_non_constant(actual),
        1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
    )


def error_metrics(label: Column, prediction: Column) -> list[Column]:
    """Compute `scored_rows`, `mae`, `mse` and `r2` over rows with both a label and a prediction."""
    error = prediction - label
    return [
        F.count(error).alias("scored_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("mse"),
        r_squared(error, F.when(prediction.isNotNull(), label)).alias("r2"),
    ]


def correlation(left: str, right: str) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant."""
    paired_exprs = [
        f"IF({other} IS NULL, NULL, {column})"
        for column, other in ((left, right), (right, left))
    ]
    both_non_constant = " AND ".join(
        f"min({expr}) < max({expr})" for expr in paired_exprs
    )
    # Spark's built-in `corr` divides before any enclosing guard is evaluated, so it fails on a constant column.
    regr_args = f"{left}, {right}"
    corr_expr = f"try_divide(regr_sxy({regr_args}), sqrt(regr_sxx({regr_args}) * regr_syy({regr_args})))"
    return F.expr(f"IF({both_non_constant}, {corr_expr}, NULL)")
