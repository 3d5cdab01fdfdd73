"""Ratios and summary statistics of counts, with rounding that avoids floating-point error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

WIDE_INTEGER = "decimal(38, 0)"


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is 0.

    Uses integer division because an exact tie such as 1.005 can be stored slightly lower as a double.
    """
    scale = 10**digits
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = when(denominator != 0, denominator)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function(
        "div", dividend * (2 * scale) + rounding_offset, divisor * 2
    ) / float(scale)


def percentage(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Return `numerator` as a rounded percentage of `denominator`, or null if the denominator is 0."""
    return rounded_ratio(numerator * 100, denominator, digits)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null if there are none."""
    value_col = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value_col if where is None else when(where, value_col)), lit(0)
    )


def population_variance(value: Column | str) -> Column:
    """Return the population variance. Unlike `var_pop`, it is guaranteed to be exactly 0 for a constant column."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def sample_stddev(count: Column, value_sum: Column, square_sum: Column) -> Column:
    """Return the sample standard deviation of integers from their exact sums, or null for fewer than two values."""
    n, sum_x, sum_x2 = (
        column.cast(WIDE_INTEGER) for column in (count, value_sum, square_sum)
    )
    return sqrt(
        try_divide(
            (n * sum_x2 - sum_x * sum_x).cast("double"), (n * (n - 1)).cast("double")
        )
    )


def array_literal(values: Sequence) -> Column:
    """Build a large, possibly nested, array literal of doubles as a single SQL expression."""

    def to_sql(value: Sequence | float) -> str:
        return (
            f"array({', '.join(map(to_sql, value))})"
            if isinstance(value, Sequence)
            else f"{float(value)!r}D"
        )

    return expr(to_sql(values))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))
