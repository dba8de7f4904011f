"""Deterministic arithmetic that is independent of row order and partitioning.

Monetary amounts are summed as decimals and cast to double only in the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    lit,
    try_divide,
    try_multiply,
    try_subtract,
)

_WIDE_INTEGER = "decimal(38,0)"
_FRACTION_SCALE = 10**18


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: Column | str) -> Column:
    """Aggregate a column to its unrounded mean. ``F.avg`` would round the mean of scale-2 decimals to six places."""
    return safe_divide(F.sum(column), F.count(column))


def comoment(x: Column, y: Column) -> Column:
    """Aggregate two int columns to their population covariance multiplied by the squared row count.

    Uses integer arithmetic so that zero covariance gives exactly 0. Falls back to doubles only beyond 38 digits.
    """
    count = F.count("*")
    sum_xy = F.sum((x.cast("long") * y).cast(_WIDE_INTEGER))
    sum_x = F.sum(x.cast(_WIDE_INTEGER))
    sum_y = F.sum(y.cast(_WIDE_INTEGER))
    exact_result = try_subtract(try_multiply(count, sum_xy), try_multiply(sum_x, sum_y))
    return coalesce(
        exact_result.cast("double"),
        sum_xy.cast("double") * count - sum_x.cast("double") * sum_y,
    )


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast(_WIDE_INTEGER)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that compares integer fractions exactly, avoiding floating-point ties and mismatches.

    The key holds the integer part and 36 decimal places, which distinguish all fractions with denominators below 10^18.
    """
    key_parts = []
    remainder = numerator.cast(_WIDE_INTEGER)
    for _ in range(3):
        key_parts.append(integer_divide(remainder, denominator))
        remainder = (remainder % denominator).cast("decimal(19,0)") * _FRACTION_SCALE
    return array(*key_parts)
