"""Numeric expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    floor,
    get,
    lit,
    nanvl,
    rint,
    try_subtract,
    when,
)

MILLION = 1_000_000

# Doubles of this magnitude or greater have no fractional part.
DOUBLE_INTEGER_THRESHOLD = float(2**52)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def saturating_subtract(left: Column, right: Column) -> Column:
    """Subtract two 64-bit integers, clamping the result to the 64-bit range on overflow."""
    overflow_bound = when(left > right, 2**63 - 1).when(left < right, -(2**63))
    return coalesce(try_subtract(left, right), overflow_bound)


def floor_double(value: Column) -> Column:
    """Return the floor as a double, preserving values outside the 64-bit integer range."""
    return when(
        F.abs(value) < DOUBLE_INTEGER_THRESHOLD, floor(value).cast("double")
    ).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over rows that match `condition`, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(when(condition, value)))


def first_nonzero(*candidates: Column) -> Column:
    """Return the first candidate that is not null, NaN or zero, as a double.

    `nullif` would evaluate each candidate twice, with no subexpression elimination in `coalesce`.
    """
    zero = lit(0.0)
    zero_filled = [
        nanvl(coalesce(value.cast("double"), zero), zero) for value in candidates
    ]
    return get(array_remove(array(*zero_filled), zero), 0)


def round_metric(value: Column, digits: int) -> Column:
    """Round to `digits` decimal places by scaling, rounding half to even and scaling back.

    Spark's `round` and `bround` use the decimal representation, so results can differ near ties.
    """
    scale = float(10**digits)
    return rint(value * scale) / scale
