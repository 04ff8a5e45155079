"""Exact integer arithmetic that avoids floating-point rounding errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.functions.values import as_column


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return as_column(value) - F.pmod(value, F.lit(step))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or 0.0 unless `total` is positive.

    The result is rounded half up to one decimal place, so 1 of 16 is 6.3.
    """
    part, total = as_column(part), as_column(total)
    return F.when(
        total > 0, integer_divide(part * 2000 + total, total * 2) / 10
    ).otherwise(0.0)
