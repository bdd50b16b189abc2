"""Arithmetic that safely handles nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check for finite values: false for NaN (which Spark orders above infinity) and infinities, null for null."""
    return F.abs(column) < math.inf


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. A single NaN would otherwise turn a mean into NaN."""
    return F.when(is_finite(column), F.col(column))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, all in double precision, as NumPy does.

    Spark's ``bround`` rounds the decimal representation instead, so it gives 0.58 for 23/40 where this gives 0.57.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def rate(count_column: str, max_column: str) -> Column:
    """Return the ratio of a count to a maximum, rounded to two decimals, or null if the maximum is 0."""
    return round_half_even(F.try_divide(count_column, max_column), 2)
