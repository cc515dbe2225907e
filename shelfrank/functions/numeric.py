"""Numeric column expressions with well-defined behavior for nulls, NaN and infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    isnan,
    lit,
    rint,
    try_divide,
    when,
    zip_with,
)

EPSILON = 1e-9
MIN_RATING = 1.0
NEUTRAL_RATING = 3.0
MAX_RATING = 5.0


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Nulls propagate."""
    return F.abs(value) < float("inf")


def is_positive(value: Column | str) -> Column:
    """Check that a rating, quantity or weight is positive and finite. Both bounds support predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def at_most(left: Column | str, right: Column | str) -> Column:
    """Return ``left <= right``, or false if either operand is null or NaN."""
    return coalesce((as_column(left) <= as_column(right)) & ~isnan(right), lit(False))


def round_score(score: Column | str) -> Column:
    """Round a score to 9 decimal places so ranking ties do not depend on floating-point summation order."""
    return rint(as_column(score) * 1e9) / 1e9 + 0.0


def clip(
    value: Column | str, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Clip a value to ``[low, high]``, which defaults to the rating scale. Nulls propagate."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Return the quotient, or ``default`` if either operand is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def min_max_scale(
    value: Column, low: Column, high: Column, padding: float = 0.0
) -> Column:
    """Return ``(value - low) / (high - low + padding)``, or 0 for null input or a zero-width range.

    Every term is halved to avoid overflow on extreme ranges; this does not change the quotient.
    """
    return safe_divide(value / 2 - low / 2, high / 2 - low / 2 + padding / 2)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length arrays, or null if either is null."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
