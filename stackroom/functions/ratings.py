"""Rating scale constants and column expressions for valid and high ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.0
MAX_RATING = 5.0
HIGH_RATING_THRESHOLD = 3.5
COMPARISON_DECIMALS = 6


def is_valid_rating(column: str = "review_rating") -> Column:
    """Check whether a rating is within the valid range. NaN is invalid."""
    return F.col(column).between(MIN_RATING, MAX_RATING)


def valid_rating(column: str = "review_rating") -> Column:
    """Return the rating if it is valid, otherwise null so that aggregates skip it."""
    return F.when(is_valid_rating(column), F.col(column))


def is_rated_above(column: str, threshold: float = HIGH_RATING_THRESHOLD) -> Column:
    """Check whether a rating exceeds `threshold`. NaN is excluded because Spark orders it above all numbers."""
    return (F.col(column) > threshold) & ~F.isnan(column)


def clip_rating(rating: Column) -> Column:
    return F.least(F.greatest(rating, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def round_for_comparison(score: Column | str) -> Column:
    """Round a computed score so that floating-point summation order does not affect comparisons."""
    return F.round(score, COMPARISON_DECIMALS)
