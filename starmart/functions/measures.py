"""Aggregate and ratio expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(28,2)"
LOW_SCORE_THRESHOLD = 2


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0 if all are null.

    Amounts stay decimal because a floating-point sum would depend on the partitioning.
    """
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def count_where(condition: Column, weight: Column | int = 1) -> Column:
    """Count the rows that match a condition, weighting each by ``weight``."""
    return zero_if_null(F.sum(when(condition, weight)))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double; null on division by zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage; null on division by zero."""
    return ratio(numerator * 100, denominator)


def percent_true(condition: Column) -> Column:
    """Return the percentage of rows where a condition is true, excluding rows where it is null."""
    return percent(count_if(condition), count(condition))


def is_low_score() -> Column:
    """Check whether ``review_score`` is two stars or fewer; null if the score is null."""
    return col("review_score") <= LOW_SCORE_THRESHOLD
