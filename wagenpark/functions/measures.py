"""Ratios and percentages. Division by zero returns null, and ties round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`."""
    return F.try_divide(part * 100.0, whole)


def rounded_ratio(amount: Column, count: Column, decimals: int) -> Column:
    """Divide an amount with at most two decimal places by a count and round the result.

    Uses decimal division: in floating point, a tie such as 1.005 can be stored slightly low and round down.
    """
    quotient = F.try_divide(amount.cast("decimal(24, 2)"), count.cast("decimal(14, 0)"))
    return F.round(quotient, decimals).cast("double")


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return one count as a percentage of another, rounded to two decimal places."""
    return rounded_ratio(part.cast("bigint") * 100, whole, 2)
