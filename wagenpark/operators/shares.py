"""Percentage shares and period-over-period changes.

These use window functions, so they are intended for data already aggregated by year, month or class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.functions.measures import percent, rounded_percent


def total_over(amount: Column, groups: Sequence[str] = ()) -> Column:
    """Sum `amount` over each row's group, or over all rows if `groups` is empty."""
    return F.sum(amount).over(Window.partitionBy(*groups))


def share_of(amount: Column, groups: Sequence[str] = ()) -> Column:
    """Return `amount` as an unrounded percentage of its group's total."""
    return percent(amount, total_over(amount, groups))


def with_rounded_share(
    df: DataFrame,
    amount_col: str,
    groups: Sequence[str],
    total_col: str,
    share_col: str,
) -> DataFrame:
    """Add `total_col`, the group total of `amount_col`, and `share_col`, each row's percentage to two decimals."""
    with_total_df = df.withColumn(total_col, total_over(F.col(amount_col), groups))
    return with_total_df.withColumn(
        share_col, rounded_percent(F.col(amount_col), F.col(total_col))
    )


def previous_period_value(
    value_col: str, period_col: str, groups: Sequence[str] = ()
) -> Column:
    """Return `value_col` from the group's previous available period; missing periods are skipped."""
    return F.lag(value_col).over(Window.partitionBy(*groups).orderBy(period_col))
