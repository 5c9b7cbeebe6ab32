"""Exact medians without shuffling a whole group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    counts_df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    weight_col: str,
    band_width: int,
) -> DataFrame:
    """Compute the `median` of `value_col` per group, where `weight_col` holds each value's frequency.

    A histogram with bands of `band_width` locates the one or two middle positions, and only the values in those
    bands are sorted. For an even count the median is the mean of the two, as a decimal if the values are
    decimals. Null values are ignored; a group with no values, or with a null in its key, produces no row.

    `counts_df` is read twice, so it should be stored or materialized.
    """
    group_window = Window.partitionBy(*groups)
    band_window, value_window = (
        group_window.orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
        for name in ("_band", value_col)
    )
    weight = F.col(weight_col)

    band = F.floor(F.col(value_col) / band_width)
    values_df = counts_df.filter(F.isnotnull(value_col)).select(
        *groups, value_col, weight, band.alias("_band")
    )
    median_bands_df = (
        values_df.groupBy(*groups, "_band")
        .agg(F.sum(weight).alias(weight_col))
        .withColumns(
            {
                "_before": F.sum(weight).over(band_window) - weight,
                "_total": F.sum(weight).over(group_window),
            }
        )
        .filter(_contains_median(F.col("_before"), weight))
        .drop(weight_col)
    )
    return (
        values_df.join(median_bands_df, [*groups, "_band"])
        .withColumn(
            "_start",
            F.min("_before").over(value_window)
            + F.sum(weight).over(value_window)
            - weight,
        )
        .filter(_contains_median(F.col("_start"), weight))
        .groupBy(*groups)
        .agg(F.avg(value_col).alias("median"))
    )


def _contains_median(offset: Column, size: Column) -> Column:
    """Check whether the `size` occurrences starting at `offset` include a median position."""
    return F.col("_total").between(2 * offset, 2 * (offset + size))
