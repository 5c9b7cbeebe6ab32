"""Consecutive row ranks over a whole table, or over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.storage.scratch import materialize, materialized


def with_rank(
    rows: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group in ascending `order`, and `group_size`.

    A window would sort each group in a single task. Instead, the rows are sorted in evenly sized range
    partitions, and a rank is the position within a partition plus the row counts of the preceding ones.
    The sorted partitions are materialized so that their boundaries cannot shift when a lost task is retried.
    """
    # Sampling the range boundaries takes an extra pass, so materialize the input to avoid recomputing it.
    with materialized(rows) as materialized_df:
        sorted_df = materialized_df.repartitionByRange(
            *groups, *order
        ).sortWithinPartitions(*groups, *order)
        position_cols = {
            "_range": F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
        numbered_df = materialize(sorted_df.withColumns(position_cols))

    # Wrap the group columns in a struct to get a null-safe join key.
    numbered_df = numbered_df.withColumn("_group", F.struct(*groups or [F.lit(0)]))
    group_window = Window.partitionBy("_group")
    size = F.col("_size")
    offsets_df = (
        numbered_df.groupBy("_group", "_range")
        .agg(F.count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(
            "_group",
            "_range",
            (
                F.sum(size).over(group_window.orderBy("_range"))
                - size
                - F.col("_first")
                + 1
            ).alias("_shift"),
            F.sum(size).over(group_window).alias("group_size"),
        )
    )
    rank = (F.col("_serial") + F.col("_shift")).alias("rank")
    return numbered_df.join(materialize(offsets_df), ["_group", "_range"]).select(
        *rows.columns, rank, "group_size"
    )


def rank_cutoff(divisor: int) -> Column:
    """Return the number of ranked rows in the top 1/`divisor` of a group, rounded up."""
    return F.ceil(F.col("group_size") / divisor)
