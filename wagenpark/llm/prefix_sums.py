"""Running totals over a whole table, or over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.storage.scratch import materialize, materialized


def with_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add per-group exclusive prefix sums `size_before` and `rows_before`, ordered by `order_cols`, and `total_size`.

    `df` must have a `size` column and should be narrow. It is range-partitioned evenly, and each prefix sum is the sum
    within the row's partition plus the totals of the preceding partitions. No task processes more of a group than one
    partition, or one total per partition. Partitions are materialized so their boundaries cannot shift on task retry.
    """
    with materialized(df) as stored:
        partitioned = materialize(
            stored.repartitionByRange(*group_cols, *order_cols).withColumn(
                "_range", F.spark_partition_id()
            )
        )

    # Wrap the group columns in a struct to make the join key null-safe.
    partitioned = partitioned.withColumn("_group", F.struct(*group_cols or [F.lit(0)]))
    group_window = Window.partitionBy("_group")
    size = F.sum("size")
    count = F.count("*")
    partition_offsets = partitioned.groupBy("_group", "_range").agg(
        (F.sum(size).over(group_window.orderBy("_range")) - size).alias("_size"),
        (F.sum(count).over(group_window.orderBy("_range")) - count).alias("_rows"),
        F.sum(size).over(group_window).alias("total_size"),
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(
        materialize(partition_offsets), ["_group", "_range"]
    ).select(
        *df.columns,
        (F.col("_size") + F.sum("size").over(running_window) - F.col("size")).alias(
            "size_before"
        ),
        (F.col("_rows") + F.row_number().over(running_window) - 1).alias("rows_before"),
        "total_size",
    )
