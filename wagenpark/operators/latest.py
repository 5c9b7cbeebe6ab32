"""Deduplication and top-N selection for tables that hold multiple deliveries per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.operators.joins import filter_by_keys
from wagenpark.storage.buckets import Buckets, repartition_by_buckets

type Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Keep the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    Spark also applies a small limit before the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row per key. `order_by` should break all ties except between exact duplicates."""
    return top_n_per_key(df, key, order_by, 1, "_rank").drop("_rank")


def keep_latest_delivery(
    df: DataFrame,
    key: str,
    entry_col: str,
    time_col: str,
    tiebreak_col: str,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Keep the entries from each key's latest delivery, deduplicated by the highest `tiebreak_col`.

    The latest delivery time is aggregated and joined back, so no task has to hold all of a key's entries.
    If the keys fit into `buckets`, a single shuffle into those buckets is used instead.
    """
    entries = first_per_key(
        repartition_by_buckets(df, buckets),
        [key, entry_col],
        [F.desc(time_col), F.desc(tiebreak_col)],
    )
    if buckets:
        is_latest = F.col(time_col).eqNullSafe(
            F.max(time_col).over(Window.partitionBy(key))
        )
        return (
            entries.withColumn("_is_latest", is_latest)
            .filter("_is_latest")
            .drop("_is_latest")
        )
    latest_times = df.groupBy(key).agg(F.max(time_col).alias(time_col))
    return filter_by_keys(entries, latest_times.hint("merge"))
