"""Join strategies for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A salted join splits each side of a hot key into groups of about ROWS_PER_SALT rows, up to MAX_SALTS groups.
ROWS_PER_SALT = 2_000
MAX_SALTS = 4_096


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: str | Column, how: str = "left"
) -> DataFrame:
    """Force a sort-merge join, which needs no extra shuffle if both sides were just aggregated by the join key.

    Spark estimates such inputs from their compressed file size, and would otherwise broadcast ones far too large.
    """
    return left.join(right.hint("merge"), on, how)


def join_as_of(
    df: DataFrame, timeline: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left-join each row to its key's latest `timeline` row at or before the row's `time_col`.

    `timeline` has one row per key and time. Its rows become disjoint intervals, so at most one can match.
    """
    intervals = timeline.withColumnsRenamed(
        {key: "_key", time_col: "_from"}
    ).withColumn(
        "_until", F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))
    )
    row_time = F.col(time_col)
    valid_to = F.col("_until")
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("_from") <= row_time)
        & (valid_to.isNull() | (row_time < valid_to))
    )
    return sort_merge_join(df, intervals, join_condition).drop(
        "_key", "_from", "_until"
    )


def lookup(pairs: DataFrame, key: Column) -> Column:
    """Look up `key` in a small two-column table, such as one with a row per extract.

    A join on such a low-cardinality key would be skewed; a map lookup avoids the shuffle.
    """
    return pairs.agg(
        F.map_from_entries(F.collect_list(F.struct(*pairs.columns)))
    ).scalar()[key]


def join_with_skew_split(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` with null-safe equality, so Spark can split a skewed left-side key across tasks.

    Skew join optimization applies only if both sides are shuffled solely for the join. A plain join would reuse an
    upstream aggregation's partitioning or pass its own downstream; a null-safe join can do neither.
    """
    right_aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def upsert_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `batch` into `stored` with null-safe key matching. Columns missing from either side become null."""
    return join_with_skew_split(
        stored, batch.select(*key), key, "left_anti"
    ).unionByName(batch, allowMissingColumns=True)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` with a null-safe semi join on all columns of `keys`."""
    return join_with_skew_split(df, keys, keys.columns, "left_semi")


def find_hot_keys(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salts each side needs.

    There is at most one such key per `ROWS_PER_SALT` rows. Materialize them for `join_salted`.
    """

    def count_salts(side: str) -> Column:
        num_salts = F.floor(F.count_if(F.col("_side") == side) / ROWS_PER_SALT) + 1
        return F.least(num_salts, F.lit(MAX_SALTS)).alias(f"{side}_salts")

    tagged_keys = left.select(*key, F.lit("_left").alias("_side")).union(
        right.select(*key, F.lit("_right"))
    )
    return (
        tagged_keys.groupBy(*key)
        .agg(count_salts("_left"), count_salts("_right"))
        .filter("_left_salts > 1 OR _right_salts > 1")
    )


def join_salted(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to spread `hot_keys` across tasks.

    Each row gets one salt and is replicated across the other side's salts, so each pair matches exactly once.
    The salt is a hash of the row's content, so partitioning is deterministic across task retries.
    """

    def add_salts(df: DataFrame, own_side: str, other_side: str) -> DataFrame:
        own_salts, other_salts = (
            F.coalesce(f"{side}_salts", F.lit(1)) for side in (own_side, other_side)
        )
        return df.join(hot_keys, list(key), "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), own_salts).alias(own_side),
            F.explode(F.sequence(F.lit(0), other_salts - 1)).alias(other_side),
        )

    salted_key = [*key, "_left", "_right"]
    return (
        add_salts(left, "_left", "_right")
        .join(add_salts(right, "_right", "_left"), salted_key)
        .drop("_left", "_right")
    )
