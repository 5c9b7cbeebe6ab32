"""Bucketed Parquet: rows are shuffled by key once, so later joins and aggregations on that key need no shuffle."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from math import ceil
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wagenpark.storage.files import escape_glob

# A task sorts one bucket at a time, so this bounds its memory use regardless of table and file size.
ROWS_PER_BUCKET = 1_000_000

_HASH_SLOTS = 1 << 14


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: rows are hash-partitioned by `column` into `count` buckets."""

    column: str
    count: int

    def can_take(self, batch_df: DataFrame) -> bool:
        """Check that a batch is within the buckets' capacity and has no key skewed enough to overload a bucket."""
        stats = _estimate_key_skew([batch_df], self.column)
        return all(
            stat.rows <= self.count * ROWS_PER_BUCKET
            and stat.peak <= ROWS_PER_BUCKET / 10
            for stat in stats
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write one file per bucket. Data that is already partitioned this way is not shuffled again."""
        writer = (
            repartition_by_buckets(df, self)
            .write.bucketBy(self.count, self.column)
            .sortBy(self.column)
        )
        with _table_name(df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=path, compression="zstd")

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read the output of `write` as a bucketed table, so that Spark knows its partitioning."""
        bucket_clause = f"CLUSTERED BY (`{self.column}`) INTO {self.count} BUCKETS"
        location = path.replace("'", "\\'")
        key = F.col(self.column)
        with _table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            # No-op filter. Without it, Spark 4.1 unions scans as columnar batches, which loses their bucketing.
            return spark.table(name).filter(key.isNull() | key.isNotNull())


def choose_balanced_buckets(tables: Iterable[DataFrame], column: str) -> Buckets | None:
    """Choose a common bucket spec for the tables, or `None` if any has a hot key that must be split across tasks.

    This scans the column once. Rows with a null key are ignored and should be filtered out before bucketing.
    """
    tables = list(tables)
    stats = _estimate_key_skew(tables, column)
    required_counts = (ceil(stat.rows / ROWS_PER_BUCKET) for stat in stats)
    count = max(
        4, tables[0].sparkSession.sparkContext.defaultParallelism, *required_counts
    )
    return (
        Buckets(column, count)
        if stats and all(stat.peak <= stat.rows / count for stat in stats)
        else None
    )


def repartition_by_buckets(df: DataFrame, buckets: Buckets | None) -> DataFrame:
    """Repartition by the bucket spec, if one is given."""
    return df.repartition(buckets.count, buckets.column) if buckets else df


def supports_bucketing(path: str) -> bool:
    """Check that a path is absolute and glob-free, since the catalog expands globs and rebases relative paths."""
    return escape_glob(path) == path and urlsplit(path).path.startswith("/")


def _estimate_key_skew(tables: list[DataFrame], column: str) -> list[Row]:
    """For each table with non-null keys, return their count (`rows`) and an upper bound on rows per key (`peak`)."""
    slot = F.pmod(F.hash(column), F.lit(_HASH_SLOTS)).alias("slot")
    slot_dfs = (
        df.filter(F.isnotnull(column)).select(F.lit(i).alias("source"), slot)
        for i, df in enumerate(tables)
    )
    counts_df = reduce(DataFrame.union, slot_dfs).groupBy("source", "slot").count()
    return (
        counts_df.groupBy("source")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("peak"))
        .collect()
    )


@contextmanager
def _table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing needs the catalog. Exit drops the table, not its files."""
    name = f"wagenpark_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
