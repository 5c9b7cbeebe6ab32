"""Materialized and cached intermediate results that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wagenpark.storage.buckets import Buckets, supports_bucketing
from wagenpark.storage.files import Location, escape_glob


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a fresh folder under `spark.checkpoint.dir` that lasts until the application ends."""
    scratch_dir = _unique_scratch_path(spark)
    Location(spark, scratch_dir).create_folder_until_exit()
    return scratch_dir


def materialize(rows: DataFrame, buckets: Buckets | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch space, bucketed if `buckets` is given, and read it back.

    Use this for a result that is read more than once, or for the likely small side of a join: Spark then
    knows its actual size, and broadcasts it if it is under the threshold or shuffles it otherwise.
    """
    scratch_dir = create_scratch_folder(rows.sparkSession)
    if not buckets or not supports_bucketing(scratch_dir):
        return _write_and_read_back(rows, scratch_dir)
    buckets.write(rows, f"{scratch_dir}/rows")
    return buckets.read(
        rows.sparkSession, f"{scratch_dir}/rows", rows.schema.toNullable().toDDL()
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the `with` block only, so that long-running streams do not accumulate files."""
    scratch_dir = _unique_scratch_path(rows.sparkSession)
    with Location(rows.sparkSession, scratch_dir).folder_for_block():
        yield _write_and_read_back(rows, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _unique_scratch_path(spark: SparkSession) -> str:
    return f"{_shared_root(spark).rstrip('/')}/wagenpark-{uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
