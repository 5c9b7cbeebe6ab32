"""Inputs and production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagenpark.operators.ranking import with_rank
from wagenpark.sources.tables import table_path

NUM_SHARDS = 40

# Weights at the start, middle and end of training, with means of 5, 2 and 1. Higher-weight sources peak earlier.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 3.0, 1.0), (0.5, 1.0, 1.5))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def assign_source_schedules(docs: DataFrame) -> DataFrame:
    """Assign `SCHEDULES` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    schedule_index = ((F.col("rank") - 1) % len(SCHEDULES)).cast("int")
    weights = F.get(
        F.array(*(F.lit(list(schedule)) for schedule in SCHEDULES)), schedule_index
    )
    return with_rank(sources, ["unnamed", "source"]).select(
        "source", weights.alias("weights")
    )
