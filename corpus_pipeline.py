"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing `labels` and
`benchmark`. All stages except the last preserve the input schema, including extra columns with any name. Every
stage processes the full text of each document and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wagenpark.llm.decontamination import drop_contaminated
from wagenpark.llm.mixing import build_curriculum, apply_curriculum
from wagenpark.llm.near_duplicates import drop_near_duplicates
from wagenpark.llm.quality import drop_low_quality, fit_quality_model
from wagenpark.llm.recipe import (
    NUM_SHARDS,
    read_corpus_table,
    assign_source_schedules,
    read_training_labels,
)
from wagenpark.llm.sharding import (
    build_shard_manifest,
    assign_documents_to_shards,
    stored_order,
)
from wagenpark.storage.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on their labels.

    Scores depend only on the text. Null or empty text gets the prior, and rows scoring exactly the threshold are kept.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate group.

    Rows with a null ID or no words are not grouped and are always kept, as are duplicate rows of a retained ID.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows with a null ID or no words are kept. Rows that share an ID are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the curriculum and sort them into training order.

    Duplicate rows count as one document, null is a valid source or ID, and documents with no words are never sampled.
    Ties in position are broken by document hash.
    """
    return apply_curriculum(docs, build_curriculum(docs, assign_source_schedules(docs)))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns that split the documents, in storage order, into shards of equal byte size.

    Every row gets a slot, including duplicates and rows with a null ID or text. Existing columns with these names
    are overwritten.
    """
    return assign_documents_to_shards(
        docs, build_shard_manifest(docs, NUM_SHARDS, stored_order())
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
