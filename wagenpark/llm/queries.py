"""Named queries that run each operator with its production settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagenpark.llm.decontamination import contamination_report
from wagenpark.llm.language_model import compute_backoff_scores
from wagenpark.llm.main_text import extract_main_text
from wagenpark.llm.mixing import build_curriculum
from wagenpark.llm.near_duplicates import near_duplicate_groups
from wagenpark.llm.neighbours import find_nearest_neighbours
from wagenpark.llm.quality import QUALITY_THRESHOLD, fit_quality_model, score_quality
from wagenpark.llm.recipe import (
    NUM_SHARDS,
    is_held_out,
    read_corpus_table,
    assign_source_schedules,
    read_training_labels,
)
from wagenpark.llm.repeated_lines import remove_repeated_lines
from wagenpark.llm.secret_scan import SECRET_PATTERNS, find_secrets
from wagenpark.llm.sharding import build_shard_manifest, text_checksum


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first and last positions in the curriculum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = build_curriculum(docs, assign_source_schedules(docs))
    first = F.array_min("positions").alias("first_position")
    last = F.array_max("positions").alias("last_position")
    summary = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first, last
    )
    return summary.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram score and perplexity, using n-gram counts from all other texts."""
    return compute_backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and the location of its best match."""
    return contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of frequently repeated lines removed from each document, and a digest of the remaining text."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of all secrets in each document, plus counts and a digest of those matching a known pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, ordered by checksum so that identical texts are adjacent."""
    manifest = build_shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS, [text_checksum()]
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
