"""Load saved page responses into tables and audit pagination for completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.measures import sum_or_zero
from wagenpark.ingest.landing import to_text_table, dataset_folder
from wagenpark.parallel import map_concurrently
from wagenpark.sources.pages import page_records, parse_pages
from wagenpark.storage.scratch import materialize
from wagenpark.storage.table import Table


def unpack_pages(pages: DataFrame, target: str) -> DataFrame:
    """Write the deduplicated pages' records to `<target>/<dataset>` as string columns and return the parsed records.

    Every dataset present is written, declared or not. Tables of datasets with no records are left unchanged.
    """
    records = materialize(page_records(pages))

    def write_dataset(dataset: str) -> None:
        dataset_records = records.filter(F.col("dataset") == dataset)
        if text_table := to_text_table(
            dataset_records, dataset, keep=["page_id", "request_id", "record_position"]
        ):
            Table(pages.sparkSession, f"{target}/{dataset_folder(dataset)}").replace(
                text_table.rows
            )

    map_concurrently(pages.sparkSession, write_dataset, list_datasets(records))
    return records


def list_datasets(records: DataFrame) -> list[str]:
    """Return the sorted distinct dataset names in `records`. Each dataset has its own table."""
    return sorted(
        dataset for (dataset,) in records.select("dataset").distinct().collect()
    )


def pagination_audit(pages: DataFrame) -> DataFrame:
    """Count each request's responses, pages, records and plates, and flag whether it is `complete`.

    A request is complete if its deduplicated pages run from offset 0 to a single short final page with no gaps or
    overlaps. To avoid sorting a request's pages in one task, this checks that each page starts where another ends.
    """
    responses = materialize(
        parse_pages(pages, ["kenteken"]).select(
            "page_id",
            "request_id",
            "page_offset",
            "page_limit",
            "usable",
            F.col("records.kenteken").alias("plates"),
        )
    )
    usable_id = F.when(F.col("usable"), F.col("page_id"))
    offset_stats = responses.groupBy("request_id", "page_offset").agg(
        F.count("*").alias("responses"),
        F.count_if(~F.col("usable")).alias("unusable"),
        F.max(usable_id).alias("page_id"),
        F.max_by(F.size("plates"), usable_id).alias("records"),
        F.max_by(F.size("plates") < F.col("page_limit"), usable_id).alias("is_short"),
    )
    deduped_pages = offset_stats.filter("page_id IS NOT NULL")

    is_short = F.col("is_short")
    is_stalled = ~is_short & (F.col("records") == 0)
    request_stats = offset_stats.groupBy("request_id").agg(
        F.sum("responses").alias("responses"),
        F.sum("unusable").alias("unusable_responses"),
        F.count("page_id").alias("pages_kept"),
        sum_or_zero("records").alias("records"),
        ((F.count_if(is_short) == 1) & (F.count_if(is_stalled) == 0)).alias(
            "ends_once"
        ),
    )
    plate_counts = (
        responses.join(deduped_pages, "page_id", "left_semi")
        .select("request_id", F.explode("plates").alias("plate"))
        .groupBy("request_id")
        .agg(F.count_distinct("plate").alias("distinct_plates"))
    )
    return (
        request_stats.join(plate_counts, "request_id", "left")
        .join(_check_page_continuity(deduped_pages), "request_id", "left")
        .withColumn("complete", F.col("ends_once") & F.col("chained"))
        .fillna({"distinct_plates": 0, "complete": False})
        .drop("ends_once", "chained")
    )


def _check_page_continuity(deduped_pages: DataFrame) -> DataFrame:
    """Check per request that exactly one page starts at offset 0 and at each full page's end, and none elsewhere."""

    def build_boundary(position: Column, delta: Column) -> Column:
        return F.struct(position.alias("position"), delta.alias("starts"))

    offset = F.col("page_offset").cast("bigint")
    position = F.col("position")
    start = build_boundary(offset, F.lit(1))
    end = build_boundary(
        offset + F.col("records"), F.when(F.col("is_short"), 0).otherwise(-1)
    )
    return (
        deduped_pages.select("request_id", F.inline(F.array(start, end)))
        .groupBy("request_id", position)
        .agg((F.sum("starts") == (position == 0).cast("int")).alias("balanced"))
        .groupBy("request_id")
        .agg(((F.min(position) == 0) & F.bool_and("balanced")).alias("chained"))
    )
