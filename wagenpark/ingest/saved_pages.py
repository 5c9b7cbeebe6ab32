"""Load saved page responses into the raw tables once their request is complete."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.ingest.paging import list_datasets, pagination_audit
from wagenpark.ingest.raw_zone import RawZone, StagedRows
from wagenpark.operators.joins import filter_by_keys, join_with_skew_split
from wagenpark.operators.ranking import with_rank
from wagenpark.parallel import map_concurrently
from wagenpark.sources.pages import page_records
from wagenpark.storage.scratch import materialize

# Request and page ids restart with every client run, so the response key also includes the fetch timestamp.
_RESPONSE_COLUMNS = ["request_id", "page_id", "fetched_at"]

# A record's position is an offset plus an index, so it fits in this many bits.
_POSITION_BITS = 33


class PageLandingResult(NamedTuple):
    """A run's parsed `records`, the landed row count per dataset, and the audit of incomplete requests."""

    records: DataFrame
    landed: dict[str, int]
    held_back: DataFrame


def land_pages(
    pages: DataFrame, raw_zone: RawZone, extracted_at: datetime
) -> PageLandingResult:
    """Land all records of complete, unprocessed requests as one incremental extract.

    Each record goes to the raw table of its page's dataset, with no filter on scope, date or plate. Row ids increase
    by page id and then position, so a plate's most recently saved record takes precedence. An incomplete
    request is skipped until a later run finds it complete. Page receipts are committed together with the rows,
    so the load is idempotent across reruns and refetched pages.
    """
    raw_zone.finish_landing()
    if raw_zone.receipts.exists():
        landed_requests = materialize(
            filter_by_keys(pages.select(_RESPONSE_COLUMNS), raw_zone.receipts.read())
            .select("request_id")
            .distinct()
        )
        pending_pages = join_with_skew_split(
            pages, landed_requests, ["request_id"], "left_anti"
        )
    else:
        pending_pages = pages
    audit = materialize(pagination_audit(pending_pages))
    ready_pages = filter_by_keys(pages, audit.filter("complete").select("request_id"))

    page_ranks = with_rank(pages.select("page_id"), ["page_id"]).drop("group_size")
    record_id = F.col("rank") * (1 << _POSITION_BITS) + F.col("record_position")
    records = materialize(
        page_records(ready_pages)
        .join(page_ranks, "page_id")
        .withColumn("record_id", record_id)
    )

    def stage_dataset(dataset: str) -> StagedRows | None:
        return raw_zone.stage(
            dataset, records.filter(F.col("dataset") == dataset), extracted_at
        )

    batch = map_concurrently(raw_zone.spark, stage_dataset, list_datasets(records))
    row_counts = (
        raw_zone.land(
            batch,
            extracted_at,
            receipt=raw_zone.receipts.stage(ready_pages.select(_RESPONSE_COLUMNS)),
        )
        if batch
        else {}
    )
    return PageLandingResult(
        records.drop("rank"), row_counts, audit.filter("NOT complete").drop("complete")
    )
