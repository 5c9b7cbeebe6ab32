"""Fetch and retry planning for the missing pages of paginated requests."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.operators.latest import first_per_key
from wagenpark.sources.pages import parse_pages

# Per-page retry limits. The backoff doubles with each attempt, up to the maximum.
MAX_ATTEMPTS = 5
MAX_BACKOFF_SECONDS = 60

_PAGE_KEY = ["request_id", "page_offset"]


def build_fetch_plan(pages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """List each request's missing pages with the `action` to take.

    The action is 'fetch' for a page not yet requested: the first page, or the one after a full page. After a
    transient failure it is 'retry', no earlier than `not_before`, or 'give_up' once attempts are exhausted. Any
    other failure is permanent, so the page is marked 'refused'.
    """
    attempt = F.col("attempt")
    status = F.col("http_status")
    action = (
        F.when(~F.col("was_asked"), "fetch")
        .when(~_is_retryable(status), "refused")
        .when(attempt < max_attempts, "retry")
        .otherwise("give_up")
    )
    backoff_seconds = F.least(
        F.pow(F.lit(2), attempt), F.lit(MAX_BACKOFF_SECONDS)
    ).cast("bigint")
    retry_at = F.timestamp_micros(
        F.unix_micros("fetched_at") + backoff_seconds * 1_000_000
    )
    return _find_missing_pages(pages).select(
        "request_id",
        "dataset",
        "page_offset",
        "page_limit",
        F.when(F.col("was_asked"), attempt).otherwise(0).alias("attempts"),
        F.when(F.col("was_asked"), status).alias("last_status"),
        action.alias("action"),
        F.when(action == "retry", retry_at).alias("not_before"),
    )


def _is_retryable(status: Column) -> Column:
    """Check whether an unusable response was rate-limited, a server error, or a 200 with a malformed body."""
    is_server_error = status >= HTTPStatus.INTERNAL_SERVER_ERROR.value
    return is_server_error | status.isin(
        HTTPStatus.TOO_MANY_REQUESTS.value, HTTPStatus.OK.value
    )


def _find_missing_pages(pages: DataFrame) -> DataFrame:
    """Return each missing page with its last response or, if never requested, a response that implies it exists."""

    def build_page_struct(offset: Column, *, was_requested: bool) -> Column:
        return F.struct(
            offset.cast("bigint").alias("at"), F.lit(was_requested).alias("was_asked")
        )

    offset = F.col("page_offset").cast("bigint")
    record_count = F.col("records")
    next_offset = F.when(
        F.col("usable") & (record_count >= F.col("page_limit")), offset + record_count
    )
    inferred_pages = (
        build_page_struct(page_offset, was_requested=False)
        for page_offset in (F.lit(0), next_offset)
    )

    responses = parse_pages(pages, ["kenteken"]).withColumn(
        "records", F.size("records")
    )
    candidate_pages = (
        first_per_key(responses, _PAGE_KEY, [F.desc("usable"), F.desc("page_id")])
        .select(
            "*",
            F.inline(
                F.array(build_page_struct(offset, was_requested=True), *inferred_pages)
            ),
        )
        .filter("at IS NOT NULL")
        .withColumn("page_offset", F.col("at"))
    )
    return first_per_key(
        candidate_pages, _PAGE_KEY, [F.desc("was_asked"), F.desc("page_id")]
    ).filter("NOT (was_asked AND usable)")
