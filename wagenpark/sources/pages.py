"""Parse saved responses to paginated requests, which may include failed attempts and duplicate pages."""

from collections.abc import Iterable
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wagenpark.operators.latest import first_per_key
from wagenpark.sources.records import field, non_null_fields
from wagenpark.sources.strict_json import object_type, with_parsed_json


def parse_pages(
    pages: DataFrame, field_names: Iterable[str] | None = None
) -> DataFrame:
    """Replace `response` with parsed `records` and a `usable` flag (HTTP 200 and a valid JSON array of objects)."""
    response_body = F.when(
        F.col("http_status") == HTTPStatus.OK.value, F.col("response")
    )
    parsed = with_parsed_json(
        pages, "records", response_body, ArrayType(object_type(field_names))
    ).drop("response")
    return parsed.withColumn(
        "usable", F.coalesce(F.forall("records", F.isnotnull), F.lit(False))
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Explode each page's latest usable response into one row per record, with its position in the request."""
    latest_pages = first_per_key(
        parse_pages(pages).filter("usable"),
        ["request_id", "page_offset"],
        [F.desc("page_id")],
    )
    position = F.col("page_offset").cast("bigint") + F.col("place")
    return latest_pages.select(
        "*", F.posexplode("records").alias("place", "fields")
    ).select(
        "page_id", "request_id", "dataset", position.alias("record_position"), "fields"
    )


def summarize_page_records(records: DataFrame) -> DataFrame:
    """Return the position, plate and non-null field count of each record from `page_records`."""
    summary_cols = field("kenteken").alias("kenteken"), F.size(non_null_fields()).alias(
        "field_count"
    )
    return records.select(
        "page_id", "request_id", "dataset", "record_position", *summary_cols
    )
