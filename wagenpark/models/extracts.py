"""Extract metadata for a raw table, with one entry per run of the extract job regardless of its size."""

from collections.abc import Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.storage.table import Notes, Table


class Extract(NamedTuple):
    """An extract that landed rows. A full extract contains every vehicle in scope; all others are incremental."""

    extracted_at: datetime
    row_count: int
    is_full: bool = False


def list_landed_extracts(
    raw: DataFrame, extract_runs: DataFrame | None = None
) -> list[Extract]:
    """List the extracts in a raw table, oldest first, excluding runs that landed no rows."""
    records = raw.select("_extracted_at", F.lit(False).alias("is_full"))
    if extract_runs is not None:
        records = records.union(
            extract_runs.filter("is_full").select("extracted_at", "is_full")
        )
    extracts = (
        records.groupBy("_extracted_at")
        .agg(F.count_if(~F.col("is_full")), F.bool_or("is_full"))
        .collect()
    )
    return sorted(
        Extract(ts.astimezone(UTC), row_count, is_full)
        for ts, row_count, is_full in extracts
        if row_count
    )


def full_extract_times(extracts: Iterable[Extract]) -> list[datetime]:
    """Return the timestamps of the full extracts."""
    return [extract.extracted_at for extract in extracts if extract.is_full]


def filter_by_extracts(raw: DataFrame, extracts: Iterable[Extract]) -> DataFrame:
    """Filter to rows from the given extracts. Predicate pushdown lets the scan skip files from other extracts."""
    return raw.filter(
        F.col("_extracted_at").isin([extract.extracted_at for extract in extracts])
    )


def applied_extracts_metadata(extracts: Iterable[Extract]) -> Notes:
    """Build the table metadata that records which extracts have been applied."""
    return {
        "extracts": [
            [ts.isoformat(), row_count, is_full]
            for ts, row_count, is_full in sorted(extracts)
        ]
    }


def list_applied_extracts(table: Table) -> list[Extract]:
    """List the extracts applied to a table, oldest first, with their row counts at the time they were applied."""
    return [
        Extract(datetime.fromisoformat(ts), *fields)
        for ts, *fields in table.notes().get("extracts", ())
    ]


def list_pending_extracts(extracts: Iterable[Extract], table: Table) -> list[Extract]:
    """List extracts not yet applied to a table, or with late-arriving pages since they were applied, oldest first."""
    return sorted(set(extracts) - set(list_applied_extracts(table)))
