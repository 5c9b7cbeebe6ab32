"""Incrementally merge extracts into raw tables that hold only each plate's current rows.

Plates absent from an increment are never deleted, and a replayed or older extract never overwrites newer rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wagenpark.models.extracts import (
    Extract,
    applied_extracts_metadata,
    list_landed_extracts,
    filter_by_extracts,
    list_pending_extracts,
)
from wagenpark.models.staging import current_entry_rows, current_vehicle_rows
from wagenpark.operators.incremental import merge_into
from wagenpark.parallel import run_concurrently
from wagenpark.sources.schemas import ROW_IDENTITY
from wagenpark.storage.buckets import Buckets
from wagenpark.storage.table import Table


def merge_vehicles(
    updates: DataFrame,
    current_table: Table,
    null_plate_table: Table,
    buckets: Buckets | None = None,
) -> None:
    """Upsert raw vehicle rows from one or more extracts by plate, routing null plates to `null_plate_table`."""
    null_plate_rows = updates.filter("kenteken IS NULL").dropDuplicates(
        list(ROW_IDENTITY)
    )
    run_concurrently(
        updates.sparkSession,
        [
            partial(
                merge_into,
                current_table,
                updates,
                ["kenteken"],
                partial(current_vehicle_rows, buckets=buckets),
                buckets,
            ),
            partial(null_plate_table.upsert, null_plate_rows, ROW_IDENTITY),
        ],
    )


def merge_satellite_rows(
    updates: DataFrame,
    current_table: Table,
    dataset: str,
    buckets: Buckets | None = None,
) -> None:
    """Merge raw fuel or body rows. A plate's rows are replaced together, so entries removed upstream are deleted."""
    merge_into(
        current_table,
        updates,
        ["kenteken"],
        partial(current_entry_rows, dataset=dataset, buckets=buckets),
        buckets,
    )


def merge_new_extracts(
    raw_df: DataFrame,
    dataset: str,
    target: str,
    extracts: Sequence[Extract] | None = None,
    buckets: Buckets | None = None,
) -> list[Extract]:
    """Merge a raw table's extracts that are new or have gained rows into `<target>/<dataset>`, and return them.

    Extracts are marked as applied only after the merge. A failure in between reruns the merge, which is idempotent.
    Pass `extracts` when known to avoid scanning the raw table. A new table is bucketed by plate if `buckets` is
    given, and keeps that bucketing for as long as later extracts fit.
    """
    current_table = Table(raw_df.sparkSession, f"{target}/{dataset}")
    extracts = list_landed_extracts(raw_df) if extracts is None else extracts
    if pending := list_pending_extracts(extracts, current_table):
        updates = filter_by_extracts(raw_df, pending)
        if current_table.exists():
            buckets = (
                existing_buckets
                if (existing_buckets := current_table.buckets())
                and existing_buckets.can_take(updates)
                else None
            )
        if dataset == "vehicles":
            merge_vehicles(
                updates,
                current_table,
                Table(raw_df.sparkSession, f"{target}/without_plate"),
                buckets,
            )
        else:
            merge_satellite_rows(updates, current_table, dataset, buckets)
        current_table.annotate(applied_extracts_metadata(extracts))
    return pending
