"""Incrementally update the vehicle history table with extracts that have not been applied yet."""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame

from wagenpark.models.extracts import (
    Extract,
    list_applied_extracts,
    applied_extracts_metadata,
    full_extract_times,
    list_landed_extracts,
    filter_by_extracts,
    list_pending_extracts,
)
from wagenpark.models.history import (
    VEHICLE_STATE,
    state_observations,
    build_vehicle_history,
    with_version_id,
)
from wagenpark.models.staging import staged
from wagenpark.operators.checks import enforce
from wagenpark.operators.incremental import key_filter
from wagenpark.operators.joins import upsert_rows
from wagenpark.operators.versions import rewind_history
from wagenpark.quality.suite import MODEL_CHECKS
from wagenpark.storage.buckets import choose_balanced_buckets
from wagenpark.storage.scratch import materialize
from wagenpark.storage.table import Table, all_keys

_VERSION_KEY = ["version_id"]
_audit = partial(enforce, checks=MODEL_CHECKS["vehicle_state_snapshot"])


def update_snapshot(
    raw_vehicles_df: DataFrame, extract_runs_df: DataFrame, history_table: Table
) -> list[Extract]:
    """Scan the raw table to discover its extracts, then apply them with `apply_extracts`."""
    return apply_extracts(
        raw_vehicles_df,
        list_landed_extracts(raw_vehicles_df, extract_runs_df),
        history_table,
    )


def apply_extracts(
    raw_vehicles_df: DataFrame, extracts: list[Extract], history_table: Table
) -> list[Extract]:
    """Apply the pending extracts and return them. If there are none, the table is left unchanged.

    Applied extracts are tracked in the table metadata. Newer extracts write only the versions they open or close.
    If rows for an earlier extract arrive late, the history is rolled back to that extract and replayed from there.
    """
    if not history_table.exists():
        versions_df = build_vehicle_history(
            raw_vehicles_df,
            full_extract_times(extracts),
            choose_balanced_buckets([raw_vehicles_df], "kenteken"),
        )
        history_table.replace(versions_df, applied_extracts_metadata(extracts), _audit)
        return extracts
    if not (unapplied := list_pending_extracts(extracts, history_table)):
        return []

    start = unapplied[0].extracted_at
    applied = list_applied_extracts(history_table)
    pending = [extract for extract in extracts if extract.extracted_at >= start]
    retained = [extract for extract in applied if extract.extracted_at < start]
    replay_times = {
        extract.extracted_at for extract in applied if extract.extracted_at >= start
    }
    if missing := replay_times - {extract.extracted_at for extract in pending}:
        raise ValueError(
            f"replaying from {start} needs the raw rows of the extract of {min(missing)}"
        )

    pending_df = filter_by_extracts(raw_vehicles_df, pending)
    full_load_times = full_extract_times(pending)
    metadata = applied_extracts_metadata(retained + pending)
    # Incremental extracts never close versions of absent plates, so only their own plates' versions are shuffled.
    filter_context = (
        nullcontext(all_keys)
        if full_load_times
        else key_filter(pending_df, staged("licence_plate"))
    )
    with filter_context as plate_filter:
        prior_history_df = rewind_history(history_table.read(plate_filter), start)
        changed_df = with_version_id(
            VEHICLE_STATE.advance(
                prior_history_df, state_observations(pending_df), full_load_times
            )
        )
        if replay_times:
            history_table.replace(
                upsert_rows(
                    rewind_history(history_table.read(), start),
                    materialize(changed_df),
                    _VERSION_KEY,
                ),
                metadata,
                _audit,
            )
        else:
            history_table.upsert(changed_df, _VERSION_KEY, metadata, _audit)
    return pending
