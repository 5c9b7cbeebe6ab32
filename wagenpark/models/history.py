"""SCD Type 2 history of each vehicle's registration, inspection, insurance and export state.

The history reads the raw table rather than staging, so it can be updated before any model is built.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.functions.keys import surrogate_key
from wagenpark.models.extracts import Extract, full_extract_times
from wagenpark.models.staging import deduplicate_per_extract, staged, drop_null_plates
from wagenpark.operators.versions import NEW, RETURNED, TRANSITIONS, Versioning
from wagenpark.sources.tables import create_small_dataframe
from wagenpark.storage.buckets import Buckets, repartition_by_buckets

VEHICLE_STATE = Versioning(
    key="licence_plate",
    tracked=(
        "current_registration_date",
        "apk_expiry_date",
        "insured_indicator",
        "export_indicator",
    ),
)
# Brand is included for convenience but is not tracked, so a change does not create a new version.
STATE_COLUMNS = ("licence_plate", *VEHICLE_STATE.tracked, "brand")

_REMOVED = "removed"


def parse_vehicle_states(raw_vehicles: DataFrame) -> DataFrame:
    """Parse raw vehicle rows into state observations. Expects at most one row per plate and extract."""
    return raw_vehicles.select(
        *map(staged, STATE_COLUMNS), F.col("_extracted_at").alias("seen_at")
    )


def state_observations(raw_vehicles: DataFrame) -> DataFrame:
    """Return each plate's typed state for every extract it appears in."""
    return parse_vehicle_states(deduplicate_per_extract(raw_vehicles))


def with_version_id(versions: DataFrame) -> DataFrame:
    """Add a `version_id` surrogate key derived from the plate and `valid_from`, so ids are stable across reruns."""
    return versions.withColumn(
        "version_id", surrogate_key(F.col("licence_plate"), F.unix_micros("valid_from"))
    )


def build_vehicle_history(
    raw_vehicles: DataFrame,
    full_extracts: Sequence[datetime],
    buckets: Buckets | None = None,
) -> DataFrame:
    """Build the version history by replaying all extracts. Only full extracts can detect removals from the register."""
    observations = state_observations(
        repartition_by_buckets(drop_null_plates(raw_vehicles), buckets)
    )
    return with_version_id(VEHICLE_STATE.versions(observations, full_extracts))


def run_summary(raw_vehicles: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Return each extract's plate counts by transition type and the number of open versions after it."""

    def build_event(extracted_at: Column, event_type: Column) -> Column:
        return F.struct(extracted_at.alias("_extracted_at"), event_type.alias("event"))

    transition = F.col("transition")
    # A plate's final removal time is repeated on all its rows, so count it on the first row only.
    removed_at = F.when(transition == NEW, F.col("left_at")).otherwise(
        F.col("absent_since")
    )
    events = (
        VEHICLE_STATE.transitions(
            state_observations(raw_vehicles), full_extract_times(extracts)
        )
        .select(
            F.inline(
                F.array(
                    build_event(F.col("seen_at"), transition),
                    build_event(removed_at, F.lit(_REMOVED)),
                )
            )
        )
        .filter("_extracted_at IS NOT NULL")
    )
    # An extract in which no row has a plate produces no events, but must still appear in the summary.
    runs = create_small_dataframe(
        events.sparkSession,
        "_extracted_at timestamp_ltz",
        ([run.extracted_at] for run in extracts),
    )
    counts = {
        event_type: F.count_if(F.col("event") == event_type)
        for event_type in (*TRANSITIONS, _REMOVED)
    }
    net_change = counts[NEW] + counts[RETURNED] - counts[_REMOVED]
    return (
        events.unionByName(runs, allowMissingColumns=True)
        .groupBy("_extracted_at")
        .agg(
            *(
                count.alias(f"{event_type}_plates")
                for event_type, count in counts.items()
            ),
            net_change.alias("open_versions"),
        )
        .withColumn(
            "open_versions",
            F.sum("open_versions").over(Window.orderBy("_extracted_at")),
        )
    )
