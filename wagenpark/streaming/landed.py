"""Streams over landed raw rows. Each micro-batch rewrites only its own plates and tolerates out-of-order rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagenpark.models.history import STATE_COLUMNS, VEHICLE_STATE, parse_vehicle_states
from wagenpark.models.powertrain import powertrain_class, with_fuels
from wagenpark.models.staging import (
    current_entry_rows,
    current_vehicle_rows,
    has_registration_date,
    has_fuel_description,
    latest_first_order,
    raw_field,
    deduplicate_per_extract,
    staged,
    parse_raw_rows,
    drop_null_plates,
)
from wagenpark.models.vehicles import FACT_COLUMNS, registrations, with_years_and_flags
from wagenpark.operators.incremental import key_filter
from wagenpark.operators.joins import sort_merge_join
from wagenpark.operators.latest import first_per_key
from wagenpark.sources.schemas import VEHICLE_FIELDS
from wagenpark.storage.scratch import materialized
from wagenpark.storage.table import Table
from wagenpark.streaming.batches import MicroBatch, start_foreach_batch


def upsert_fact(
    raw_vehicles: DataFrame,
    fuels: DataFrame,
    bodies: DataFrame,
    as_of: date,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each plate's latest dated row into `<target>/fact`, enriched with stored fuels and primary bodies.

    The table also stores `row_id` to break ties between rows from the same extract across batches.
    """
    dated = (
        drop_null_plates(raw_vehicles)
        .filter(has_registration_date())
        .select("row_id", *VEHICLE_FIELDS, "_extracted_at")
    )

    def build_fact_rows(
        rows: DataFrame, fuels_df: DataFrame, bodies_df: DataFrame
    ) -> DataFrame:
        vehicles = parse_raw_rows(current_vehicle_rows(rows), "vehicles")
        joined = sort_merge_join(
            with_fuels(vehicles, fuels_df), bodies_df, "licence_plate"
        )
        return registrations(with_years_and_flags(joined, as_of), as_of).select(
            *FACT_COLUMNS, "row_id"
        )

    def upsert_batch(batch: MicroBatch) -> None:
        fact = batch.table("fact")
        if not fact.exists():
            fact.upsert(
                build_fact_rows(batch.rows, fuels, bodies),
                ["licence_plate"],
                batch.notes,
            )
        elif batch.is_new_to(fact):
            with key_filter(batch.rows, staged("licence_plate")) as plate_filter:
                candidates = fact.read(plate_filter).unionByName(
                    build_fact_rows(
                        batch.rows, plate_filter(fuels), plate_filter(bodies)
                    )
                )
                fact.upsert(
                    first_per_key(candidates, ["licence_plate"], latest_first_order()),
                    ["licence_plate"],
                    batch.notes,
                )

    return start_foreach_batch(dated, target, upsert_batch, every)


def keep_history(
    raw_vehicles: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain SCD type 2 vehicle history in `<target>/history`, handling late-arriving rows from older extracts.

    A late row can split a version, and the start of the second half can only be derived from observations
    that showed no change when they arrived. `<target>/sightings` therefore stores one row per plate and
    extract, from which history is rebuilt for the plates in each batch.
    """
    source_df = drop_null_plates(raw_vehicles).select(
        "row_id", *map(raw_field, STATE_COLUMNS), "_extracted_at"
    )

    def update_history(batch: MicroBatch) -> None:
        history = batch.table("history")
        sightings = batch.table("sightings")
        if not batch.is_new_to(sightings):
            return
        with _read_state_for_batch(batch, sightings) as previous_state:
            staged_part = sightings.stage(
                deduplicate_per_extract(previous_state.union(batch.rows))
            )
        if batch.is_new_to(history):
            versions = VEHICLE_STATE.versions(
                parse_vehicle_states(sightings.read_part(staged_part))
            )
            history.upsert(versions, ["licence_plate"], batch.notes)
        sightings.upsert(staged_part, ["kenteken"], batch.notes)

    return start_foreach_batch(source_df, target, update_history, every)


def count_powertrains(
    raw_fuel: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain plate and fuel row counts per powertrain class in `<target>/counts`.

    `<target>/entries` stores each plate's current fuel entries. Each batch subtracts its plates' previous
    contributions and adds their updated ones, which avoids recounting the rest of the fleet.
    """
    fields = map(raw_field, ("licence_plate", "fuel_sequence", "fuel_type"))
    source_df = drop_null_plates(raw_fuel).select("row_id", *fields, "_extracted_at")

    def update_counts(batch: MicroBatch) -> None:
        counts = batch.table("counts")
        entries = batch.table("entries")
        if not batch.is_new_to(entries):
            return
        with _read_state_for_batch(batch, entries) as previous_state:
            staged_part = entries.stage(
                current_entry_rows(previous_state.union(batch.rows), "fuel")
            )
            # The entries are committed last, so a retried batch still reads their pre-batch state.
            if batch.is_new_to(counts):
                contributions = _class_count_deltas(
                    entries.read_part(staged_part), sign=1
                ).union(_class_count_deltas(previous_state, sign=-1))
                if counts.exists():
                    contributions = contributions.union(counts.read())
                totals = (F.sum(name).alias(name) for name in ("plates", "fuel_rows"))
                counts.replace(
                    contributions.groupBy("powertrain_class")
                    .agg(*totals)
                    .filter("plates > 0"),
                    batch.notes,
                )
        entries.upsert(staged_part, ["kenteken"], batch.notes)

    return start_foreach_batch(source_df, target, update_counts, every)


@contextmanager
def _read_state_for_batch(batch: MicroBatch, state: Table) -> Iterator[DataFrame]:
    """Yield the raw rows stored in the state table for the plates in the batch."""
    if not state.exists():
        yield batch.rows.limit(0)
        return
    with key_filter(batch.rows, "kenteken") as plate_filter, materialized(
        state.read(plate_filter)
    ) as rows:
        yield rows


def _class_count_deltas(entries: DataFrame, sign: int) -> DataFrame:
    """Return each plate's count deltas for its powertrain class: `sign=1` adds and `sign=-1` subtracts."""
    return (
        entries.filter(has_fuel_description())
        .select(staged("licence_plate"), staged("fuel_type"))
        .groupBy("licence_plate")
        .agg(
            powertrain_class(),
            F.lit(sign).cast("bigint").alias("plates"),
            (sign * F.count("*")).alias("fuel_rows"),
        )
        .drop("licence_plate")
    )
