"""The enriched vehicle table (one wide row per vehicle) and the registration fact table derived from it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.keys import surrogate_key
from wagenpark.models.powertrain import (
    fuel_by_vehicle,
    fuel_timeline,
    with_default_class,
    with_fuels,
)
from wagenpark.models.staging import (
    BODY_COLUMNS,
    has_registration_date,
    latest_first_order,
    deduplicate_per_extract,
    stage_fuel,
    stage_vehicles,
    staged_buckets,
    parse_raw_rows,
    drop_null_plates,
)
from wagenpark.operators.joins import join_as_of, sort_merge_join
from wagenpark.operators.latest import first_per_key
from wagenpark.storage.buckets import Buckets, repartition_by_buckets

# A vehicle first registered domestically more than this many days after first admission is a used import.
IMPORT_LAG_DAYS = 60

# The register's yes/no values, as normalized by staging.
YES, NO = "JA", "NEE"

# The columns of the two published tables, in output order.
ENRICHED_COLUMNS = (
    "licence_plate",
    "vehicle_type",
    "brand",
    "trade_name",
    "body_type",
    "body_type_code",
    "body_configuration",
    "primary_colour",
    "first_admission_date",
    "first_nl_registration_date",
    "current_registration_date",
    "apk_expiry_date",
    "nl_registration_year",
    "admission_year",
    "catalogue_price_eur",
    "kerb_weight_kg",
    "seat_count",
    "cylinder_count",
    "engine_displacement_cc",
    "powertrain_class",
    "fuel_combination",
    "distinct_fuel_count",
    "co2_combined_gkm",
    "co2_weighted_gkm",
    "net_max_power_kw",
    "electric_range_km",
    "euro_emission_standard",
    "hybrid_class",
    "is_import",
    "apk_expired",
    "is_exported",
    "_extracted_at",
)
FACT_COLUMNS = (
    "vehicle_sk",
    "licence_plate",
    "brand",
    "trade_name",
    "vehicle_type",
    "body_type",
    "powertrain_class",
    "fuel_combination",
    "first_admission_date",
    "first_nl_registration_date",
    "current_registration_date",
    "nl_registration_year",
    "nl_registration_month",
    "catalogue_price_eur",
    "co2_combined_gkm",
    "net_max_power_kw",
    "electric_range_km",
    "kerb_weight_kg",
    "engine_displacement_cc",
    "is_import",
    "is_exported",
    "apk_expired",
    "apk_expiry_date",
    "vehicle_age_years",
    "_extracted_at",
)


def registration_lag_days() -> Column:
    """Count the days from a vehicle's first admission anywhere to its first domestic registration."""
    return F.datediff("first_nl_registration_date", "first_admission_date")


def inspection_expired(as_of: date) -> Column:
    """Check whether a vehicle's inspection expired before `as_of`. It is still valid on the expiry date."""
    return F.col("apk_expiry_date") < as_of


def body_entries(raw_body: DataFrame) -> DataFrame:
    """Parse the body rows of all extracts. Selecting the primary entry from these saves a shuffle over staging first."""
    return parse_raw_rows(drop_null_plates(raw_body), "body")


def primary_body(entries: DataFrame) -> DataFrame:
    """Select the entry with the lowest sequence number from each plate's latest extract."""
    primary = first_per_key(
        entries, ["licence_plate"], [F.desc("_extracted_at"), *_primary_body_order()]
    )
    return primary.select("licence_plate", *BODY_COLUMNS)


def body_timeline(raw_body: DataFrame) -> DataFrame:
    """Select the primary body entry per plate and extract."""
    return first_per_key(
        body_entries(raw_body),
        ["licence_plate", "_extracted_at"],
        _primary_body_order(),
    ).drop("row_id")


def with_years_and_flags(vehicles: DataFrame, as_of: date) -> DataFrame:
    """Derive years and flags from staged columns. A flag is null, not false, where its input is missing."""
    return vehicles.withColumns(
        {
            "nl_registration_year": F.year("first_nl_registration_date"),
            "admission_year": F.year("first_admission_date"),
            "is_import": registration_lag_days() > IMPORT_LAG_DAYS,
            "apk_expired": inspection_expired(as_of),
            "is_exported": F.col("export_indicator") == YES,
        }
    )


def vehicle_enriched(
    vehicles: DataFrame, fuels: DataFrame, bodies: DataFrame, as_of: date
) -> DataFrame:
    """Join staged vehicles to their aggregated fuels and primary body, without dropping or duplicating rows."""
    joined = sort_merge_join(with_fuels(vehicles, fuels), bodies, "licence_plate")
    return with_years_and_flags(joined, as_of).select(*ENRICHED_COLUMNS)


def registrations(vehicles: DataFrame, as_of: date) -> DataFrame:
    """Keep vehicles with a first registration date, and add their surrogate key, month and age in calendar years."""
    return vehicles.filter("first_nl_registration_date IS NOT NULL").withColumns(
        {
            "vehicle_sk": surrogate_key(F.col("licence_plate")),
            "nl_registration_month": F.trunc("first_nl_registration_date", "month"),
            "vehicle_age_years": as_of.year - F.col("nl_registration_year"),
        }
    )


def registration_fact(enriched: DataFrame, as_of: date) -> DataFrame:
    """Build the central fact table: one row per vehicle with a first registration date."""
    return registrations(enriched, as_of).select(*FACT_COLUMNS)


def build_full_refresh_facts(
    raw_vehicles: DataFrame,
    raw_fuel: DataFrame,
    raw_body: DataFrame,
    as_of: date,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Build the fact table for a full refresh, directly from the raw tables."""
    fuels = fuel_by_vehicle(stage_fuel(raw_fuel, buckets))
    bodies = primary_body(
        repartition_by_buckets(body_entries(raw_body), staged_buckets(buckets))
    )
    return registration_fact(
        vehicle_enriched(stage_vehicles(raw_vehicles, buckets), fuels, bodies, as_of),
        as_of,
    )


def replay_incremental_facts(
    raw_vehicles: DataFrame, raw_fuel: DataFrame, raw_body: DataFrame, as_of: date
) -> DataFrame:
    """Return the fact rows that would result from upserting each extract of `raw_vehicles` on arrival.

    Each upsert writes the vehicles that have a registration date, with the fuel and body data known at the time.
    This equals an as-of join on each plate's latest such row, so any backlog can be processed in a single pass.
    """
    latest_dated_rows = first_per_key(
        deduplicate_per_extract(raw_vehicles).filter(has_registration_date()),
        ["kenteken"],
        latest_first_order(),
    )
    vehicles = parse_raw_rows(latest_dated_rows, "vehicles")
    for timeline in (fuel_timeline(raw_fuel), body_timeline(raw_body)):
        vehicles = join_as_of(vehicles, timeline, "licence_plate", "_extracted_at")
    return registration_fact(
        with_years_and_flags(with_default_class(vehicles), as_of), as_of
    )


def _primary_body_order() -> list[Column]:
    return [F.asc_nulls_last("body_sequence"), F.desc("row_id")]
