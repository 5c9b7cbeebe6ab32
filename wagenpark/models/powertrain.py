"""Powertrain classification. Fuel rows are aggregated per plate, so joins cannot double-count hybrids."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.models.staging import (
    has_fuel_description,
    deduplicate_per_extract,
    staged,
)
from wagenpark.operators.joins import sort_merge_join
from wagenpark.sources.schemas import SEQUENCE_FIELDS

# The register's fuel names, as normalized by staging.
ELECTRICITY = "Elektriciteit"
HYDROGEN = "Waterstof"
COMBUSTION_FUELS = ("Benzine", "Diesel", "Lpg", "Cng", "Alcohol")
KNOWN_FUELS = (ELECTRICITY, HYDROGEN, *COMBUSTION_FUELS)

# The powertrain classes: battery-electric, hybrid, fuel-cell, combustion and unknown.
POWERTRAIN_CLASSES = BEV, HYBRID, FCEV, ICE, UNKNOWN = (
    "BEV",
    "Hybrid / PHEV",
    "FCEV",
    "ICE",
    "Unknown",
)

# Each column is aggregated independently, with max over a plate's fuel rows.
_MAX_AGG_COLUMNS = (
    "co2_combined_gkm",
    "co2_weighted_gkm",
    "net_max_power_kw",
    "electric_range_km",
    "range_km",
    "euro_emission_standard",
    "hybrid_class",
)


def is_bev() -> Column:
    """Check whether a classified vehicle is battery-electric."""
    return F.col("powertrain_class") == BEV


def has_any_fuel(*fuels: str) -> Column:
    """Return an aggregate that is true if a plate has any of `fuels`; null if all its fuel types are null."""
    return F.bool_or(F.col("fuel_type").isin(*fuels))


def powertrain_class() -> Column:
    """Return an aggregate that derives the powertrain class from a plate's staged fuel rows."""
    has_electric = has_any_fuel(ELECTRICITY)
    has_combustion = has_any_fuel(*COMBUSTION_FUELS)
    # Check hydrogen first, because a fuel-cell car also has an electric entry.
    return (
        F.when(has_any_fuel(HYDROGEN), FCEV)
        .when(has_electric & has_combustion, HYBRID)
        .when(has_electric, BEV)
        .when(has_combustion, ICE)
        .otherwise(UNKNOWN)
        .alias("powertrain_class")
    )


def fuel_by_vehicle(staged_fuel: DataFrame, *also_by: str) -> DataFrame:
    """Aggregate staged fuel rows per plate and classify the powertrain. Uses map-side partial aggregation."""
    return staged_fuel.groupBy("licence_plate", *also_by).agg(*_fuel_aggregates())


@cache
def _fuel_aggregates() -> tuple[Column, ...]:
    fuels = F.collect_set("fuel_type")
    return (
        F.nullif(F.array_join(F.sort_array(fuels), "+"), F.lit("")).alias(
            "fuel_combination"
        ),
        F.nullifzero(F.size(fuels)).cast("bigint").alias("distinct_fuel_count"),
        F.count("*").alias("fuel_row_count"),
        *(F.max(column).alias(column) for column in _MAX_AGG_COLUMNS),
        has_any_fuel(ELECTRICITY).alias("has_electric"),
        has_any_fuel(*COMBUSTION_FUELS).alias("has_combustion"),
        powertrain_class(),
    )


def fuel_timeline(raw_fuel: DataFrame) -> DataFrame:
    """Aggregate fuel rows per plate and extract.

    An extract whose entries all lack a description still produces a row, of unknown class, which supersedes
    the previous state.
    """
    has_description = has_fuel_description()
    value_cols = (
        F.when(has_description, staged(column)).alias(column)
        for column in _MAX_AGG_COLUMNS
    )
    entries = deduplicate_per_extract(raw_fuel, SEQUENCE_FIELDS["fuel"]).select(
        staged("licence_plate"), "_extracted_at", staged("fuel_type"), *value_cols
    )
    return fuel_by_vehicle(entries, "_extracted_at").drop("fuel_row_count")


def with_fuels(vehicles: DataFrame, fuels: DataFrame) -> DataFrame:
    """Left-join the aggregated fuel data to each vehicle."""
    return with_default_class(sort_merge_join(vehicles, fuels, "licence_plate"))


def with_default_class(vehicles: DataFrame) -> DataFrame:
    """Default the powertrain class to unknown for vehicles with no matching fuel rows."""
    return vehicles.fillna({"powertrain_class": UNKNOWN})


def find_reclassifications(raw_fuel: DataFrame) -> DataFrame:
    """Return a row for each change in a plate's fuel combination between its consecutive extracts."""
    plate_window = Window.partitionBy("licence_plate").orderBy("_extracted_at")
    return (
        fuel_timeline(raw_fuel)
        .select(
            "licence_plate",
            F.col("_extracted_at").alias("changed_at"),
            F.lag("fuel_combination").over(plate_window).alias("old_combination"),
            F.col("fuel_combination").alias("new_combination"),
            F.lag("powertrain_class").over(plate_window).alias("old_class"),
            F.col("powertrain_class").alias("new_class"),
        )
        .filter(
            "old_class IS NOT NULL AND old_combination IS DISTINCT FROM new_combination"
        )
    )
