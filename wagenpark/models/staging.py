"""Staging: select the current raw rows, then parse, clean and rename their columns.

Deduplication runs first, so superseded rows are never parsed.
"""

from collections.abc import Callable, Mapping
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.cleaning import (
    clean_text,
    lower_text,
    parse_date,
    parse_decimal,
    parse_integer,
    sentence_text,
    upper_text,
)
from wagenpark.operators.joins import sort_merge_join
from wagenpark.operators.latest import first_per_key, keep_latest_delivery
from wagenpark.sources.schemas import DATASETS, SEQUENCE_FIELDS
from wagenpark.storage.buckets import Buckets, repartition_by_buckets

parse_price = partial(parse_decimal, precision=12, scale=2)
parse_measurement = partial(parse_decimal, precision=10, scale=2)
PARSERS = (parse_date, parse_integer, parse_price, parse_measurement)


class ColumnMapping(NamedTuple):
    """The raw source field and conversion function for a staged column."""

    field: str
    convert: Callable[[Column], Column]


VEHICLE_COLUMNS = {
    "vehicle_type": ColumnMapping("voertuigsoort", clean_text),
    "brand": ColumnMapping("merk", upper_text),
    "trade_name": ColumnMapping("handelsbenaming", clean_text),
    "body_configuration": ColumnMapping("inrichting", lower_text),
    "primary_colour": ColumnMapping("eerste_kleur", upper_text),
    "first_admission_date": ColumnMapping("datum_eerste_toelating", parse_date),
    "first_nl_registration_date": ColumnMapping(
        "datum_eerste_tenaamstelling_in_nederland", parse_date
    ),
    "current_registration_date": ColumnMapping("datum_tenaamstelling", parse_date),
    "apk_expiry_date": ColumnMapping("vervaldatum_apk", parse_date),
    "catalogue_price_eur": ColumnMapping("catalogusprijs", parse_price),
    "kerb_weight_kg": ColumnMapping("massa_ledig_voertuig", parse_integer),
    "seat_count": ColumnMapping("aantal_zitplaatsen", parse_integer),
    "cylinder_count": ColumnMapping("aantal_cilinders", parse_integer),
    "engine_displacement_cc": ColumnMapping("cilinderinhoud", parse_integer),
    "export_indicator": ColumnMapping("export_indicator", upper_text),
    "insured_indicator": ColumnMapping("wam_verzekerd", upper_text),
}
FUEL_COLUMNS = {
    "fuel_sequence": ColumnMapping("brandstof_volgnummer", parse_integer),
    "fuel_type": ColumnMapping("brandstof_omschrijving", sentence_text),
    "co2_combined_gkm": ColumnMapping("co2_uitstoot_gecombineerd", parse_integer),
    "co2_weighted_gkm": ColumnMapping("co2_uitstoot_gewogen", parse_integer),
    "net_max_power_kw": ColumnMapping("nettomaximumvermogen", parse_measurement),
    "range_km": ColumnMapping("actieradius", parse_integer),
    "electric_range_km": ColumnMapping("actieradius_extern_oplaadbaar", parse_integer),
    "declared_max_speed_kmh": ColumnMapping(
        "opgegeven_maximum_snelheid", parse_measurement
    ),
    "emission_code": ColumnMapping("emissiecode_omschrijving", clean_text),
    "euro_emission_standard": ColumnMapping("uitlaatemissieniveau", clean_text),
    "hybrid_class": ColumnMapping("klasse_hybride_elektrisch_voertuig", clean_text),
}
BODY_COLUMNS = {
    "body_sequence": ColumnMapping("carrosserie_volgnummer", parse_integer),
    "body_type": ColumnMapping("type_carrosserie_europese_omschrijving", clean_text),
    "body_type_code": ColumnMapping("carrosserietype", clean_text),
}
DATASET_COLUMNS = {
    "vehicles": VEHICLE_COLUMNS,
    "fuel": FUEL_COLUMNS,
    "body": BODY_COLUMNS,
}

# The plate is the join key between the tables, so it is passed through unchanged.
_PLATE_COLUMN = {"licence_plate": ColumnMapping("kenteken", lambda plate: plate)}
_ALL_COLUMNS = _PLATE_COLUMN | VEHICLE_COLUMNS | FUEL_COLUMNS | BODY_COLUMNS


def raw_field(column: str) -> str:
    """Return the raw field name for a staged column."""
    return _ALL_COLUMNS[column].field


@cache
def staged(column: str) -> Column:
    """Return the aliased expression that derives a staged column from its raw field."""
    field, convert = _ALL_COLUMNS[column]
    return convert(F.col(field)).alias(column)


def latest_first_order() -> list[Column]:
    """Return the sort order for a plate's raw rows: extract time, then `row_id`, both descending."""
    return [F.desc("_extracted_at"), F.desc("row_id")]


def has_fuel_description() -> Column:
    """Check whether a raw fuel row has a non-null description, even a blank one. Staging drops the other rows."""
    return F.isnotnull(raw_field("fuel_type"))


def has_registration_date() -> Column:
    """Check whether a raw vehicle row has a parseable first registration date."""
    return F.isnotnull(staged("first_nl_registration_date"))


def drop_null_plates(raw: DataFrame) -> DataFrame:
    """Drop raw rows with a null plate. Empty strings are kept."""
    return raw.filter("kenteken IS NOT NULL")


def registered_plates(raw_vehicles: DataFrame) -> DataFrame:
    """Return every distinct plate ever ingested, without the cost of selecting its latest row."""
    return drop_null_plates(raw_vehicles).select(staged("licence_plate")).distinct()


def first_seen_times(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return every plate in the three raw tables, with its first extract time per dataset (null if absent)."""
    extract_time_dfs = (
        drop_null_plates(raw[f"raw_{dataset}"]).select(
            "kenteken", F.col("_extracted_at").alias(dataset)
        )
        for dataset in DATASETS
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), extract_time_dfs
    )
    return unioned.groupBy("kenteken").agg(
        *(F.min(dataset).alias(dataset) for dataset in DATASETS)
    )


def with_landed_flag(
    vehicles: DataFrame, raw_rows: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the vehicle's plate appears in `raw_rows`."""
    landed_plates = registered_plates(raw_rows).withColumn(flag_col, F.lit(True))
    return sort_merge_join(vehicles, landed_plates, "licence_plate").fillna(
        {flag_col: False}
    )


def staged_buckets(buckets: Buckets | None) -> Buckets | None:
    """Convert a raw table's bucket spec to its staged equivalent."""
    return buckets and Buckets("licence_plate", buckets.count)


def current_vehicle_rows(
    raw_vehicles: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    """Keep each plate's latest raw row, unchanged. With `buckets`, a task sorts one bucket, not its whole input split."""
    return first_per_key(
        repartition_by_buckets(drop_null_plates(raw_vehicles), buckets),
        ["kenteken"],
        latest_first_order(),
    )


def current_entry_rows(
    raw: DataFrame, dataset: str, buckets: Buckets | None = None
) -> DataFrame:
    """Keep the fuel or body rows from each plate's latest extract, so entries deleted at the source are dropped."""
    return keep_latest_delivery(
        drop_null_plates(raw),
        "kenteken",
        SEQUENCE_FIELDS[dataset],
        "_extracted_at",
        "row_id",
        buckets,
    )


def deduplicate_per_extract(raw: DataFrame, *entry_cols: str) -> DataFrame:
    """Keep the last ingested row per plate, extract and any `entry_cols`."""
    return first_per_key(
        drop_null_plates(raw),
        ["kenteken", "_extracted_at", *entry_cols],
        [F.desc("row_id")],
    )


def stage_vehicles(
    raw_vehicles: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    """Return one parsed row per plate. Invalid values become null and the row is kept."""
    return stage_current_rows(current_vehicle_rows(raw_vehicles, buckets), "vehicles")


def stage_fuel(raw_fuel: DataFrame, buckets: Buckets | None = None) -> DataFrame:
    """Return one parsed row per plate and current fuel entry, dropping entries without a description."""
    return stage_current_rows(current_entry_rows(raw_fuel, "fuel", buckets), "fuel")


def stage_body(raw_body: DataFrame, buckets: Buckets | None = None) -> DataFrame:
    """Return one parsed row per plate and current body entry."""
    return stage_current_rows(current_entry_rows(raw_body, "body", buckets), "body")


def stage_current_rows(current: DataFrame, dataset: str) -> DataFrame:
    """Stage raw data already deduplicated to each plate's current rows. Requires no shuffle."""
    parsed = parse_raw_rows(
        current.filter(has_fuel_description()) if dataset == "fuel" else current,
        dataset,
    )
    return parsed.drop("row_id") if dataset == "vehicles" else parsed


def parse_raw_rows(raw: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's raw rows into staged columns, keeping `row_id` and `_extracted_at`."""
    return raw.select(
        "row_id",
        staged("licence_plate"),
        *map(staged, DATASET_COLUMNS[dataset]),
        "_extracted_at",
    )
