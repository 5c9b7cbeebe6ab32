"""Parsing for the record feed: one sparse JSON object of string fields per vehicle, fuel entry or body entry."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wagenpark.functions.rules import first_match
from wagenpark.settings import FIRST_YEAR
from wagenpark.sources.schemas import SEQUENCE_FIELDS, VEHICLE_FIELDS
from wagenpark.sources.strict_json import object_type, with_parsed_json

PASSENGER_CAR = "Personenauto"
SCOPE_FIELDS = ("voertuigsoort", "datum_eerste_toelating")


def field(name: str) -> Column:
    """Return a field of a parsed record as a string, or null if it is missing."""
    return F.col("fields")[name]


def has_plate() -> Column:
    """Check whether a parsed record has a non-empty licence plate."""
    return F.coalesce(field("kenteken") != "", F.lit(False))


def is_passenger_car() -> Column:
    """Check whether a parsed vehicle record describes a passenger car."""
    return field("voertuigsoort") == PASSENGER_CAR


def in_scope(min_admission_year: int = FIRST_YEAR) -> Column:
    """Check for a passenger car first admitted in or after the given year, comparing the date as a raw string."""
    return is_passenger_car() & (
        field("datum_eerste_toelating") >= f"{min_admission_year:04d}0101"
    )


def sequence_text() -> Column:
    """Return the raw sequence number of a fuel or body record, or null for any other record."""
    return first_match(
        (F.col("dataset") == dataset, field(name))
        for dataset, name in SEQUENCE_FIELDS.items()
    )


def non_null_fields() -> Column:
    """Return the distinct names of the non-null fields. The record must have been parsed with all fields."""
    return F.array_distinct(record_shape())


def record_shape() -> Column:
    """Return a record's shape: its non-null field names in source order. Many records typically share a shape."""
    return F.map_keys(F.map_filter("fields", lambda _, value: value.isNotNull()))


def aggregate_by_shape_and_field(
    parsed_df: DataFrame, group_cols: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Compute the `records` count and `aggs` per group and record shape, then explode to one row per `field`.

    Each shape gets an extra row with a null `field`, so a single aggregation by field also yields the group totals.
    """
    shapes_df = parsed_df.groupBy(*group_cols, record_shape().alias("field")).agg(
        F.count("*").alias("records"), *aggs
    )
    return shapes_df.withColumn(
        "field",
        F.explode(
            F.array_append(F.array_distinct("field"), F.lit(None).cast("string"))
        ),
    )


def parse_records(
    records: DataFrame, field_names: Iterable[str] | None = None
) -> DataFrame:
    """Add a `fields` column with the named payload fields (default: all). It is null for a malformed payload."""
    return with_parsed_json(
        records, "fields", F.col("payload"), object_type(field_names)
    )


def parse_valid_records(
    records: DataFrame,
    datasets: Sequence[str],
    field_names: Iterable[str] | None = None,
) -> DataFrame:
    """Parse the records of the given datasets, dropping those whose payload is not exactly one JSON object."""
    parsed_df = parse_records(
        records.filter(F.col("dataset").isin(*datasets)), field_names
    )
    return parsed_df.filter("fields IS NOT NULL").drop("payload")


def vehicles_in_scope(
    records: DataFrame,
    field_names: Iterable[str] | None = None,
    min_admission_year: int = FIRST_YEAR,
) -> DataFrame:
    """Parse the vehicle records and keep those in scope for extraction."""
    required_fields = None if field_names is None else (*field_names, *SCOPE_FIELDS)
    return parse_valid_records(records, ["vehicles"], required_fields).filter(
        in_scope(min_admission_year)
    )


def read_vehicle_records(
    records: DataFrame, observation: Observation | str = "vehicle_payloads"
) -> DataFrame:
    """Return the valid vehicle records with all declared string columns, including those absent from every record.

    Malformed payloads never fail the job. The observed metrics `records` and `unreadable` are counted in the
    same pass: pass an `Observation` to retrieve them, or collect them with a query listener.
    """
    return (
        parse_records(records.filter("dataset = 'vehicles'"), VEHICLE_FIELDS)
        .observe(
            observation,
            F.count("*").alias("records"),
            F.count_if(F.isnull("fields")).alias("unreadable"),
        )
        .filter("fields IS NOT NULL")
        .select("record_id", "fields.*")
    )
