"""Raw data audits that pinpoint quality issues before they reach downstream models."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.functions.cleaning import parse_integer, strip_padding, upper_text
from wagenpark.functions.measures import percent
from wagenpark.functions.times import hours_between
from wagenpark.ingest.landing import source_values
from wagenpark.models.powertrain import KNOWN_FUELS
from wagenpark.models.staging import (
    DATASET_COLUMNS,
    PARSERS,
    current_vehicle_rows,
    first_seen_times,
    raw_field,
    stage_fuel,
    staged,
    drop_null_plates,
)
from wagenpark.operators.checks import Check, unique_combination
from wagenpark.operators.joins import filter_by_keys
from wagenpark.quality.suite import (
    FUEL_IS_KNOWN,
    PLAUSIBLE_YEARS,
    RAW_ROW_HAS_PLATE,
    VEHICLE_HAS_REGISTRATION_DATE,
    YEAR_IS_PLAUSIBLE,
)
from wagenpark.sources.schemas import (
    DATASETS,
    ROW_IDENTITY,
    SATELLITES,
    SEQUENCE_FIELDS,
)
from wagenpark.storage.scratch import materialize

_VALUE_CLASSES = {"missing": 0, "blank": 1, "parsed": 2, "lost": 3}


def repeated_plates(raw_vehicles: DataFrame) -> DataFrame:
    """Find duplicate plates within each extract and flag those with conflicting rows.

    Duplicates are detected on the key columns first, so only rows with a duplicate key are compared in full.
    """
    key_cols = ("_extracted_at", "kenteken")
    duplicates = materialize(
        unique_combination(*key_cols)
        .failing_rows(drop_null_plates(raw_vehicles))
        .select(*key_cols)
    )
    row_values = source_values(raw_vehicles)
    return (
        filter_by_keys(raw_vehicles, duplicates)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("row_id").alias("distinct_row_ids"),
            (F.min(row_values) != F.max(row_values)).alias("conflicting"),
        )
    )


def audit_row_caps(
    raw_vehicles: DataFrame, extract_runs: DataFrame, extract_caps: DataFrame
) -> DataFrame:
    """Flag runs whose vehicle row count reached the row cap. The flag is null for runs missing from `extract_caps`.

    A flagged run was truncated. If it was marked as full, the history treats the vehicles it never fetched as deleted.
    """
    counts = (
        raw_vehicles.groupBy("_extracted_at")
        .agg(F.count_distinct("row_id"))
        .toDF("extracted_at", "n")
    )
    caps = extract_caps.withColumn("is_listed", F.lit(True))
    row_count = F.zeroifnull("n")
    reached_cap = F.when(
        F.col("is_listed"), F.coalesce(row_count >= F.col("row_cap"), F.lit(False))
    ).alias("reached_cap")
    return (
        extract_runs.join(caps, "extracted_at", "left")
        .join(counts, "extracted_at", "left")
        .select(
            F.col("extracted_at").alias("_extracted_at"),
            "is_full",
            "row_cap",
            row_count.alias("vehicle_rows"),
            reached_cap,
        )
    )


def find_duplicate_sequences(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate (plate, parsed sequence number) keys within each extract of the raw satellite tables."""
    key_dfs = (
        drop_null_plates(raw_tables[f"raw_{dataset}"]).select(
            F.lit(f"raw_{dataset}").alias("source_table"),
            "_extracted_at",
            staged("licence_plate"),
            parse_integer(F.col(sequence_field)).alias("sequence_number"),
        )
        for dataset, sequence_field in SEQUENCE_FIELDS.items()
    )
    keys = reduce(DataFrame.union, key_dfs)
    return unique_combination(*keys.columns).failing_rows(keys)


def find_null_failures(raw_vehicles: DataFrame) -> DataFrame:
    """Find raw rows with a null plate and current vehicles with a missing or unparseable first registration date."""

    def select_failures(
        model: str, check: Check, df: DataFrame, field: str
    ) -> DataFrame:
        return check.failing_rows(df).select(
            F.lit(model).alias("model"),
            F.lit(check.subject).alias("column_name"),
            F.lit(check.severity).alias("severity"),
            "row_id",
            staged("licence_plate"),
            F.col(field).alias("raw_value"),
        )

    current = current_vehicle_rows(raw_vehicles).select(
        "*", staged(VEHICLE_HAS_REGISTRATION_DATE.subject)
    )
    null_dates = select_failures(
        "stage_vehicles",
        VEHICLE_HAS_REGISTRATION_DATE,
        current,
        raw_field(VEHICLE_HAS_REGISTRATION_DATE.subject),
    )
    return (
        select_failures("raw_vehicles", RAW_ROW_HAS_PLATE, raw_vehicles, "kenteken")
        .distinct()
        .union(null_dates)
    )


def unlisted_fuels(raw_fuel: DataFrame) -> DataFrame:
    """Find staged fuel types that are not in `KNOWN_FUELS`, which the powertrain rules would silently ignore.

    Only plates with an unknown fuel type in at least one extract are staged.
    """
    candidates = materialize(
        raw_fuel.filter(~staged("fuel_type").isin(*KNOWN_FUELS))
        .select("kenteken")
        .distinct()
    )
    return (
        stage_fuel(materialize(filter_by_keys(raw_fuel, candidates)))
        .filter(~F.col("fuel_type").isin(*KNOWN_FUELS))
        .groupBy("fuel_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("licence_plate").alias("plates"),
            F.lit(FUEL_IS_KNOWN.severity).alias("severity"),
        )
    )


def find_implausible_years(raw_vehicles: DataFrame) -> DataFrame:
    """Find raw rows whose first registration year would fail the fact table's range check."""
    year = F.year(staged("first_nl_registration_date")).alias("nl_registration_year")
    years = drop_null_plates(raw_vehicles).select(
        "row_id", staged("licence_plate"), "_extracted_at", year
    )
    violation = F.when(
        F.col("nl_registration_year") < min(PLAUSIBLE_YEARS), "below"
    ).otherwise("above")
    return (
        YEAR_IS_PLAUSIBLE.failing_rows(years)
        .distinct()
        .withColumn("violation", violation)
    )


def key_integrity(raw_vehicles: DataFrame, extract_runs: DataFrame) -> DataFrame:
    """Check that pagination returned exactly one row per plate in each extract. Empty runs are included."""
    counts = raw_vehicles.groupBy("_extracted_at").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
        F.count_if(F.isnull("kenteken")).alias("null_plates"),
        F.count_distinct("kenteken").alias("distinct_plates"),
    )
    return (
        extract_runs.withColumnRenamed("extracted_at", "_extracted_at")
        .join(counts, "_extracted_at", "full")
        .fillna(0)
        .withColumn("intact", F.col("row_count") == F.col("distinct_plates"))
    )


def count_cast_losses(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Count the missing, blank, parsed and unparseable (`lost`) values in each date and numeric field.

    Values are encoded as integer class codes first, so deduplication does not shuffle the raw strings.
    """
    staged_names = {
        source.field: name
        for name, source in DATASET_COLUMNS[dataset].items()
        if source.convert in PARSERS
    }

    def classify_value(field: str) -> Column:
        return (
            F.when(F.isnull(field), _VALUE_CLASSES["missing"])
            .when(F.isnotnull(staged(staged_names[field])), _VALUE_CLASSES["parsed"])
            .when(strip_padding(F.col(field)) == "", _VALUE_CLASSES["blank"])
            .otherwise(_VALUE_CLASSES["lost"])
            .alias(field)
        )

    def count_by_class(field: str) -> Column:
        value_class = F.col(field)
        counts = (
            F.count_if(value_class == code).alias(name)
            for name, code in _VALUE_CLASSES.items()
        )
        return F.struct(
            F.lit(field).alias("column_name"), F.count("*").alias("row_count"), *counts
        )

    return (
        raw_df.select(*ROW_IDENTITY, *map(classify_value, staged_names))
        .distinct()
        .agg(F.array(*map(count_by_class, staged_names)).alias("tallies"))
        .select(F.lit(f"raw_{dataset}").alias("source_table"), F.inline("tallies"))
    )


def plate_variants(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find padded or lowercase plates, which can break the exact-match joins between vehicles and satellites.

    `canonical_in_vehicles` indicates whether the normalized plate also exists as a separate vehicle.
    """
    plate = F.col("kenteken")
    canonical = F.col("canonical_plate")
    is_canonical_vehicle = (plate == canonical) & F.isnotnull("vehicles")
    return (
        first_seen_times(raw_tables)
        .withColumn("canonical_plate", upper_text(plate))
        .filter(canonical.isNotNull())
        .select(
            plate,
            canonical,
            *(F.isnotnull(dataset).alias(f"in_{dataset}") for dataset in DATASETS),
            F.bool_or(is_canonical_vehicle)
            .over(Window.partitionBy(canonical))
            .alias("canonical_in_vehicles"),
        )
        .filter(plate != canonical)
    )


def satellite_delay(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each extract's new plates by whether their fuel and body rows arrived on time, late or never.

    An incremental fact table misses late-arriving rows until the vehicle is ingested again.
    """
    vehicle_ts = F.col("_extracted_at")
    satellite_ts = F.col("followed_at")
    return (
        first_seen_times(raw_tables)
        .withColumnRenamed("vehicles", "_extracted_at")
        .filter(vehicle_ts.isNotNull())
        .unpivot("_extracted_at", SATELLITES, "dataset", "followed_at")
        .groupBy(vehicle_ts, "dataset")
        .agg(
            F.count("*").alias("new_plates"),
            F.count_if(satellite_ts <= vehicle_ts).alias("on_time"),
            F.count_if(satellite_ts > vehicle_ts).alias("late"),
            F.count_if(satellite_ts.isNull()).alias("never"),
            F.max(
                F.when(
                    satellite_ts > vehicle_ts, hours_between(vehicle_ts, satellite_ts)
                )
            ).alias("max_delay_hours"),
        )
    )


def extract_summary(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return summary metrics per extract: row counts by table, fuel fan-out and coverage gaps.

    `multi_fuel_pct` is the percentage of plates with multiple fuel rows, among those with any in the extract. A gap is
    the percentage of its vehicles with no fuel (or body) row so far, since only some extracts reload those tables.
    """
    plate_dfs = (
        raw_tables[f"raw_{dataset}"].select(
            "kenteken", "_extracted_at", F.lit(dataset).alias("dataset")
        )
        for dataset in DATASETS
    )
    cumulative_window = Window.partitionBy("kenteken").orderBy("_extracted_at")
    plate_counts = (
        reduce(DataFrame.union, plate_dfs)
        .groupBy("kenteken", "_extracted_at")
        .agg(
            *(
                F.count_if(F.col("dataset") == dataset).alias(dataset)
                for dataset in DATASETS
            )
        )
        .withColumns(
            {
                f"lacks_{dataset}": F.sum(dataset).over(cumulative_window) == 0
                for dataset in SATELLITES
            }
        )
    )

    def count_plates(condition: Column) -> Column:
        return F.count_if(F.isnotnull("kenteken") & condition)

    is_vehicle = F.col("vehicles") > 0
    fuel_row_count = F.col("fuel")
    return plate_counts.groupBy("_extracted_at").agg(
        F.sum("vehicles").alias("vehicle_rows"),
        F.sum("fuel").alias("fuel_rows"),
        F.sum("body").alias("body_rows"),
        count_plates(is_vehicle).alias("plates"),
        percent(
            count_plates(fuel_row_count > 1), count_plates(fuel_row_count > 0)
        ).alias("multi_fuel_pct"),
        percent(
            count_plates(is_vehicle & F.col("lacks_fuel")), count_plates(is_vehicle)
        ).alias("fuel_gap_pct"),
        percent(
            count_plates(is_vehicle & F.col("lacks_body")), count_plates(is_vehicle)
        ).alias("body_gap_pct"),
    )
