"""Quality gate that validates each landed extract independently and publishes or quarantines it as a whole."""

from datetime import UTC
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.measures import sum_or_zero
from wagenpark.models.extracts import (
    Extract,
    list_applied_extracts,
    applied_extracts_metadata,
    list_landed_extracts,
    filter_by_extracts,
)
from wagenpark.models.powertrain import KNOWN_FUELS
from wagenpark.models.staging import has_registration_date, has_fuel_description, staged
from wagenpark.operators.checks import ERROR, PASS, WARN
from wagenpark.parallel import run_concurrently
from wagenpark.storage.table import Table

ERROR_COUNTS = ("null_plates", "repeated_plates", "repeated_fuel_keys")
WARNING_COUNTS = ("undated_vehicles", "unlisted_fuels")


def validate_extracts(raw_vehicles: DataFrame, raw_fuel: DataFrame) -> DataFrame:
    """Count rows, errors and warnings per extract, and assign the most severe applicable status."""
    has_plate = F.isnotnull("kenteken")
    plate_counts = raw_vehicles.groupBy("_extracted_at", "kenteken").agg(
        F.count("*").alias("landed_rows"),
        F.count_if(~has_plate).alias("null_plates"),
        (F.count("kenteken") > 1).cast("int").alias("repeated_plates"),
        F.count_if(has_plate & ~has_registration_date()).alias("undated_vehicles"),
    )
    has_plate_and_fuel = has_plate & has_fuel_description()
    fuel_key_counts = raw_fuel.groupBy(
        "_extracted_at", "kenteken", staged("fuel_sequence")
    ).agg(
        F.count("*").alias("landed_rows"),
        (F.count_if(has_plate_and_fuel) > 1).cast("int").alias("repeated_fuel_keys"),
        F.count_if(has_plate_and_fuel & ~staged("fuel_type").isin(*KNOWN_FUELS)).alias(
            "unlisted_fuels"
        ),
    )
    status = (
        F.when(F.greatest(*ERROR_COUNTS) > 0, ERROR)
        .when(F.greatest(*WARNING_COUNTS) > 0, WARN)
        .otherwise(PASS)
    )
    return (
        plate_counts.unionByName(fuel_key_counts, allowMissingColumns=True)
        .groupBy("_extracted_at")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("landed_rows", *ERROR_COUNTS, *WARNING_COUNTS)
            )
        )
        .withColumn("status", status)
    )


def run_quality_gate(
    raw_vehicles: DataFrame, raw_fuel: DataFrame, output_dir: str
) -> DataFrame:
    """Route each extract to `<output_dir>/published` or `<output_dir>/quarantine`; return the validation results."""
    spark = raw_vehicles.sparkSession
    results = _update_validation_results(
        raw_vehicles, raw_fuel, Table(spark, f"{output_dir}/verdicts")
    )
    destinations = {"published": set(), "quarantine": set()}
    for ts, row_count, status in results.select(
        "_extracted_at", "landed_rows", "status"
    ).collect():
        destinations["quarantine" if status == ERROR else "published"].add(
            Extract(ts.astimezone(UTC), row_count)
        )
    run_concurrently(
        spark,
        [
            partial(
                _sync_extracts,
                Table(spark, f"{output_dir}/{destination}/{dataset}"),
                raw_df,
                extracts,
            )
            for destination, extracts in destinations.items()
            for dataset, raw_df in (("vehicles", raw_vehicles), ("fuel", raw_fuel))
        ],
    )
    return results


def _update_validation_results(
    raw_vehicles: DataFrame, raw_fuel: DataFrame, results_table: Table
) -> DataFrame:
    """Upsert one validation result per extract. Revalidate an extract only if late-arriving pages changed it."""
    if not results_table.exists():
        return results_table.replace(validate_extracts(raw_vehicles, raw_fuel))
    existing = results_table.read()
    validated = {
        Extract(ts.astimezone(UTC), n)
        for ts, n in existing.select("_extracted_at", "landed_rows").collect()
    }
    landed = list_landed_extracts(
        raw_vehicles.select("_extracted_at").union(raw_fuel.select("_extracted_at"))
    )
    if not (pending := set(landed) - validated):
        return existing
    new_results = validate_extracts(
        filter_by_extracts(raw_vehicles, pending), filter_by_extracts(raw_fuel, pending)
    )
    results_table.upsert(new_results, ["_extracted_at"])
    return results_table.read()


def _sync_extracts(table: Table, raw: DataFrame, extracts: set[Extract]) -> None:
    """Sync a table so that it contains exactly the given extracts.

    This usually only appends new extracts. The table is rewritten if late-arriving pages changed an existing one.
    """
    applied = set(list_applied_extracts(table))
    if applied < extracts:
        table.append(
            filter_by_extracts(raw, extracts - applied),
            applied_extracts_metadata(extracts),
        )
    elif applied != extracts:
        retained_df = filter_by_extracts(table.read(), applied & extracts)
        new_df = filter_by_extracts(raw, extracts - applied)
        table.replace(
            retained_df.unionByName(new_df, allowMissingColumns=True),
            applied_extracts_metadata(extracts),
        )
