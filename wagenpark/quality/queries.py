"""Named queries that test and profile a data directory or warehouse. All writes go to scratch storage."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wagenpark.folders import open_fleet
from wagenpark.models import marts
from wagenpark.models.history import VEHICLE_STATE
from wagenpark.operators.checks import enforce_audit
from wagenpark.quality import freshness, gate, landed, profiles, suite
from wagenpark.settings import REPORTING_DATE, REPORTING_TIME
from wagenpark.sources.schemas import DATASETS
from wagenpark.sources.tables import read_table
from wagenpark.storage.scratch import create_scratch_folder
from wagenpark.storage.table import Table


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, run their data tests and report failures by severity."""
    scratch_dir = create_scratch_folder(spark)
    results = suite.results_table(
        spark,
        suite.check_fleet(open_fleet(spark, data_dir), f"{scratch_dir}/failing_rows"),
    )
    return (
        Table(spark, f"{scratch_dir}/report")
        .replace(results)
        .drop("row_count", "failing_rows")
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw table against the freshness thresholds as of the reporting time."""
    return freshness.source_freshness(open_fleet(spark, data_dir).raw, REPORTING_TIME)


def extract_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine extracts with errors, publish the rest and return the validation results."""
    fleet = open_fleet(spark, data_dir)
    return gate.run_quality_gate(
        fleet.raw_vehicles, fleet.raw_fuel, create_scratch_folder(spark)
    ).drop("landed_rows")


def check_unique_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate plates within each extract and flag those with conflicting rows."""
    return landed.repeated_plates(open_fleet(spark, data_dir).raw_vehicles)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that fail the not-null checks on plate or first registration date."""
    return landed.find_null_failures(open_fleet(spark, data_dir).raw_vehicles)


def check_accepted_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged fuel types that are not among the accepted values."""
    return landed.unlisted_fuels(open_fleet(spark, data_dir).raw_fuel)


def check_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose first registration year is out of range."""
    return landed.find_implausible_years(open_fleet(spark, data_dir).raw_vehicles)


def check_unique_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (plate, sequence number) keys within each extract of the fuel and body tables."""
    fleet = open_fleet(spark, data_dir)
    return landed.find_duplicate_sequences(
        {"raw_fuel": fleet.raw_fuel, "raw_body": fleet.raw_body}
    )


def check_share_sums(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Sum the powertrain shares per year. Raise if a total is not within tolerance of 100."""
    fleet = open_fleet(spark, data_dir, as_of)
    return enforce_audit(
        suite.share_sums(marts.yearly_shares(fleet.classified, fleet.as_of)), "passed"
    )


def snapshot_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each vehicle's validity intervals. Raise if any overlap or more than one is open."""
    return enforce_audit(
        VEHICLE_STATE.interval_audit(
            open_fleet(spark, data_dir).vehicle_state_snapshot
        ),
        "sound",
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that are silently cast to null in each date and numeric field."""
    raw = open_fleet(spark, data_dir).raw
    return reduce(
        DataFrame.union,
        (
            landed.count_cast_losses(raw[f"raw_{dataset}"], dataset)
            for dataset in DATASETS
        ),
    )


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each extract's row count equals its distinct plate count."""
    fleet = open_fleet(spark, data_dir)
    return landed.key_integrity(fleet.raw_vehicles, fleet.extract_runs)


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each extract: row counts by table, fuel fan-out and vehicles still missing fuel or body rows."""
    return landed.extract_summary(open_fleet(spark, data_dir).raw)


def extract_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag extract runs that were truncated by their row cap."""
    fleet = open_fleet(spark, data_dir)
    return landed.audit_row_caps(
        fleet.raw_vehicles,
        fleet.extract_runs,
        read_table(spark, data_dir, "extract_caps"),
    )


def plate_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List padded or lowercase plates, their source tables and whether the normalized plate exists as a vehicle."""
    return landed.plate_variants(open_fleet(spark, data_dir).raw)


def satellite_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extract's new plates by whether their fuel and body rows arrived on time, late or never."""
    return landed.satellite_delay(open_fleet(spark, data_dir).raw)


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile classified vehicle counts with independent counts of hydrogen and electric fuel rows."""
    fleet = open_fleet(spark, data_dir)
    return profiles.count_reconciliation(fleet.plates, fleet.stage_fuel)


def hybrid_class_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the derived powertrain class against the register's own hybrid class."""
    return profiles.hybrid_class_crosscheck(open_fleet(spark, data_dir).powertrains)


def fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of fuel and body rows per plate."""
    fleet = open_fleet(spark, data_dir)
    return profiles.fanout_profile(fleet.stage_fuel, "fuel").union(
        profiles.fanout_profile(fleet.stage_body, "body")
    )


def satellite_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles missing fuel or body rows, and the orphan rows in those tables."""
    fleet = open_fleet(spark, data_dir)
    compute_coverage = partial(profiles.satellite_coverage, fleet.plates)
    return compute_coverage(fleet.stage_fuel, "fuel").union(
        compute_coverage(fleet.stage_body, "body")
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of fuel types, fuel combinations and powertrain classes."""
    fleet = open_fleet(spark, data_dir)
    vehicle_distribution = profiles.category_distribution(
        fleet.powertrains, ["fuel_combination", "powertrain_class"]
    )
    return profiles.category_distribution(fleet.stage_fuel, ["fuel_type"]).union(
        vehicle_distribution
    )


def naive_join_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how joining vehicles directly to fuel rows would inflate counts and distort shares."""
    return profiles.naive_join_inflation(open_fleet(spark, data_dir).powertrains)


def column_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the fill rate, min and max of each enriched vehicle attribute for the data dictionary."""
    return profiles.column_profile(
        open_fleet(spark, data_dir, as_of).vehicle_enriched.drop("_extracted_at")
    )
