"""Named queries that run a warehouse job on a data directory, in scratch space, and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagenpark.ingest.extract import run_extract
from wagenpark.models.fleet import Fleet
from wagenpark.operators.checks import primary_key
from wagenpark.plans.build import Build
from wagenpark.plans.fact import refresh_fact, audit_incremental_staleness
from wagenpark.plans.refresh import (
    check_new_extract,
    refresh_from_pages,
    run_refresh,
    take_over,
)
from wagenpark.plans.snapshot import update_snapshot
from wagenpark.plans.warehouse import Warehouse
from wagenpark.settings import REPORTING_DATE, REPORTING_TIME
from wagenpark.sources.pages import summarize_page_records
from wagenpark.sources.tables import read_raw_tables, read_table
from wagenpark.storage.scratch import create_scratch_folder


def fuel_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per plate with its fuels, their maximum values and the powertrain class."""
    df = Fleet(spark, data_dir).fuel_by_vehicle
    return _create_scratch_warehouse(spark).publish(
        "fuel_by_vehicle", df, *primary_key("licence_plate")
    )


def vehicle_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vehicle with its fuels, primary body, year columns, and import, expiry and export flags."""
    df = Fleet(spark, data_dir).bucketed().vehicle_enriched
    return _create_scratch_warehouse(spark).publish(
        "vehicle_enriched", df, *primary_key("licence_plate")
    )


def brand_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the brand dimension, largest brands first."""
    return _create_scratch_warehouse(spark).publish(
        "brand_dimension", Fleet(spark, data_dir).brand_dimension
    )


def registration_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full refresh of the central fact table: one row per vehicle with a registration date."""
    key_checks = (*primary_key("vehicle_sk"), *primary_key("licence_plate"))
    df = Fleet(spark, data_dir).bucketed().registration_fact
    return _create_scratch_warehouse(spark).publish(
        "registration_fact", df, *key_checks
    )


def electrification_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the powertrain mix per registration year, with emissions, prices, shares and changes in share."""
    return _create_scratch_warehouse(spark).publish(
        "electrification_mart", Fleet(spark, data_dir).electrification_mart
    )


def vehicle_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of every vehicle's registration, inspection, insurance and export state."""
    history_table = _create_scratch_warehouse(spark).table("vehicle_state_snapshot")
    update_snapshot(
        read_table(spark, data_dir, "raw_vehicles"),
        read_table(spark, data_dir, "extract_runs"),
        history_table,
    )
    return history_table.read()


def registration_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table that results from upserting each extract in order."""
    fact_table = _create_scratch_warehouse(spark).table("registration_fact")
    refresh_fact(read_raw_tables(spark, data_dir), fact_table, REPORTING_DATE)
    return fact_table.read()


def fact_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where the incremental fact table differs from a full refresh."""
    return audit_incremental_staleness(read_raw_tables(spark, data_dir), REPORTING_DATE)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all eight models, and return the status of each."""
    warehouse = _create_scratch_warehouse(spark)
    Build(read_raw_tables(spark, data_dir), warehouse, REPORTING_DATE).run()
    return warehouse.table("build_status").read()


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from the raw tables, run one scheduled refresh, and return the mart, even if a test blocked it."""
    warehouse = _create_scratch_warehouse(spark)
    take_over(data_dir, warehouse, REPORTING_DATE)
    refresh_result = run_refresh(
        read_table(spark, data_dir, "source_records"), warehouse, REPORTING_TIME
    )
    return refresh_result.build.model("electrification_mart")


def refresh_source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract step of a scheduled refresh, and report its null and duplicate plates."""
    warehouse = _create_scratch_warehouse(spark)
    records_df = read_table(spark, data_dir, "source_records")
    run_extract(records_df, warehouse.raw.adopt(data_dir, ["vehicles"]), REPORTING_TIME)
    check_new_extract(warehouse, REPORTING_TIME)
    return warehouse.table("source_tests").read()


def land_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the complete requests from the follow-up pages, and join each record to its fact row by plate."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.raw.adopt(data_dir)
    landing_result = refresh_from_pages(
        read_table(spark, data_dir, "followup_pages"), warehouse, REPORTING_TIME
    )
    fact_df = warehouse.table("registration_fact").read()
    lookup_df = fact_df.select(
        "licence_plate", "nl_registration_year", "powertrain_class"
    )
    joined_df = summarize_page_records(landing_result.records).join(
        lookup_df, F.col("kenteken") == F.col("licence_plate"), "left"
    )
    return joined_df.drop("licence_plate").withColumn(
        "_extracted_at", F.lit(REPORTING_TIME)
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark))
