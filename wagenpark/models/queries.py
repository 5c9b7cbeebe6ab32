"""Named read-only queries over the models in a data folder or a warehouse."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from wagenpark.folders import open_fleet
from wagenpark.models import history, powertrain
from wagenpark.operators.versions import versions_valid_at
from wagenpark.settings import REPORTING_DATE


def stage_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's latest raw row, parsed, cleaned and renamed."""
    return open_fleet(spark, data_dir).bucketed("raw_vehicles").stage_vehicles


def stage_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's current fuel entries, parsed, cleaned and renamed."""
    return open_fleet(spark, data_dir).stage_fuel


def stage_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's current body entries, parsed, cleaned and renamed."""
    return open_fleet(spark, data_dir).stage_body


def powertrain_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's class: fuel-cell, battery-electric, hybrid, combustion or unknown."""
    return open_fleet(spark, data_dir).powertrains.select(
        "licence_plate", "powertrain_class"
    )


def primary_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's current body entry with the lowest sequence number."""
    return open_fleet(spark, data_dir).primary_body


def powertrain_reclassifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles whose fuels changed between extracts, with their old and new class."""
    return powertrain.find_reclassifications(open_fleet(spark, data_dir).raw_fuel)


def state_as_of(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each vehicle's state at the start of the as-of day and of the last quarter that began before it."""
    previous_day = as_of - timedelta(days=1)
    quarter_start = datetime(
        previous_day.year,
        previous_day.month - (previous_day.month - 1) % 3,
        1,
        tzinfo=UTC,
    )
    versions = open_fleet(spark, data_dir).vehicle_state_snapshot
    return versions_valid_at(
        versions, [quarter_start, datetime.combine(as_of, time(), UTC)]
    ).drop("valid_to", "version_id")


def snapshot_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new, returned, changed, unchanged and removed vehicles per extract."""
    fleet = open_fleet(spark, data_dir)
    return history.run_summary(fleet.raw_vehicles, fleet.extracts)


def state_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a tracked column, with its old and new value."""
    return history.VEHICLE_STATE.change_log(
        open_fleet(spark, data_dir).vehicle_state_snapshot
    )
