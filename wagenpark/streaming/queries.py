"""Named queries that stream all files in a data directory into a scratch table and return its contents."""

from pyspark.sql import DataFrame, SparkSession

from wagenpark.models.fleet import Fleet
from wagenpark.storage.scratch import create_scratch_folder
from wagenpark.storage.table import Table
from wagenpark.streaming.jobs import start_job


def stream_land_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest passenger car records from the feed as raw text rows, exactly once."""
    return _run_stream_and_read("vehicles", spark, data_dir)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, malformed payloads, missing plates and the latest record per dataset and hour."""
    return _run_stream_and_read("hourly", spark, data_dir)


def stream_vehicle_fuel_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vehicle records to the fuel records published around the same time."""
    return _run_stream_and_read("pairs", spark, data_dir)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registration fact table from a stream of vehicle rows and stored fuel and body data."""
    return _run_stream_and_read("fact", spark, data_dir).drop("row_id")


def stream_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD type 2 vehicle history from a stream in which rows from older extracts may arrive late."""
    return _run_stream_and_read("history", spark, data_dir)


def stream_powertrain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of plates per powertrain class, reclassifying plates whose fuels change."""
    return _run_stream_and_read("counts", spark, data_dir)


def _run_stream_and_read(
    job_name: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    target = create_scratch_folder(spark)
    start_job(job_name, Fleet(spark, data_dir), target).awaitTermination()
    return Table(spark, f"{target}/{job_name}").read()
