"""Named queries over the source and raw tables. Queries that run a job write its output to a scratch folder."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagenpark.ingest import (
    capped,
    changes,
    discovery,
    extract,
    lookups,
    merge,
    paging,
    quarantine,
    retries,
)
from wagenpark.ingest.landing import stored_field_count, text_columns
from wagenpark.ingest.raw_zone import RawZone
from wagenpark.models.fleet import Fleet
from wagenpark.parallel import map_concurrently
from wagenpark.settings import REPORTING_TIME
from wagenpark.sources.pages import summarize_page_records
from wagenpark.sources.records import read_vehicle_records
from wagenpark.sources.schemas import DATASETS, SATELLITES, SEQUENCE_FIELDS
from wagenpark.sources.tables import read_table, table_path
from wagenpark.storage.scratch import create_scratch_folder
from wagenpark.storage.table import Table


def read_source_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's parseable vehicle records as the declared string columns."""
    return read_vehicle_records(read_table(spark, data_dir, "source_records"))


def read_source_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the saved pages, excluding failed attempts and duplicate fetches."""
    return summarize_page_records(
        paging.unpack_pages(
            read_table(spark, data_dir, "source_pages"), create_scratch_folder(spark)
        )
    )


def pagination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed attempts, pages, records, distinct plates and completeness per paginated request."""
    return paging.pagination_audit(read_table(spark, data_dir, "source_pages"))


def page_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's missing pages: which to fetch, which to retry and when, and which cannot be retried."""
    return retries.build_fetch_plan(read_table(spark, data_dir, "source_pages"))


def quarantine_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and return the quarantined records with their rejection reason."""
    return quarantine.validate_and_route_records(
        read_table(spark, data_dir, "source_records"), create_scratch_folder(spark)
    )


def extract_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial extract into empty raw tables and list the landed records."""
    raw_zone = RawZone(spark, create_scratch_folder(spark))
    extract.run_extract(
        read_table(spark, data_dir, "source_records"), raw_zone, REPORTING_TIME
    )
    return _read_last_batch(raw_zone)


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental extract from the raw vehicle watermark and list the landed records."""
    return _run_incremental_extract(spark, data_dir, inclusive=False)


def extract_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental extract that includes the watermark date and list the landed records."""
    return _run_incremental_extract(spark, data_dir, inclusive=True)


def satellite_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill fuel and body records for plates that have none and list the landed records."""
    raw_zone = RawZone(spark, create_scratch_folder(spark)).adopt(data_dir)
    extract.backfill_satellites(
        read_table(spark, data_dir, "source_records"), raw_zone, REPORTING_TIME
    )
    summaries = (
        _select_record_summary(
            raw_zone.last_landed(dataset),
            dataset,
            F.col(SEQUENCE_FIELDS[dataset]).alias("sequence_text"),
        )
        for dataset in SATELLITES
    )
    return reduce(DataFrame.union, summaries)


def bounded_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles of a row-capped extract in id order, with their position and page."""
    return capped.bounded_extract(read_table(spark, data_dir, "source_records"))


def cap_sampling_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sampling bias per registration year caused by a row cap in id order."""
    return capped.cap_sampling_bias(read_table(spark, data_dir, "source_records"))


def stratified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20% vehicle sample stratified by registration year, with sampling weights."""
    return capped.stratified_extract(read_table(spark, data_dir, "source_records"))


def land_stratified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land 20% of each registration year's cars with their fuel and body records, and list the landed records."""
    raw_zone = RawZone(spark, create_scratch_folder(spark))
    extract.run_stratified_extract(
        read_table(spark, data_dir, "source_records"), raw_zone, REPORTING_TIME
    )
    return _read_last_batch(raw_zone)


def satellite_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each extract's distinct plates and split them into batches for fuel and body requests."""
    return lookups.plan_lookup_requests(read_table(spark, data_dir, "raw_vehicles"))


def merge_vehicle_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all vehicle extracts into a table of each plate's current raw row."""
    target_dir = create_scratch_folder(spark)
    current_table = Table(spark, f"{target_dir}/vehicles")
    missing_plate_table = Table(spark, f"{target_dir}/without_plate")
    merge.merge_vehicles(
        read_table(spark, data_dir, "raw_vehicles"), current_table, missing_plate_table
    )
    return current_table.read()


def merge_fuel_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fuel extracts into a table of each plate's current raw fuel rows."""
    current_table = Table(spark, create_scratch_folder(spark))
    merge.merge_satellite_rows(
        read_table(spark, data_dir, "raw_fuel"), current_table, "fuel"
    )
    return current_table.read()


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's fields with a count, an example value and whether they appear in a small sample."""
    fields = discovery.discover_fields(read_table(spark, data_dir, "source_records"))
    return discovery.store_discovery_report(
        fields, Table(spark, create_scratch_folder(spark))
    ).drop("field_count")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source fields with the raw table columns to find new, removed and intermittent fields."""

    def read_raw_columns(dataset: str) -> list[str]:
        return text_columns(spark.read.parquet(table_path(data_dir, f"raw_{dataset}")))

    declared_columns = map_concurrently(spark, read_raw_columns, DATASETS)
    return discovery.schema_drift(
        read_table(spark, data_dir, "source_records"), declared_columns
    )


def fuel_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields the register populates for each fuel type."""
    return discovery.fuel_field_coverage(read_table(spark, data_dir, "source_records"))


def date_twin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the parsed dates match the register's pre-parsed date fields."""
    return discovery.date_twin_check(read_table(spark, data_dir, "source_records"))


def extract_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark before and after each extract, and the rows dated on or before it."""
    return changes.trace_watermark(read_table(spark, data_dir, "raw_vehicles"))


def watermark_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and changed vehicles in the feed that the exclusive date watermark skips."""
    records, raw_vehicles = (
        read_table(spark, data_dir, name) for name in ("source_records", "raw_vehicles")
    )
    return changes.find_missed_changes(records, raw_vehicles)


def full_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the inserts, updates and deletes between consecutive full extracts."""
    fleet = Fleet(spark, data_dir)
    return changes.store_change_sets(
        fleet.raw_vehicles, fleet.extracts, Table(spark, create_scratch_folder(spark))
    )


def _run_incremental_extract(
    spark: SparkSession, data_dir: str, *, inclusive: bool
) -> DataFrame:
    raw_zone = RawZone(spark, create_scratch_folder(spark)).adopt(
        data_dir, ["vehicles"]
    )
    records = read_table(spark, data_dir, "source_records")
    report = extract.run_extract(records, raw_zone, REPORTING_TIME, inclusive=inclusive)
    return _read_last_batch(
        raw_zone, F.lit(report.watermark).cast("string").alias("watermark")
    )


def _read_last_batch(raw_zone: RawZone, *extra_columns: Column) -> DataFrame:
    """Read the last batch from the raw tables, with each row's stored field count."""
    batch = {dataset: raw_zone.last_landed(dataset) for dataset in DATASETS}
    summaries = (
        _select_record_summary(
            df, name, stored_field_count(df).alias("field_count"), *extra_columns
        )
        for name, df in batch.items()
    )
    return reduce(DataFrame.union, summaries)


def _select_record_summary(
    df: DataFrame, dataset: str, *extra_columns: Column
) -> DataFrame:
    id_columns = (
        F.col("row_id").alias("record_id"),
        F.lit(dataset).alias("dataset"),
        "kenteken",
    )
    return df.select(*id_columns, *extra_columns, "_extracted_at")
