"""CLI commands. Each parameter except `spark` maps to a command-line argument of the same name.

A command raises `DataTestError` if an error-severity data test fails; warnings do not fail the command.
"""

from collections.abc import Iterable
from datetime import date, datetime
from inspect import signature

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagenpark.analyses.sketches import distinct_plate_trend, update_plate_sketches
from wagenpark.catalog import discover_queries
from wagenpark.folders import open_fleet
from wagenpark.ingest import capped
from wagenpark.ingest.changes import store_change_sets
from wagenpark.ingest.discovery import discover_fields, store_discovery_report
from wagenpark.ingest.extract import (
    backfill_satellites,
    run_extract,
    run_stratified_extract,
)
from wagenpark.ingest.merge import merge_new_extracts
from wagenpark.ingest.paging import unpack_pages
from wagenpark.ingest.quarantine import validate_and_route_records
from wagenpark.learning import powertrains, prices, segments
from wagenpark.learning.store import ModelStore
from wagenpark.models.fleet import Fleet
from wagenpark.models.history import VEHICLE_STATE
from wagenpark.models.vehicles import build_full_refresh_facts
from wagenpark.operators.checks import ERROR, DataTestError, enforce_audit
from wagenpark.plans import refresh as refreshes
from wagenpark.plans.build import Build
from wagenpark.plans.fact import refresh_fact, audit_staleness
from wagenpark.plans.snapshot import update_snapshot
from wagenpark.plans.warehouse import Warehouse
from wagenpark.quality.freshness import source_freshness
from wagenpark.quality.gate import run_quality_gate
from wagenpark.quality.suite import check_models, results_table, share_sums
from wagenpark.sources.exports import read_json_exports
from wagenpark.sources.records import read_vehicle_records
from wagenpark.sources.schemas import DATASETS, SCHEMAS
from wagenpark.sources.tables import read_raw_tables, read_table, table_path
from wagenpark.storage.table import Table
from wagenpark.streaming.jobs import start_job

TRAINERS = {
    "prices": prices.estimate_missing_prices,
    "powertrains": powertrains.predict_unknown_powertrain,
    "segments": segments.vehicle_segments,
}
PREDICTORS = {
    "prices": prices.apply_stored_prices,
    "powertrains": powertrains.apply_stored_powertrains,
    "segments": segments.apply_stored_segments,
}

_SHOWN_ROWS, _SHOWN_WIDTH = 100, 44


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    at: datetime,
    min_admission_year: int,
    full: bool,
    inclusive: bool,
) -> None:
    """Run the scheduled pipeline: extract, snapshot, build with tests, and freshness check."""
    warehouse = Warehouse(spark, target)
    result = refreshes.run_refresh(
        _read_source_records(spark, source),
        warehouse,
        at,
        min_admission_year,
        full=full,
        inclusive=inclusive,
    )
    print(result.extract)
    _show(
        warehouse.table("source_tests").read().orderBy(F.desc("_extracted_at"), "test")
    )
    _show_and_check_reports(warehouse, ["build_status", "freshness"])


def bootstrap_warehouse(
    spark: SparkSession, source: str, target: str, as_of: date
) -> None:
    """Bootstrap a warehouse from the raw tables of a data folder, without copying them."""
    refreshes.take_over(source, Warehouse(spark, target), as_of)


def extract(
    spark: SparkSession,
    source: str,
    target: str,
    at: datetime,
    min_admission_year: int,
    inclusive: bool,
    cap: int | None,
) -> None:
    """Land the cars registered after the watermark, with their fuel and body records."""
    raw_zone = Warehouse(spark, target).raw
    print(
        run_extract(
            _read_source_records(spark, source),
            raw_zone,
            at,
            min_admission_year,
            inclusive=inclusive,
            cap=cap,
        )
    )


def extract_sample(
    spark: SparkSession, source: str, target: str, at: datetime, one_in: int
) -> None:
    """Land a proportional sample of cars stratified by registration year, with their fuel and body records."""
    print(
        run_stratified_extract(
            _read_source_records(spark, source),
            Warehouse(spark, target).raw,
            at,
            one_in,
        )
    )


def land_pages(spark: SparkSession, pages: str, target: str, at: datetime) -> None:
    """Land complete requests from saved pages, rebuild the fact table and mart, and show the withheld requests."""
    saved_pages = spark.read.schema(SCHEMAS["source_pages"]).parquet(pages)
    result = refreshes.refresh_from_pages(saved_pages, Warehouse(spark, target), at)
    print(f"landed {result.landed}")
    _show(result.held_back)


def backfill(spark: SparkSession, source: str, target: str, at: datetime) -> None:
    """Backfill fuel and body records for landed plates that have none."""
    print(
        backfill_satellites(
            _read_source_records(spark, source), Warehouse(spark, target).raw, at
        )
    )


def snapshot(spark: SparkSession, target: str, source: str | None = None) -> None:
    """Apply pending extracts to the vehicle state snapshot."""
    warehouse = Warehouse(spark, target)
    extract_runs = (
        read_table(spark, source, "extract_runs")
        if source
        else warehouse.raw.extract_runs()
    )
    applied_extracts = update_snapshot(
        _load_raw_tables(warehouse, source)["raw_vehicles"],
        extract_runs,
        warehouse.table("vehicle_state_snapshot"),
    )
    print(f"applied {len(applied_extracts)} extracts")


def build(
    spark: SparkSession,
    target: str,
    as_of: date,
    incremental: bool,
    source: str | None = None,
) -> None:
    """Build and test all models, from staging to the marts."""
    warehouse = Warehouse(spark, target)
    Build(
        _load_raw_tables(warehouse, source), warehouse, as_of, incremental=incremental
    ).run()
    _show_and_check_reports(warehouse, ["build_status"])


def fact(
    spark: SparkSession,
    target: str,
    as_of: date,
    full_refresh: bool,
    source: str | None = None,
) -> None:
    """Upsert the registration fact table from the extracts above its high-water mark."""
    warehouse = Warehouse(spark, target)
    refresh_fact(
        _load_raw_tables(warehouse, source),
        warehouse.table("registration_fact"),
        as_of,
        full_refresh=full_refresh,
    )


def audit_fact(
    spark: SparkSession, target: str, as_of: date, source: str | None = None
) -> None:
    """Store the fact rows that a full refresh would delete or replace, and count them by finding and stale columns."""
    warehouse = Warehouse(spark, target)
    stored_facts = warehouse.table("registration_fact").read()
    rebuilt_facts = build_full_refresh_facts(
        **_load_raw_tables(warehouse, source), as_of=as_of
    )
    findings = warehouse.publish(
        "fact_staleness", audit_staleness(stored_facts, rebuilt_facts)
    )
    _show(findings.groupBy("finding", "stale_columns").count().orderBy(F.desc("count")))


def check(spark: SparkSession, target: str, source: str | None = None) -> None:
    """Run all data tests on a stored warehouse, and store the report and the failing rows."""
    warehouse = Warehouse(spark, target)
    results = check_models(
        spark,
        warehouse.models(_load_raw_tables(warehouse, source)),
        warehouse.failures_dir,
    )
    warehouse.publish("test_report", results_table(spark, results))
    _show_and_check_reports(warehouse, ["test_report"])


def check_shares(spark: SparkSession, table: str) -> None:
    """Verify that each year's powertrain shares in a stored mart add up to 100."""
    _show(enforce_audit(share_sums(Table(spark, table).read()), "passed"))


def check_history(spark: SparkSession, table: str) -> None:
    """Verify that each vehicle in a history table has no overlapping versions and at most one open version."""
    audit = enforce_audit(
        VEHICLE_STATE.interval_audit(Table(spark, table).read()), "sound"
    )
    print(f"{audit.count()} vehicles have a sound history")


def freshness(
    spark: SparkSession, target: str, at: datetime, source: str | None = None
) -> None:
    """Check the freshness of each raw table based on the age of its latest row."""
    warehouse = Warehouse(spark, target)
    warehouse.publish(
        "freshness", source_freshness(_load_raw_tables(warehouse, source), at)
    )
    _show_and_check_reports(warehouse, ["freshness"])


def load_json(spark: SparkSession, source: str, target: str, at: datetime) -> None:
    """Load JSON exports (one folder per dataset) into the source records table of a new data folder."""
    read_json_exports(spark, source, at).write.parquet(
        table_path(target, "source_records")
    )


def discover(spark: SparkSession, source: str, target: str) -> None:
    """Profile the source fields of each dataset and store a report with a count and an example per field."""
    _show(
        store_discovery_report(
            discover_fields(_read_source_records(spark, source)), Table(spark, target)
        )
    )


def decode(spark: SparkSession, source: str, target: str) -> None:
    """Parse source vehicle records into the declared string columns, store them, and count malformed records."""
    observation = Observation()
    Table(spark, target).replace(
        read_vehicle_records(_read_source_records(spark, source), observation)
    )
    print(observation.get)


def screen(spark: SparkSession, source: str, target: str) -> None:
    """Validate source records and split them into accepted and quarantined records."""
    _show(
        validate_and_route_records(_read_source_records(spark, source), target)
        .groupBy("dataset", "reason")
        .count()
    )


def unpack(spark: SparkSession, source: str, target: str) -> None:
    """Parse saved page responses into one table of string columns per dataset."""
    _show(
        unpack_pages(read_table(spark, source, "source_pages"), target)
        .groupBy("dataset")
        .count()
    )


def paginate(
    spark: SparkSession,
    source: str,
    target: str,
    min_admission_year: int,
    page_size: int,
    cap: int = capped.DEFAULT_CAP,
) -> None:
    """Store a capped, paginated extract of in-scope vehicles, ordered by id."""
    pages = capped.bounded_extract(
        _read_source_records(spark, source), cap, page_size, min_admission_year
    )
    _show(Table(spark, target).replace(pages))


def gate(spark: SparkSession, source: str, target: str) -> None:
    """Run the quality gate: publish landed extracts that pass or only have warnings, and block those with errors."""
    fleet = open_fleet(spark, source)
    _show(run_quality_gate(fleet.raw_vehicles, fleet.raw_fuel, target))


def merge(spark: SparkSession, source: str, target: str) -> None:
    """Merge new extracts from a data folder into raw tables that hold each plate's current rows."""
    raw_tables = open_fleet(spark, source).raw
    for dataset in DATASETS:
        merged_extracts = merge_new_extracts(
            raw_tables[f"raw_{dataset}"], dataset, target
        )
        print(f"{dataset}: merged {len(merged_extracts)} extracts")


def diff(spark: SparkSession, source: str, target: str) -> None:
    """Store the vehicles added, removed and changed by each full extract that has not been compared yet."""
    fleet = open_fleet(spark, source)
    changes = store_change_sets(
        fleet.raw_vehicles, fleet.extracts, Table(spark, target)
    )
    _show(
        changes.groupBy("_extracted_at", "change_type")
        .count()
        .orderBy("_extracted_at", "change_type")
    )


def sketch(spark: SparkSession, source: str, target: str, full_refresh: bool) -> None:
    """Update the HyperLogLog sketch of each extract's plates and estimate the cumulative distinct plate count."""
    sketch_table = Table(spark, target)
    update_plate_sketches(
        open_fleet(spark, source).raw_vehicles, sketch_table, full_refresh=full_refresh
    )
    _show(distinct_plate_trend(sketch_table.read()))


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    as_of: date,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Run a streaming job over the files that arrive in a data folder."""
    start_job(
        job, Fleet(spark, source, as_of), target, every, files_per_batch
    ).awaitTermination()


def learn(spark: SparkSession, model: str, source: str, target: str) -> None:
    """Fit a model, and store it with its holdout report and its predictions."""
    predictions = TRAINERS[model](
        open_fleet(spark, source).classified, ModelStore(spark, target)
    )
    _show(Table(spark, f"{target}/predictions").replace(predictions))


def predict(
    spark: SparkSession, model: str, source: str, target: str, table: str
) -> None:
    """Score a data folder with the model that `learn` saved in the target, and write the predictions to a table."""
    predictions = PREDICTORS[model](
        open_fleet(spark, source).classified, ModelStore(spark, target)
    )
    _show(Table(spark, table).replace(predictions))


def query(
    spark: SparkSession, name: str, source: str, as_of: date, target: str | None = None
) -> None:
    """Run a named query and show its first rows. If a target is given, store the full result as a table."""
    query_fn = discover_queries()[name]
    result = (
        query_fn(spark, source, as_of)
        if "as_of" in signature(query_fn).parameters
        else query_fn(spark, source)
    )
    _show(Table(spark, target).replace(result) if target else result)


def sql(
    spark: SparkSession, statement: str, target: str, source: str | None = None
) -> None:
    """Run a Spark SQL statement over the tables of a warehouse, and show its first rows."""
    warehouse = Warehouse(spark, target)
    warehouse.create_views(_load_raw_tables(warehouse, source))
    _show(spark.sql(statement))


def queries() -> None:
    """List the named queries with their descriptions."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def show(spark: SparkSession, table: str) -> None:
    """Show the first rows of a stored table and list its unreferenced part folders."""
    stored_table = Table(spark, table)
    _show(stored_table.read())
    for folder in stored_table.unused_parts():
        print(f"unused: {folder}")


def fold(spark: SparkSession, table: str) -> None:
    """Compact a table written in multiple batches into a single part."""
    Table(spark, table).fold()


def _read_source_records(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "source_records")


def _load_raw_tables(warehouse: Warehouse, source: str | None) -> dict[str, DataFrame]:
    return (
        read_raw_tables(warehouse.spark, source) if source else warehouse.raw.read_all()
    )


def _show(df: DataFrame) -> None:
    df.show(_SHOWN_ROWS, truncate=_SHOWN_WIDTH)


def _show_and_check_reports(warehouse: Warehouse, report_names: Iterable[str]) -> None:
    """Show stored reports and raise `DataTestError` if any row has an error status."""
    failed_reports = []
    for name in report_names:
        report = warehouse.table(name).read()
        _show(report)
        if not report.filter(F.col("status") == ERROR).isEmpty():
            failed_reports.append(name)
    if failed_reports:
        raise DataTestError(f"errors in {' and '.join(failed_reports)}")
