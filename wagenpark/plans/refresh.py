"""The scheduled refresh: extract, snapshot, build with tests, and freshness check.

Each stage determines its pending work from table metadata, so a run interrupted at any point can be resumed
by rerunning it. A run reads only the raw rows of its own extract, and a second run on the same day with no
new records writes only its freshness report.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.ingest.extract import ExtractReport, run_extract, run_full_extract
from wagenpark.ingest.merge import merge_new_extracts
from wagenpark.ingest.saved_pages import PageLandingResult, land_pages
from wagenpark.models.marts import electrification_mart
from wagenpark.operators.checks import ERROR, worst_status
from wagenpark.parallel import map_concurrently, job_pool, run_concurrently
from wagenpark.plans.build import Build
from wagenpark.plans.fact import refresh_fact
from wagenpark.plans.snapshot import apply_extracts
from wagenpark.plans.warehouse import Warehouse
from wagenpark.quality.freshness import source_freshness
from wagenpark.quality.source_tests import run_source_tests
from wagenpark.settings import FIRST_YEAR
from wagenpark.sources.schemas import DATASETS
from wagenpark.sources.tables import read_table, create_small_dataframe
from wagenpark.storage.buckets import Buckets, choose_balanced_buckets
from wagenpark.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The result of a scheduled refresh. Source tests are non-blocking and reported in the `source_tests` table."""

    extract: ExtractReport
    build: Build
    freshness: str

    @property
    def failed(self) -> bool:
        """Whether a model test or the freshness check ended in an error."""
        return self.build.failed or self.freshness == ERROR


def take_over(data_dir: str, warehouse: Warehouse, as_of: date) -> None:
    """Bootstrap a warehouse from externally ingested raw tables, and load the initial fact and history tables.

    Existing tables are left unchanged, so this is safe to call before every run. The fact table is built from each
    plate's current rows, which are also persisted so that the first run does not have to deduplicate them again.
    """

    def load_fact() -> None:
        current_dfs, buckets = _merge_current_tables(warehouse)
        refresh_fact(current_dfs, fact_table, as_of, full_refresh=True, buckets=buckets)

    warehouse.raw.adopt(data_dir)
    extract_runs_df = read_table(warehouse.spark, data_dir, "extract_runs")
    warehouse.raw.mark_full(
        run.extracted_at for run in extract_runs_df.filter("is_full").collect()
    )
    fact_table = warehouse.table("registration_fact")
    history_table = warehouse.table("vehicle_state_snapshot")
    initial_loads = [
        (fact_table, load_fact),
        (history_table, partial(_update_history, warehouse)),
    ]
    run_concurrently(
        warehouse.spark, [load for table, load in initial_loads if not table.exists()]
    )


def run_refresh(
    records_df: DataFrame,
    warehouse: Warehouse,
    run_at: datetime,
    min_admission_year: int = FIRST_YEAR,
    *,
    full: bool = False,
    inclusive: bool = False,
) -> RefreshResult:
    """Ingest the new source records at `run_at`, or all records if `full` is set, and refresh every table."""
    if full:
        extract_report = run_full_extract(
            records_df, warehouse.raw, run_at, min_admission_year
        )
    else:
        extract_report = run_extract(
            records_df, warehouse.raw, run_at, min_admission_year, inclusive=inclusive
        )
    log.info(
        "extract from watermark %s landed %s",
        extract_report.watermark,
        extract_report.landed,
    )

    with job_pool(warehouse.spark) as submit:
        tests_future = submit(check_new_extract, warehouse, run_at)
        history_future = submit(_update_history, warehouse)
        current_dfs, buckets = _merge_current_tables(warehouse)
        history_future.result()
        build = Build(
            current_dfs,
            warehouse,
            run_at.astimezone(UTC).date(),
            incremental=True,
            merged=True,
            buckets=buckets,
        )
        build.run(raw_versions=warehouse.raw.versions())
        tests_future.result()
    log.info(
        "build ended with %s",
        {name: model.status for name, model in build.statuses.items()},
    )

    freshness_df = warehouse.publish(
        "freshness", source_freshness(_extract_times(warehouse), run_at)
    )
    return RefreshResult(
        extract_report,
        build,
        worst_status(row.status for row in freshness_df.collect()),
    )


def check_new_extract(warehouse: Warehouse, run_at: datetime) -> None:
    """Run the source tests on newly ingested vehicles, including those from an interrupted run, and write the results.

    If there is no new extract, the tests run on an empty DataFrame.
    """
    raw = warehouse.raw
    report_table = warehouse.table("source_tests")
    metadata = {
        "version": raw.tables["vehicles"].version(),
        "run": run_at.astimezone(UTC).isoformat(),
    }
    if (stored_metadata := report_table.notes()) == metadata:
        return
    landed_at = (
        raw.last_vehicles_at()
        if stored_metadata.get("version") != metadata["version"]
        else None
    )
    vehicles_df = raw.last_landed("vehicles").filter(F.lit(landed_at is not None))
    results_df = run_source_tests(
        vehicles_df, landed_at or run_at, warehouse.failures_dir
    )
    report_table.upsert(results_df, ["_extracted_at"], metadata)


def refresh_from_pages(
    pages_df: DataFrame, warehouse: Warehouse, run_at: datetime
) -> PageLandingResult:
    """Ingest complete requests from saved pages, report the rest in `held_requests`, and rebuild the fact and mart.

    The rebuild is skipped if both tables already reflect the current raw tables and the run date.
    """
    landing_result = land_pages(pages_df, warehouse.raw, run_at)
    log.info("saved pages landed %s", landing_result.landed)
    warehouse.publish("held_requests", landing_result.held_back)
    as_of = run_at.astimezone(UTC).date()
    input_state = warehouse.raw.versions() | {"as_of": as_of.isoformat()}
    if warehouse.table("electrification_mart").notes() != input_state:
        fact_table = warehouse.table("registration_fact")
        refresh_fact(warehouse.raw.read_all(), fact_table, as_of, full_refresh=True)
        warehouse.publish(
            "electrification_mart",
            electrification_mart(fact_table.read(), as_of),
            notes=input_state,
        )
    return landing_result


def _update_history(warehouse: Warehouse) -> None:
    history_table = warehouse.table("vehicle_state_snapshot")
    applied = apply_extracts(
        warehouse.raw.read("vehicles"),
        warehouse.raw.extracts("vehicles"),
        history_table,
    )
    log.info("snapshot applied %d extracts", len(applied))


def _merge_current_tables(
    warehouse: Warehouse,
) -> tuple[dict[str, DataFrame], Buckets | None]:
    """Merge new extracts into the tables of current rows per plate; return those and their shared bucketing, if any."""
    raw = {dataset: warehouse.raw.read(dataset) for dataset in DATASETS}
    tables = {
        dataset: Table(warehouse.spark, f"{warehouse.current_dir}/{dataset}")
        for dataset in DATASETS
    }
    extracts = {dataset: warehouse.raw.extracts(dataset) for dataset in DATASETS}
    needs_new_table = any(
        extracts[dataset] and not tables[dataset].exists() for dataset in DATASETS
    )
    new_table_buckets = (
        choose_balanced_buckets(raw.values(), "kenteken") if needs_new_table else None
    )

    def merge_dataset(dataset: str) -> DataFrame:
        merge_new_extracts(
            raw[dataset],
            dataset,
            warehouse.current_dir,
            extracts[dataset],
            new_table_buckets,
        )
        return tables[dataset].read() if tables[dataset].exists() else raw[dataset]

    current_dfs = {
        f"raw_{dataset}": df
        for dataset, df in map_concurrently(
            warehouse.spark, merge_dataset, DATASETS
        ).items()
    }
    buckets, *other_buckets = {table.buckets() for table in tables.values()}
    return current_dfs, None if other_buckets else buckets


def _extract_times(warehouse: Warehouse) -> dict[str, DataFrame]:
    times = {
        dataset: [extract[:1] for extract in warehouse.raw.extracts(dataset)]
        for dataset in DATASETS
    }
    schema = "_extracted_at timestamp_ltz"
    return {
        f"raw_{dataset}": create_small_dataframe(warehouse.spark, schema, rows)
        for dataset, rows in times.items()
    }
