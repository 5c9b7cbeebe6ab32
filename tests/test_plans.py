"""Tests for warehouse refresh jobs: incremental loads, idempotency, crash recovery and blocking data tests."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.resumed import until
from tests.support.rows import (
    body,
    make_car_record,
    day,
    make_dataframe,
    fuel,
    make_record,
    vehicle,
    write_tables,
)
from wagenpark.catalog import load_expected_sql, discover_queries
from wagenpark.folders import open_fleet
from wagenpark.models.fleet import Fleet
from wagenpark.plans.build import Build
from wagenpark.plans.fact import refresh_fact, upsert_newer
from wagenpark.plans.refresh import run_refresh, take_over
from wagenpark.plans.snapshot import update_snapshot
from wagenpark.plans.warehouse import LAYERS, Warehouse
from wagenpark.sources.tables import read_raw_tables, read_table
from wagenpark.storage.table import Table

AS_OF = date(2026, 7, 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def clean_dir(spark, tmp_path):
    """Write raw tables that pass all error-severity data tests. The undated vehicle triggers a warning."""
    registration = {"merk": "ALFARA", "datum_tenaamstelling": "20260101"}
    return write_tables(
        tmp_path / "data",
        raw_vehicles=[
            vehicle("A", **registration),
            vehicle("B", **registration),
            vehicle("C", first_registered=None),
        ],
        raw_fuel=[
            fuel("A", "Benzine"),
            fuel("A", "Elektriciteit", "2"),
            fuel("B", "Diesel"),
        ],
        raw_body=[body("A", "Sedan")],
        extract_runs=[(day(1), True)],
    )


def collect_in_file_order(df):
    return df.orderBy("_metadata.file_name", "_metadata.row_index").collect()


def read_stored_models(warehouse):
    return {
        name: collect_sorted_rows(warehouse.table(name).read())
        for name, layer in LAYERS.items()
        if layer != "reports"
    }


def test_incremental_snapshot_matches_full_rebuild(
    spark, awkward_dir, warehouse, stop_at_commit
):
    raw_df, runs_df = (
        read_table(spark, awkward_dir, name)
        for name in ("raw_vehicles", "extract_runs")
    )
    snapshot = warehouse.table("vehicle_state_snapshot")
    assert [
        len(update_snapshot(until(raw_df, last_day), runs_df, snapshot))
        for last_day in (5, 20, 20, 60, 100)
    ] == [1, 1, 0, 3, 2]
    assert snapshot.version() == 4

    rows_before = collect_sorted_rows(snapshot.read())
    stop_at_commit(snapshot.path)
    with pytest.raises(InterruptedError):
        update_snapshot(raw_df, runs_df, snapshot)
    assert collect_sorted_rows(snapshot.read()) == rows_before
    update_snapshot(raw_df, runs_df, snapshot)
    assert_matches_sql(
        snapshot.read(), load_expected_sql("vehicle_state_snapshot"), awkward_dir
    )


def test_snapshot_replays_extract_with_late_arriving_pages(
    spark, awkward_dir, warehouse
):
    raw_df, runs_df = (
        read_table(spark, awkward_dir, name)
        for name in ("raw_vehicles", "extract_runs")
    )
    snapshot = warehouse.table("vehicle_state_snapshot")
    update_snapshot(
        raw_df.filter((F.col("_extracted_at") != day(32)) | (F.col("kenteken") < "P3")),
        runs_df,
        snapshot,
    )
    with pytest.raises(ValueError, match="needs the raw rows"):
        update_snapshot(until(raw_df, 32), runs_df, snapshot)
    update_snapshot(raw_df, runs_df, snapshot)
    assert_matches_sql(
        snapshot.read(), load_expected_sql("vehicle_state_snapshot"), awkward_dir
    )


def test_incremental_and_full_fact_refresh_match_reference_sql(
    spark, awkward_dir, warehouse
):
    raw_tables = read_raw_tables(spark, awkward_dir)
    fact = warehouse.table("registration_fact")
    for last_day in (20, 100, 365, 365):
        refresh_fact(
            {name: until(df, last_day) for name, df in raw_tables.items()}, fact, AS_OF
        )
    assert fact.version() == 3
    assert_matches_sql(
        fact.read(), load_expected_sql("registration_fact_incremental"), awkward_dir
    )
    refresh_fact(raw_tables, fact, AS_OF, full_refresh=True)
    assert_matches_sql(fact.read(), load_expected_sql("registration_fact"), awkward_dir)


def test_upsert_with_schema_evolution_is_idempotent(spark, warehouse):
    fact = warehouse.table("registration_fact")
    base_schema = "vehicle_sk string, _extracted_at timestamp"
    upsert_newer(
        make_dataframe(
            spark,
            f"{base_schema}, weight int",
            [("a", day(1), 900), ("b", day(2), 950)],
        ),
        fact,
    )
    updates_df = make_dataframe(
        spark, f"{base_schema}, price int", [("a", day(2), 5), ("b", day(3), 7)]
    )
    for _ in range(2):
        assert collect_sorted_rows(upsert_newer(updates_df, fact)) == [
            ("a", day(1), 900, None),
            ("b", day(3), None, 7),
        ]
    assert fact.version() == 2


def test_build_continues_on_warning_and_skips_downstream_models_on_error(
    spark, clean_dir, warehouse
):
    def run_build():
        result = Build(read_raw_tables(spark, clean_dir), warehouse, AS_OF).run()
        return result.failed, {
            name: s.status for name, s in result.statuses.items() if s.status != "pass"
        }

    assert run_build() == (False, {"stage_vehicles": "warn"})
    assert spark.table("stage_fuel").count() == 3
    assert warehouse.table("build_tests").read().count() == 32
    mart_rows = collect_sorted_rows(warehouse.table("electrification_mart").read())

    write_tables(
        clean_dir,
        raw_vehicles=[
            vehicle("NEW", on=2),
            vehicle("TYPO", on=2, first_registered="22020101"),
        ],
    )
    expected_statuses = {
        "stage_vehicles": "warn",
        "registration_fact": "error",
        "electrification_mart": "skipped",
    }
    assert run_build() == (True, expected_statuses)
    assert (
        collect_sorted_rows(warehouse.table("electrification_mart").read()) == mart_rows
    )
    assert warehouse.table("brand_dimension").version() == 2


def test_skipped_model_can_be_computed_on_demand(spark, clean_dir, warehouse):
    take_over(clean_dir, warehouse, AS_OF)
    duplicate_fuels = [
        {
            "kenteken": "NEW",
            "brandstof_omschrijving": "Diesel",
            "brandstof_volgnummer": n,
        }
        for n in ("1", "01")
    ]
    new_car = make_car_record(
        "NEW", "20260102", datum_eerste_tenaamstelling_in_nederland="20200101"
    )
    records_df = make_dataframe(
        spark,
        "source_records",
        [new_car, *(make_record("fuel", payload) for payload in duplicate_fuels)],
    )

    result = run_refresh(records_df, warehouse, day(3))
    assert (
        result.failed and result.build.statuses["registration_fact"].status == "skipped"
    )
    assert warehouse.table("registration_fact").version() == 1
    assert not warehouse.table("electrification_mart").exists()
    mart_df = result.build.model("electrification_mart")
    assert collect_sorted_rows(mart_df, "powertrain_class", "vehicles") == [
        ("Hybrid / PHEV", 1),
        ("ICE", 2),
    ]


def test_warehouse_reports_read_stored_models_and_match_reference_sql(
    spark, awkward_dir, warehouse
):
    warehouse.raw.adopt(awkward_dir)
    pre_build_df = discover_queries()["import_profile"](spark, warehouse.root)
    assert_matches_sql(pre_build_df, load_expected_sql("import_profile"), awkward_dir)

    take_over(awkward_dir, warehouse, AS_OF)
    backdated_fleet = Fleet(spark, awkward_dir, date(2020, 1, 1))
    for name in ("fuel_by_vehicle", "vehicle_enriched"):
        warehouse.publish(name, getattr(backdated_fleet, name))
    for name in (
        "inspection_expiry_by_age",
        "monthly_fleet_stock",
        "register_exit_rates",
    ):
        report_df = discover_queries()[name](spark, warehouse.root)
        assert all(warehouse.root in file for file in report_df.inputFiles())
        assert_matches_sql(report_df, load_expected_sql(name), awkward_dir)
    assert open_fleet(spark, warehouse.root).extracts == backdated_fleet.extracts


def test_marts_are_written_in_sort_order(spark, small_dir, warehouse):
    fleet = Fleet(spark, small_dir)
    counts = [
        row.total_vehicles
        for row in collect_in_file_order(
            warehouse.publish("brand_dimension", fleet.brand_dimension)
        )
    ]
    keys = [
        row[:2]
        for row in collect_in_file_order(
            warehouse.publish("electrification_mart", fleet.electrification_mart)
        )
    ]
    assert len(set(counts)) > 10 and counts == sorted(counts, reverse=True)
    assert len(keys) > 10 and keys == sorted(keys)


def test_refresh_recovers_from_interruption_at_each_stage(
    spark, clean_dir, tmp_path, stop_at_commit
):
    new_car = make_car_record(
        "NEW", "20260102", datum_eerste_tenaamstelling_in_nederland="20200101"
    )
    payload = {"kenteken": "NEW", "brandstof_omschrijving": "Elektriciteit"}
    child_records = [make_record("fuel", payload), make_record("body", payload)]
    records_df = make_dataframe(spark, "source_records", [new_car, *child_records])
    baseline, interrupted = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("smooth", "bumpy")
    )

    take_over(clean_dir, baseline, AS_OF)
    assert not run_refresh(records_df, baseline, day(3)).failed
    expected = read_stored_models(baseline)
    assert [row[1:3] for row in expected["electrification_mart"]] == [
        ("BEV", 1),
        ("Hybrid / PHEV", 1),
        ("ICE", 1),
    ]

    take_over(clean_dir, interrupted, AS_OF)
    for commit in (
        "raw/vehicles",
        "snapshots/",
        "marts/registration_fact",
        "reports/freshness",
    ):
        stop_at_commit(commit)
        with pytest.raises(InterruptedError):
            run_refresh(records_df, interrupted, day(3))
    assert (
        sum(run_refresh(records_df, interrupted, day(3)).extract.landed.values()) == 0
    )
    assert read_stored_models(interrupted) == expected
    assert (
        interrupted.table("registration_fact").version()
        == interrupted.table("vehicle_state_snapshot").version()
        == 2
    )


def test_full_refresh_closes_versions_of_deleted_vehicles(spark, clean_dir, warehouse):
    take_over(clean_dir, warehouse, AS_OF)
    run_refresh(
        make_dataframe(spark, "source_records", [make_car_record("A")]),
        warehouse,
        day(3),
        full=True,
    )
    history_df = warehouse.table("vehicle_state_snapshot").read()
    assert collect_sorted_rows(history_df, "licence_plate", "valid_to") == [
        ("A", None),
        ("B", day(3)),
        ("C", day(3)),
    ]


def test_same_day_rerun_is_idempotent_and_next_day_run_rebuilds(
    spark, clean_dir, warehouse
):
    def refresh_and_get_versions(run_at):
        build = run_refresh(
            make_dataframe(
                spark, "source_records", [make_car_record("NEW", "20260102")]
            ),
            warehouse,
            run_at,
        ).build
        assert (
            build.statuses["vehicle_enriched"].row_count
            == build.model("vehicle_enriched").count()
            == 4
        )
        return {
            name: warehouse.table(name).version()
            for name in LAYERS
            if name != "freshness"
        }

    take_over(clean_dir, warehouse, AS_OF)
    initial_versions = refresh_and_get_versions(day(3))
    assert refresh_and_get_versions(day(3)) == initial_versions
    assert (
        refresh_and_get_versions(day(4))["vehicle_enriched"]
        == initial_versions["vehicle_enriched"] + 1
    )


def test_refresh_reports_source_tests_once_for_current_extract(
    spark, clean_dir, warehouse, stop_at_commit
):
    plates = [None, None, "", "", "", "A", "a", "N", "N"]
    records_df = make_dataframe(
        spark,
        "source_records",
        [make_car_record(plate, "20260102") for plate in plates],
    )
    take_over(clean_dir, warehouse, AS_OF)
    stop_at_commit("reports/source_tests")
    with pytest.raises(InterruptedError):
        run_refresh(records_df, warehouse, day(2))
    for _ in range(2):
        assert not run_refresh(
            records_df, warehouse, day(2) + timedelta(hours=1)
        ).failed

    assert collect_sorted_rows(warehouse.table("source_tests").read()) == [
        ("raw_vehicles", "not_null", "kenteken", "error", 9, 2, 2, "error", day(2)),
        ("raw_vehicles", "unique", "kenteken", "error", 9, 2, 5, "error", day(2)),
    ]
    duplicates_df = Table(spark, f"{warehouse.failures_dir}/source_tests/unique").read()
    assert [plate for (plate,) in collect_sorted_rows(duplicates_df, "kenteken")] == [
        "",
        "",
        "",
        "N",
        "N",
    ]
