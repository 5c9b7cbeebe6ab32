"""End-to-end tests for saved pages, from ingestion to the mart. All pages are synthetic."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support.compare import sort_rows, collect_sorted_rows, run_sql
from tests.support.rows import day, make_dataframe, make_page, write_tables
from wagenpark.catalog import load_expected_sql
from wagenpark.plans.queries import land_saved_pages
from wagenpark.plans.refresh import refresh_from_pages
from wagenpark.plans.warehouse import Warehouse
from wagenpark.settings import REPORTING_TIME
from wagenpark.sources.schemas import DATASETS

ELECTRIC = {
    "kenteken": "A",
    "brandstof_volgnummer": 1,
    "brandstof_omschrijving": "Elektriciteit",
}


def make_car(plate, year=2020):
    return {
        "kenteken": plate,
        "datum_eerste_tenaamstelling_in_nederland": f"{year}0601",
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def land(spark, warehouse):
    return lambda pages, on: refresh_from_pages(
        make_dataframe(spark, "source_pages", pages), warehouse, day(on)
    )


def read_mart_rows(warehouse):
    return collect_sorted_rows(
        warehouse.table("electrification_mart").read(),
        "registration_year",
        "powertrain_class",
        "vehicles",
    )


def test_deferred_request_is_ingested_and_updates_mart_when_complete(warehouse, land):
    pages = [
        make_page(1, 2, [make_car("A", 2019)]),
        make_page(1, 0, [make_car("A", 2021), make_car("A", 2020)]),
        make_page(2, 0, [ELECTRIC, {}], dataset="fuel"),
        make_page(3, 0, [{"kenteken": "A", "assen": 2}], dataset="axles"),
    ]
    first_run = land(pages, on=1)
    assert (
        first_run.landed,
        collect_sorted_rows(first_run.held_back, "request_id"),
    ) == ({"axles": 1, "vehicles": 3}, [(2,)])
    assert collect_sorted_rows(
        warehouse.raw.table("axles").read(), "assen", "_extracted_at"
    ) == [("2", day(1))]
    assert read_mart_rows(warehouse) == [(2020, "Unknown", 1)]

    pages += [
        make_page(2, 2, [], dataset="fuel"),
        make_page(1, 2, [make_car("A", 2019)]),
    ]
    assert land(pages, on=2).landed == {"fuel": 2}
    assert read_mart_rows(warehouse) == [(2020, "BEV", 1)]
    assert warehouse.table("held_requests").read().count() == 0

    assert land(pages, on=2).landed == {}
    assert warehouse.raw.versions() == {"raw_vehicles": 1, "raw_fuel": 1, "raw_body": 0}
    assert warehouse.table("electrification_mart").version() == 2


def test_ids_can_be_reused_across_client_runs(land):
    page = make_page(1, 0, [make_car("A")])
    assert [
        land([page | {"fetched_at": day(run_day)}], run_day).landed
        for run_day in (1, 2)
    ] == [{"vehicles": 1}] * 2


@pytest.mark.parametrize(
    "commit", ["raw/_batches", "raw/vehicles", "electrification_mart"]
)
def test_restart_ingests_each_record_exactly_once(
    warehouse, land, stop_at_commit, commit
):
    pages = [
        make_page(1, 0, [make_car("A")]),
        make_page(2, 0, [ELECTRIC], dataset="fuel"),
    ]
    stop_at_commit(commit)
    with pytest.raises(InterruptedError):
        land(pages, on=1)
    land(pages, on=2)
    assert [warehouse.raw.read(dataset).count() for dataset in DATASETS] == [1, 1, 0]
    assert read_mart_rows(warehouse) == [(2020, "BEV", 1)]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_land_saved_pages_matches_reference_sql(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    saved_pages = run_sql("FROM followup_pages", data_dir)
    pq.write_table(saved_pages, tmp_path / "source_pages.parquet")
    is_complete = dict(
        collect_sorted_rows(
            run_sql(load_expected_sql("pagination_audit"), tmp_path),
            "request_id",
            "complete",
        )
    )
    landed_rows = [
        row
        for row in collect_sorted_rows(
            run_sql(load_expected_sql("read_source_pages"), tmp_path)
        )
        if is_complete[row[1]]
    ]

    pages_by_id = {row["page_id"]: row for row in saved_pages.to_pylist()}
    new_rows = defaultdict(list)
    for row_id, (page_id, _, dataset, position, *_) in enumerate(landed_rows):
        fields = json.loads(pages_by_id[page_id]["response"], parse_int=str)[
            position - pages_by_id[page_id]["page_offset"]
        ]
        new_rows[dataset].append(
            fields | {"row_id": row_id, "_extracted_at": REPORTING_TIME}
        )
    existing_rows = {
        name: run_sql(f"FROM raw_{name}", data_dir).to_pylist() for name in DATASETS
    }
    write_tables(
        tmp_path,
        **{f"raw_{name}": existing_rows[name] + new_rows[name] for name in DATASETS},
    )
    fact = run_sql(load_expected_sql("registration_fact"), tmp_path)
    facts_by_plate = {
        plate: values
        for plate, *values in collect_sorted_rows(
            fact, "licence_plate", "nl_registration_year", "powertrain_class"
        )
    }

    expected = [
        (*row, *facts_by_plate.get(row[4], (None, None)), REPORTING_TIME)
        for row in landed_rows
    ]
    assert expected and collect_sorted_rows(
        land_saved_pages(spark, data_dir)
    ) == sort_rows(expected)
