"""Tests for extracts, backfills, merges and validation, including reruns and interruptions. All records are synthetic."""

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.rows import (
    make_car_record,
    day,
    make_dataframe,
    make_record,
    vehicle,
    write_tables,
)
from wagenpark.catalog import load_expected_sql
from wagenpark.ingest import capped, landing
from wagenpark.ingest.capped import bounded_extract
from wagenpark.ingest.changes import store_change_sets
from wagenpark.ingest.extract import (
    backfill_satellites,
    run_extract,
    run_full_extract,
    run_stratified_extract,
)
from wagenpark.ingest.lookups import plan_lookup_requests
from wagenpark.ingest.merge import (
    merge_satellite_rows,
    merge_new_extracts,
    merge_vehicles,
)
from wagenpark.ingest.quarantine import validate_and_route_records
from wagenpark.ingest.raw_zone import RawZone
from wagenpark.models.extracts import list_landed_extracts
from wagenpark.quality.landed import repeated_plates
from wagenpark.sources.schemas import DATASETS
from wagenpark.sources.tables import read_table
from wagenpark.storage.table import Table

ZERO_ROW_COUNTS = {"vehicles": 0, "fuel": 0, "body": 0}


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, f"{tmp_path}/raw")


@pytest.fixture
def feed(spark):
    return lambda *records: make_dataframe(spark, "source_records", records)


def entry(dataset, plate):
    return make_record(dataset, {"kenteken": plate})


def plates(raw, dataset="vehicles"):
    return [plate for (plate,) in collect_sorted_rows(raw.read(dataset), "kenteken")]


def test_initial_load_lands_only_in_scope_cars_and_their_satellites(raw, feed):
    source_df = feed(
        make_car_record("A"),
        make_car_record("A"),
        make_car_record(""),
        make_car_record("OLD", datum_eerste_toelating="20141231"),
        make_car_record("BUS", voertuigsoort="Bus"),
        *(entry("fuel", plate) for plate in ("A", "a", "", "OLD")),
        entry("body", "BUS"),
    )
    report = run_extract(source_df, raw, day(9), min_admission_year=2015)
    assert (report.watermark, report.landed) == (
        None,
        {"vehicles": 3, "fuel": 1, "body": 0},
    )
    assert collect_sorted_rows(raw.read("fuel"), "kenteken", "_extracted_at") == [
        ("A", day(9))
    ]
    assert not raw.tables["body"].exists()


def test_preserves_fields_with_invalid_or_reserved_column_names(raw, feed):
    invalid_fields = {
        "Kenteken": "x",
        "row_id": "y",
        "_other_fields": "z",
        "lengte\n": "w",
    }
    run_extract(
        feed(
            make_car_record("A", lengte=" 412", **invalid_fields),
            make_car_record("B", lengte=5),
        ),
        raw,
        day(1),
    )
    assert collect_sorted_rows(
        raw.read("vehicles"), "kenteken", "lengte", landing.OTHER_FIELDS
    ) == [
        ("A", " 412", list(invalid_fields.items())),
        ("B", "5", []),
    ]


def test_duplicates_conflict_when_only_other_fields_differ(raw, feed):
    run_extract(
        feed(
            *(
                make_car_record(plate, Kleur=colour)
                for plate, colour in ("Ax", "Ay", "Bx", "Bx")
            )
        ),
        raw,
        day(1),
    )
    assert collect_sorted_rows(
        repeated_plates(raw.read("vehicles")), "kenteken", "conflicting"
    ) == [("A", True), ("B", False)]


def test_sparse_field_keeps_its_column_in_wide_schema(raw, feed):
    extra_fields = {f"veld_{i}": str(i) for i in range(600)}
    run_extract(feed(make_car_record("A", "20260101", zuinig="Ja")), raw, day(1))
    new_records = [
        make_car_record("B", "20260102", zuinig="Nee"),
        *(make_car_record(plate, "20260102", **extra_fields) for plate in "CD"),
    ]
    run_extract(feed(*new_records), raw, day(2))
    landed_df = raw.read("vehicles")
    assert (
        extra_fields.keys() < set(landed_df.columns)
        and landing.OTHER_FIELDS not in landed_df.columns
    )
    assert collect_sorted_rows(landed_df, "zuinig", "veld_599") == [
        (None, "599"),
        (None, "599"),
        ("Ja", None),
        ("Nee", None),
    ]


def test_landing_records_extract_metadata_without_caching(raw, feed, monkeypatch):
    source_df = feed(
        make_car_record("A", "20260105"),
        make_car_record("B", "20260103"),
        entry("fuel", "A"),
    )
    monkeypatch.setattr(type(source_df), "persist", None)
    run_extract(source_df, raw, day(6))
    run_full_extract(source_df, raw, day(7))
    assert raw.watermark() == "20260105"
    assert raw.extracts("vehicles") == [(day(6), 2, False), (day(7), 2, True)]
    assert raw.extracts("fuel") == list_landed_extracts(
        raw.read("fuel"), raw.extract_runs()
    )


def test_incremental_extract_adds_newer_cars_and_evolves_schema_idempotently(raw, feed):
    initial_records = [make_car_record("A", "20260105"), entry("fuel", "A")]
    run_extract(feed(*initial_records), raw, day(6))
    source_df = feed(
        *initial_records,
        make_car_record("SAME DAY", "20260105"),
        make_car_record("B", "20260106", lengte="400"),
    )
    report = run_extract(source_df, raw, day(7))
    assert (report.watermark, report.landed) == (
        "20260105",
        ZERO_ROW_COUNTS | {"vehicles": 1},
    )
    assert collect_sorted_rows(raw.read("vehicles"), "kenteken", "lengte") == [
        ("A", None),
        ("B", "400"),
    ]
    assert run_extract(source_df, raw, day(8)).landed == ZERO_ROW_COUNTS
    assert raw.tables["vehicles"].version() == 2


def test_initial_load_is_idempotent_when_no_watermark_is_set(raw, feed):
    source_df = feed(make_car_record("UNDATED", registered=None))
    assert [
        run_extract(source_df, raw, day(1)).landed["vehicles"] for _ in range(2)
    ] == [1, 0]


def test_future_watermark_logs_warning(raw, feed, caplog):
    run_extract(feed(make_car_record("TYPO", "29260101")), raw, day(1))
    assert (
        run_extract(feed(make_car_record("A", "20260102")), raw, day(2)).landed
        == ZERO_ROW_COUNTS
    )
    assert "'29260101' lies ahead" in caplog.text


def test_inclusive_watermark_lands_same_day_records_without_duplicates(raw, feed):
    initial_record = make_car_record("A", "20260105")
    run_extract(feed(initial_record), raw, day(5))
    source_df = feed(
        initial_record,
        make_car_record("SAME DAY", "20260105"),
        make_car_record("EARLIER", "20260104"),
    )
    for run_day in (6, 7):
        run_extract(source_df, raw, day(run_day), inclusive=True)
        assert plates(raw) == ["A", "SAME DAY"]


def test_inclusive_extract_on_imported_tables_lands_only_new_and_changed_cars(
    raw, feed, tmp_path
):
    common_fields = {
        "voertuigsoort": "Personenauto",
        "datum_eerste_toelating": "20200101",
        "datum_tenaamstelling": "20260105",
    }
    existing_rows = [
        vehicle(plate, first_registered=None, **common_fields)
        for plate in ("SAME", "CHANGED", None)
    ]
    raw.adopt(write_tables(tmp_path / "data", raw_vehicles=existing_rows), ["vehicles"])
    incoming_records = [
        make_car_record(plate, "20260105") for plate in ("SAME", "NEW", None)
    ]
    run_extract(
        feed(*incoming_records, make_car_record("CHANGED", "20260105", merk="")),
        raw,
        day(6),
        inclusive=True,
    )
    assert collect_sorted_rows(raw.last_landed("vehicles"), "kenteken") == [
        ("CHANGED",),
        ("NEW",),
    ]


def test_stratified_extract_samples_each_year_with_satellites_idempotently(raw, feed):
    dates_by_plate = {
        f"{year}-{i}": f"{year}0601"
        for year, count in ((2019, 4), (2020, 5))
        for i in range(count)
    }
    cars = [
        make_car_record(
            plate, datum_eerste_tenaamstelling_in_nederland=first_registered
        )
        for plate, first_registered in dates_by_plate.items()
    ]
    source_df = feed(*cars, *(entry("fuel", plate) for plate in dates_by_plate))
    assert [
        run_stratified_extract(source_df, raw, day(1), one_in=2).landed["vehicles"]
        for _ in range(2)
    ] == [5, 0]
    assert [plate[:4] for plate in plates(raw)] == ["2019"] * 2 + ["2020"] * 3
    assert plates(raw, "fuel") == plates(raw)


def test_bounded_extract_prefilters_to_near_cap_before_ranking(feed, monkeypatch):
    ranked_row_counts = []
    original_with_rank = capped.with_rank
    monkeypatch.setattr(
        capped,
        "with_rank",
        lambda df, order: ranked_row_counts.append(df.count())
        or original_with_rank(df, order),
    )
    ids = [-(2**63), *range(-50, 950), 2**63 - 1]
    source_df = feed(
        *(make_car_record("A") | {"record_id": record_id} for record_id in ids)
    )
    assert collect_sorted_rows(bounded_extract(source_df, cap=100), "record_id") == [
        (record_id,) for record_id in ids[:100]
    ]
    assert 100 <= ranked_row_counts[0] <= 112
    assert [bounded_extract(source_df, cap).count() for cap in (0, 5000)] == [
        0,
        len(ids),
    ]


def test_lookup_requests_batch_distinct_raw_plates_per_extract(spark):
    rows = [vehicle(plate) for plate in ("b", "B", "B", " B", "é", "A", "", None)] + [
        vehicle("A", 2),
        vehicle("", 3),
    ]
    assert collect_sorted_rows(
        plan_lookup_requests(
            make_dataframe(spark, "raw_vehicles", rows), plates_per_request=2
        )
    ) == [
        (day(1), 0, 2, [" B", "A"]),
        (day(1), 1, 2, ["B", "b"]),
        (day(1), 2, 1, ["é"]),
        (day(2), 0, 1, ["A"]),
    ]


def test_capped_extract_includes_entire_last_day_to_avoid_skipping_records(raw, feed):
    dates_by_plate = {
        "E": "20260104",
        "A": "20260101",
        "C": "20260102",
        "B": "20260102",
        "D": "20260103",
        "UNDATED": None,
    }
    source_df = feed(
        *(
            make_car_record(plate, registered)
            for plate, registered in dates_by_plate.items()
        )
    )
    run_extract(source_df, raw, day(5), cap=2)
    assert plates(raw) == ["A", "B", "C", "UNDATED"]
    run_extract(source_df, raw, day(6), cap=2)
    assert plates(raw) == sorted(dates_by_plate)


def test_full_extract_ignores_watermark_and_is_recorded_once(raw, feed):
    source_df = feed(make_car_record("A"))
    run_extract(source_df, raw, day(1))
    assert [
        run_full_extract(source_df, raw, day(2)).landed["vehicles"] for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(raw.extract_runs()) == [(day(2), True)]


@pytest.mark.parametrize(
    "commit", ["raw/_batches", "raw/body", "raw/fuel", "raw/vehicles"]
)
def test_interrupted_extract_preserves_watermark_and_retry_lands_exactly_once(
    raw, feed, stop_at_commit, commit
):
    source_df = feed(make_car_record("A"), entry("fuel", "A"), entry("body", "A"))
    stop_at_commit(commit)
    with pytest.raises(InterruptedError):
        run_extract(source_df, raw, day(1))
    assert plates(raw) == []
    run_extract(source_df, raw, day(2))
    vehicles, fuel, body = (
        collect_sorted_rows(raw.read(dataset), "kenteken", "_extracted_at")
        for dataset in DATASETS
    )
    assert len(vehicles) == 1 and vehicles == fuel == body


def test_backfill_lands_available_satellites_and_reports_missing_counts(raw, feed):
    run_extract(
        feed(
            make_car_record("A"),
            make_car_record("B"),
            make_car_record(""),
            entry("fuel", "A"),
        ),
        raw,
        day(1),
    )
    source_df = feed(
        *(entry("fuel", plate) for plate in ("A", "B", "B", "", "UNKNOWN")),
        entry("body", "A"),
    )
    first_report, second_report = (
        backfill_satellites(source_df, raw, day(run_day)) for run_day in (2, 3)
    )
    assert (first_report.landed, second_report.landed) == (
        {"fuel": 2, "body": 1},
        {"fuel": 0, "body": 0},
    )
    assert (
        first_report.still_lacking
        == second_report.still_lacking
        == {"fuel": 0, "body": 1}
    )
    assert plates(raw, "fuel") == ["A", "B", "B"]


def test_cap_applies_after_scope_filter(feed):
    records = [
        make_car_record("BUS", voertuigsoort="Bus"),
        *(make_car_record(plate) for plate in "ABCD"),
    ]
    capped_df = bounded_extract(feed(*reversed(records)), cap=3, page_size=2)
    assert collect_sorted_rows(
        capped_df, "kenteken", "record_position", "page_offset"
    ) == [("A", 0, 0), ("B", 1, 0), ("C", 2, 2)]


def test_merge_handles_out_of_order_overlapping_and_empty_batches(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_tables(tmp_path / "data", **tables)
    vehicles_table, fuel_table, null_key_table = (
        Table(spark, f"{tmp_path}/{name}") for name in ("vehicles", "fuel", "aside")
    )
    for batch in (slice(200, None), slice(0, 0), slice(0, 250), slice(300, 400)):
        merge_vehicles(
            make_dataframe(spark, "raw_vehicles", tables["raw_vehicles"][batch]),
            vehicles_table,
            null_key_table,
        )
        merge_satellite_rows(
            make_dataframe(spark, "raw_fuel", tables["raw_fuel"][batch]),
            fuel_table,
            "fuel",
        )
    assert_matches_sql(
        vehicles_table.read(), load_expected_sql("merge_vehicle_extracts"), data_dir
    )
    assert_matches_sql(
        fuel_table.read(), load_expected_sql("merge_fuel_extracts"), data_dir
    )
    assert_matches_sql(
        null_key_table.read(),
        "SELECT DISTINCT * FROM raw_vehicles WHERE kenteken IS NULL",
        data_dir,
    )


def test_merges_only_new_extracts_and_extracts_with_late_arriving_rows(spark, tmp_path):
    def run_merge(*rows):
        return [
            e.extracted_at
            for e in merge_new_extracts(
                make_dataframe(spark, "raw_vehicles", rows), "vehicles", tmp_path
            )
        ]

    rows = [vehicle("A"), vehicle("B", on=2)]
    assert (run_merge(*rows), run_merge(*rows)) == ([day(1), day(2)], [])
    assert run_merge(*rows, vehicle("B"), vehicle("A", on=3)) == [day(1), day(3)]
    current_df = Table(spark, f"{tmp_path}/vehicles").read()
    assert collect_sorted_rows(current_df, "kenteken", "_extracted_at") == [
        ("A", day(3)),
        ("B", day(2)),
    ]


def test_change_sets_are_stored_incrementally_and_recomputed_for_late_arriving_rows(
    spark, awkward_dir, tmp_path
):
    raw_df, runs_df = (
        read_table(spark, awkward_dir, name)
        for name in ("raw_vehicles", "extract_runs")
    )
    early_extracts_df = raw_df.filter(raw_df["_extracted_at"] <= day(50))
    changes_table = Table(spark, str(tmp_path))
    for df in (
        early_extracts_df.filter("kenteken < 'P3'"),
        early_extracts_df,
        raw_df,
        raw_df,
    ):
        store_change_sets(df, list_landed_extracts(df, runs_df), changes_table)
    assert (changes_table.version(), len(changes_table.unused_parts())) == (3, 1)
    assert_matches_sql(
        changes_table.read(), load_expected_sql("full_extract_diff"), awkward_dir
    )


def test_every_source_record_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    source_df = read_table(spark, awkward_dir, "source_records")
    output_dfs = [validate_and_route_records(source_df, str(tmp_path))]
    output_dfs += [
        Table(spark, f"{tmp_path}/accepted/{dataset}").read() for dataset in DATASETS
    ]
    written_rows = [
        row
        for df in output_dfs
        for row in collect_sorted_rows(df, "record_id", "payload")
    ]
    assert sorted(written_rows) == collect_sorted_rows(
        source_df, "record_id", "payload"
    )
