"""Tests comparing reports with hand-calculated results for a synthetic register of six cars.

A: battery-electric.
B: petrol, with a registration lag of exactly 60 days; no longer in the register.
C: hybrid, with a 61-day registration lag and late-arriving fuel rows; becomes uninsured.
D: hydrogen only; duplicated in the first extract.
E: battery-electric, with no brand; first appears in the second full extract.
F: no admission date; its fuel row has a lower-case plate.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.rows import (
    body,
    make_car_record,
    day,
    fuel,
    make_record,
    vehicle,
    write_tables,
)
from wagenpark.catalog import discover_queries

QUERIES = discover_queries()
HYBRID = "Hybrid / PHEV"
THIRD = 100 / 3
SIXTH = 100 / 6

EXPECTED = {
    "national_validation": [
        (2020, 3, 33.33, 50, 60, 16.67, 10, None),
        (2021, 2, 50, 50, 55.5, 0, 5.5, False),
        (2023, 1, 0, None, None, None, None, None),
    ],
    "national_gap_attribution": [
        (2020, 2, 1, 0, 100, 50, 60, -40, -50, 0, 10),
        (2021, 2, 0, 1, 0, 50, 55.5, 55.5, 0, 50, 5.5),
    ],
    "national_trend_agreement": [
        ("matched", 2, 7.75, None, 0, 1, 0),
        ("raw", 2, 16.085, -1, -16.67 / 4.5, 1, 0),
    ],
    "bev_share_by_year": [(2020, 1, 3, 33.33, None), (2021, 1, 2, 50, 16.67)],
    "bev_share_by_extract": [
        *((day(extract_day), 2020, 3, 1, THIRD) for extract_day in (1, 2, 3)),
        *((day(extract_day), 2021, 1, 0, 0) for extract_day in (1, 2)),
        (day(3), 2021, 2, 1, 50),
        *((day(extract_day), 2023, 1, 0, 0) for extract_day in (2, 3)),
    ],
    "scope_matched_shares": [
        *(("all", 2020, name, 1, 3, 33.33) for name in ("BEV", HYBRID, "ICE")),
        *(
            (scope, 2020, name, 1, 2, 50)
            for scope in ("not_import", "unknown_kept")
            for name in ("BEV", "ICE")
        ),
        *(
            (scope, 2021, name, 1, 2, 50)
            for scope in ("all", "not_import", "unknown_kept")
            for name in ("BEV", "FCEV")
        ),
        *((scope, 2023, "Unknown", 1, 1, 100) for scope in ("all", "unknown_kept")),
    ],
    "register_exit_rates": [
        *((2020, name, 1, 0, 0, THIRD, 50) for name in ("BEV", HYBRID)),
        (2020, "ICE", 1, 1, 100, THIRD, 0),
        *((2021, name, 1, 0, 0, 50, 50) for name in ("BEV", "FCEV")),
        (2023, "Unknown", 1, 0, 0, 100, 100),
    ],
    "tier_electrification": [
        (2020, "marginal", 3, 1, 1, THIRD, 1),
        (2021, "marginal", 1, 1, 0, 0, 0),
        (2021, "unbranded", 1, 0, 1, 100, 0),
        (2023, "marginal", 1, 1, 0, 0, 0),
    ],
    "top_models_per_brand": [
        ("X", 1, "One", 2, 1, 2 * THIRD),
        ("X", 2, "Two", 1, 0, THIRD),
    ],
    "import_profile": [
        ("domestic", "BEV", 2, 50, 0, 0),
        ("domestic", "FCEV", 1, 25, 0, None),
        ("domestic", "ICE", 1, 25, 60, 120),
        ("import", HYBRID, 1, 100, 61, 100),
        ("unknown", "Unknown", 1, 100, None, None),
    ],
    "emission_trend": [
        (2020, "BEV", 1, 1, 0, 0, None, 0, None),
        (2020, HYBRID, 1, 1, 1, 100, 30, 30, None),
        (2020, "ICE", 1, 1, 0, 120, None, 120, None),
        (2021, "BEV", 1, 0, 0, None, None, None, 0),
        (2021, "FCEV", 1, 0, 0, None, None, None, None),
        (2023, "Unknown", 1, 0, 0, None, None, None, None),
    ],
    "inspection_expiry_by_age": [
        *(
            (age, name, 1, 0, 1, None)
            for age, name in ((3, "Unknown"), (5, "BEV"), (5, "FCEV"), (6, HYBRID))
        ),
        (6, "BEV", 1, 0, 0, 0),
        (6, "ICE", 1, 1, 0, 100),
    ],
    "snapshot_run_summary": [
        (day(1), 4, 0, 0, 0, 0, 4),
        (day(2), 1, 0, 1, 0, 0, 5),
        (day(3), 1, 0, 0, 4, 1, 5),
    ],
    "state_change_log": [("C", day(2), "insured_indicator", "JA", "NEE")],
    "count_reconciliation": [
        ("electric", 4, 3, 1, -1, False),
        ("hydrogen", 1, 1, 0, 0, True),
    ],
    "fanout_profile": [
        *(("body", row_count, 1, 50, 50, 100) for row_count in (1, 3)),
        ("fuel", 1, 5, 5 * SIXTH, SIXTH, SIXTH),
        ("fuel", 2, 1, SIXTH, SIXTH, SIXTH),
    ],
    "satellite_coverage": [
        ("body", 6, 4, 2 * THIRD, 0, 0),
        ("fuel", 6, 1, SIXTH, 1, 1),
    ],
    "naive_join_inflation": [
        ("BEV", 2, 2, 0, THIRD, THIRD),
        *((name, 1, 1, 0, SIXTH, SIXTH) for name in ("FCEV", "ICE")),
        (HYBRID, 1, 2, 0, SIXTH, THIRD),
        ("Unknown", 1, 0, 1, SIXTH, 0),
    ],
    "hybrid_class_crosscheck": [
        ("BEV", None, 2, 100),
        (HYBRID, "OVC-HEV", 1, 100),
        *((name, None, 1, 100) for name in ("FCEV", "ICE", "Unknown")),
    ],
    "category_distribution": [
        *(
            ("fuel_type", name, n, 100 * n / 7)
            for name, n in (("Benzine", 2), ("Elektriciteit", 4), ("Waterstof", 1))
        ),
        *(
            ("fuel_combination", name, 1, SIXTH)
            for name in (None, "Benzine", "Benzine+Elektriciteit", "Waterstof")
        ),
        ("fuel_combination", "Elektriciteit", 2, THIRD),
        *(
            ("powertrain_class", name, 1, SIXTH)
            for name in ("FCEV", HYBRID, "ICE", "Unknown")
        ),
        ("powertrain_class", "BEV", 2, THIRD),
    ],
    "key_integrity": [
        (day(1), True, 5, 5, 0, 4, False),
        (day(2), False, 3, 3, 1, 2, False),
        (day(3), True, 5, 5, 0, 5, True),
        (day(4), True, 0, 0, 0, 0, True),
    ],
    "extract_cap_audit": [
        (day(1), True, 5, 5, True),
        (day(2), False, None, 3, False),
        (day(3), True, 6, 5, False),
        (day(4), True, None, 0, None),
    ],
    "extract_summary": [
        (day(1), 5, 3, 4, 4, 0, 25, 50),
        (day(2), 3, 3, 0, 2, 50, 50, 100),
        (day(3), 5, 1, 0, 5, 0, 20, 80),
    ],
    "satellite_delay": [
        (day(1), "body", 4, 2, 0, 2, None),
        (day(1), "fuel", 4, 3, 1, 0, 24),
        *(
            (day(extract_day), dataset, 1, 0, 0, 1, None)
            for extract_day, dataset in ((2, "body"), (2, "fuel"), (3, "body"))
        ),
        (day(3), "fuel", 1, 1, 0, 0, None),
    ],
    "plate_variants": [("f", "F", False, True, False, True)],
    "extract_watermarks": [
        (day(1), None, "20260102", 5, 2, 0, 0, 3),
        (day(2), "20260102", "20260102", 3, 0, 1, 0, 2),
        (day(3), "20260102", "20260102", 5, 0, 1, 1, 3),
    ],
    "watermark_missed_changes": [
        ("C", 2, "changed", "at_watermark"),
        ("OLD", 3, "new", "below_watermark"),
        ("UNDATED", 4, "new", "no_date"),
    ],
}


def make_car_rows(plate, days, registered, admitted, **fields):
    return [
        vehicle(
            plate, extract_day, registered, datum_eerste_toelating=admitted, **fields
        )
        for extract_day in days
    ]


def make_brand_x_fields(model, price, **fields):
    return {"merk": "X", "handelsbenaming": model, "catalogusprijs": price} | fields


def make_registry_tables():
    car_a_fields = make_brand_x_fields(
        "One", "40000", datum_tenaamstelling="20260101", vervaldatum_apk="20260701"
    )
    car_c_fields = make_brand_x_fields("Two", "30000", datum_tenaamstelling="20260102")
    records = [
        make_car_record("A", "20260101"),
        make_car_record("A", "20260101", vervaldatum_apk=" 20260701"),
        make_car_record("C", "20260102", wam_verzekerd="Ja"),
        make_car_record("OLD", "20250101"),
        make_car_record("UNDATED", None),
        make_car_record("LANDS", "20260103"),
    ]
    return {
        "raw_vehicles": [
            *make_car_rows("A", (1, 3), "20200115", "20200115", **car_a_fields),
            *make_car_rows(
                "B",
                (1,),
                "20200601",
                "20200402",
                **make_brand_x_fields("One", "20000", vervaldatum_apk="20260630"),
            ),
            *make_car_rows(
                "C", (1,), "20200601", "20200401", wam_verzekerd="Ja", **car_c_fields
            ),
            *make_car_rows(
                "C", (2, 3), "20200601", "20200401", wam_verzekerd="Nee", **car_c_fields
            ),
            *make_car_rows("D", (1, 1, 3), "20210301", "20210301", merk="Y"),
            *make_car_rows("E", (3,), "20210301", "20210301"),
            *make_car_rows("F", (2, 3), "20230101", None, merk="Y"),
            vehicle(None, 2),
        ],
        "raw_fuel": [
            fuel("A", "Elektriciteit", co2_uitstoot_gecombineerd="0"),
            fuel("B", "Benzine", co2_uitstoot_gecombineerd="120"),
            fuel(
                "C",
                "Benzine",
                "1",
                2,
                co2_uitstoot_gecombineerd="100",
                co2_uitstoot_gewogen="30",
            ),
            fuel(
                "C",
                "Elektriciteit",
                "2",
                2,
                klasse_hybride_elektrisch_voertuig="OVC-HEV",
            ),
            fuel("D", "Waterstof"),
            fuel("E", "Elektriciteit", on=3),
            fuel("f", "Elektriciteit", on=2),
        ],
        "raw_body": [
            body("A", "Sedan"),
            *(body("B", "Sedan", sequence) for sequence in "123"),
        ],
        "source_records": [
            record | {"record_id": record_id}
            for record_id, record in enumerate(records)
        ],
        "extract_runs": [
            (day(1), True),
            (day(2), False),
            (day(3), True),
            (day(4), True),
        ],
        "extract_caps": [(day(1), 5), (day(2), None), (day(3), 6)],
        "national_figures": [
            (2020, 9, Decimal("60.00")),
            (2021, 9, Decimal("55.50")),
            (2023, 9, None),
        ],
    }


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("register"), **make_registry_tables())


@pytest.fixture(scope="module")
def reports(spark, register):
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_sorted_rows(query(spark, register)), QUERIES[name]
            )
            for name in EXPECTED
        }


def round_rows(rows):
    return sort_rows(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert round_rows(reports[name].result()) == round_rows(EXPECTED[name])


def test_trailing_share_spans_twelve_calendar_months(spark, register):
    trend = {
        month: metrics
        for month, *metrics in collect_sorted_rows(
            QUERIES["monthly_bev_trend"](spark, register)
        )
    }
    assert len(trend) == 198
    assert trend[date(2020, 12, 1)] == [0, 0, None, pytest.approx(THIRD), 1]
    assert trend[date(2021, 1, 1)] == [0, 0, None, 0, 1]
    assert trend[date(2021, 3, 1)] == [2, 1, 50, 25, 2]


def test_column_profile_reports_fill_rate_and_typed_min_max(spark, register):
    profile = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            QUERIES["column_profile"](spark, register)
        )
    }
    assert profile["co2_combined_gkm"] == [6, 3, "0", "120", 50]
    assert profile["seat_count"] == [6, 0, None, None, 0]


def test_stratified_sample_takes_lowest_ten_percent_of_hashes_per_year_rounded_up(
    spark, tmp_path
):
    plates = [f"P{i}" for i in range(11)]
    rows = [
        *map(vehicle, plates * 2),
        vehicle("ALONE", 1, "19990101"),
        vehicle("UNDATED", 1, None),
    ]
    first, second, *_ = sorted(
        plates, key=lambda plate: md5(plate.encode()).hexdigest()
    )
    sample_df = QUERIES["stratified_year_sample"](
        spark, write_tables(tmp_path, raw_vehicles=rows)
    )
    assert collect_sorted_rows(sample_df) == sort_rows(
        [("ALONE", 1999, 1, 1), (first, 2020, 1, 5.5), (second, 2020, 2, 5.5)]
    )


def test_schema_discovery_respects_fifty_record_sample_boundary(spark, tmp_path):
    fuels = [
        None,
        {"never": None},
        *[{}] * 48,
        {"last": "😀" * 45},
        {"last": "later", "Missed": ""},
    ]
    vehicles = [
        {"voertuigsoort": "Bus", "assen": "3"},
        {"voertuigsoort": "Personenauto"},
    ]
    records = [
        *(make_record("fuel", payload) for payload in fuels),
        *(make_record("vehicles", payload) for payload in vehicles),
    ]
    data_dir = write_tables(
        tmp_path,
        source_records=[*records[::-1], make_record("body", '{"lengte": 1.50}')],
    )
    assert collect_sorted_rows(QUERIES["schema_discovery"](spark, data_dir)) == [
        ("body", "lengte", 1, 1, "1.50", True),
        ("fuel", "Missed", 1, 51, "", False),
        ("fuel", "last", 2, 51, "😀" * 44, True),
        ("vehicles", "voertuigsoort", 1, 1, "Personenauto", True),
    ]


def test_schema_drift_field_coverage_and_date_consistency_reports(spark, tmp_path):
    fuel_field = "brandstof_omschrijving"
    iso_timestamp = "2026-01-01T00:00:00.000"
    date_pairs = [
        ("20260101", iso_timestamp),
        ("20260102", iso_timestamp),
        ("20260101", "2026-02-30"),
        ("20260230", iso_timestamp),
    ]
    records = [
        make_record("fuel", {fuel_field: " LPG", "geluid": ""}, day(1)),
        make_record("fuel", {fuel_field: "lpg", "geluid": None}, day(2)),
        make_record("fuel", {fuel_field: "Diesel"}, day(2)),
        make_record("fuel", None, day(3)),
        *(
            make_record(
                "vehicles", {"vervaldatum_apk": compact, "vervaldatum_apk_dt": iso}
            )
            for compact, iso in date_pairs
        ),
    ]
    data_dir = write_tables(
        tmp_path, source_records=records, raw_vehicles=(), raw_fuel=(), raw_body=()
    )

    drift_rows = collect_sorted_rows(QUERIES["schema_drift"](spark, data_dir))
    drift = {
        field: metrics for dataset, field, *metrics in drift_rows if dataset == "fuel"
    }
    assert drift[fuel_field] == ["declared", day(1), day(2), 2, 0]
    assert drift["geluid"] == ["undeclared", day(1), day(1), 1, 1]
    assert drift["kenteken"] == ["missing", None, None, 0, 2]
    assert collect_sorted_rows(QUERIES["fuel_field_coverage"](spark, data_dir)) == [
        ("Diesel", fuel_field, 1, 1, 100),
        ("Diesel", "geluid", 1, 0, 0),
        ("Lpg", fuel_field, 2, 2, 100),
        ("Lpg", "geluid", 2, 1, 50),
    ]
    outcomes = collect_sorted_rows(
        QUERIES["date_twin_check"](spark, data_dir).filter("outcome != 'neither'")
    )
    assert outcomes == [
        ("vervaldatum_apk", outcome, 1)
        for outcome in ("agree", "differ", "only_plain", "only_twin")
    ]
