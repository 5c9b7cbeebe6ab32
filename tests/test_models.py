"""Tests for the data models' business rules, using handwritten rows."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import body, fuel, vehicle, write_tables
from wagenpark.models.fleet import Fleet


@pytest.fixture
def fleet(spark, tmp_path):
    def build_fleet(vehicles=(), fuels=(), bodies=()):
        data_dir = write_tables(
            tmp_path, raw_vehicles=vehicles, raw_fuel=fuels, raw_body=bodies
        )
        return Fleet(spark, data_dir, as_of=date(2026, 7, 1))

    return build_fleet


def test_deduplication_prefers_latest_extract_over_higher_row_id(fleet):
    latest = vehicle(
        "A", on=2, merk=" bëtix ", catalogusprijs="10.005", massa_ledig_voertuig="n.b."
    )
    rows = [
        vehicle("A", on=2, row_id=0),
        latest,
        latest,
        vehicle("A", on=1),
        vehicle(None),
        vehicle(""),
        vehicle("a"),
    ]
    assert collect_sorted_rows(
        fleet(rows).stage_vehicles,
        "licence_plate",
        "brand",
        "catalogue_price_eur",
        "kerb_weight_kg",
    ) == [
        ("", None, None, None),
        ("A", "BËTIX", Decimal("10.01"), None),
        ("a", None, None, None),
    ]


def test_later_extract_replaces_all_fuel_rows_per_plate(fleet):
    earlier_rows = [
        fuel("A", "Benzine"),
        fuel("A", "LPG", "2"),
        fuel("B", "Diesel"),
        fuel("C", "Diesel"),
    ]
    staged_df = fleet(
        fuels=[*earlier_rows, fuel("A", "BENZINE", on=2), fuel("B", None, on=2)]
    ).stage_fuel
    assert collect_sorted_rows(staged_df, "licence_plate", "fuel_type") == [
        ("A", "Benzine"),
        ("C", "Diesel"),
    ]


def test_powertrain_class_is_derived_from_distinct_fuels(fleet):
    expected = {
        "Benzine": ("ICE", "Benzine"),
        "benzine,BENZINE": ("ICE", "Benzine"),
        "Elektriciteit,LNG": ("BEV", "Elektriciteit+Lng"),
        "LPG,Elektriciteit,Benzine": ("Hybrid / PHEV", "Benzine+Elektriciteit+Lpg"),
        "Waterstof,Elektriciteit": ("FCEV", "Elektriciteit+Waterstof"),
        "Benzine\t": ("Unknown", "Benzine\t"),
        "  ": ("Unknown", None),
    }
    fuels = [
        fuel(plate, name, str(n))
        for plate in expected
        for n, name in enumerate(plate.split(","))
    ]
    expected["no fuel rows"] = ("Unknown", None)
    enriched_df = fleet(
        [vehicle(plate) for plate in expected], [*fuels, fuel("no vehicle", "Diesel")]
    ).vehicle_enriched
    assert collect_sorted_rows(
        enriched_df, "licence_plate", "powertrain_class", "fuel_combination"
    ) == sorted((plate, *values) for plate, values in expected.items())


def test_primary_body_uses_lowest_sequence_number_with_invalid_values_last(fleet):
    bodies = [
        *(
            body("A", name, sequence)
            for name, sequence in [
                ("tied", "9"),
                ("ninth", "09"),
                ("ten", "10"),
                ("?", "x"),
            ]
        ),
        body("B", "unnumbered", None, on=2),
        body("B", "outdated", "1"),
    ]
    assert collect_sorted_rows(fleet(bodies=bodies).primary_body, "body_type") == [
        ("ninth",),
        ("unnumbered",),
    ]


def test_flags_handle_boundary_values_and_propagate_nulls(fleet):
    admission = {"datum_eerste_toelating": "20231231"}
    rows = [
        vehicle(
            "A",
            first_registered="20240229",
            vervaldatum_apk="20260701",
            export_indicator="Nee",
            **admission,
        ),
        vehicle(
            "B",
            first_registered="20240301",
            vervaldatum_apk="20260630",
            export_indicator=" ja",
            **admission,
        ),
        vehicle("C", first_registered="20271231"),
        vehicle("D", first_registered=None),
    ]
    columns = (
        "licence_plate",
        "is_import",
        "apk_expired",
        "is_exported",
        "vehicle_age_years",
        "nl_registration_month",
    )
    assert collect_sorted_rows(fleet(rows).registration_fact, *columns) == [
        ("A", False, False, False, 2, date(2024, 2, 1)),
        ("B", True, True, True, 2, date(2024, 3, 1)),
        ("C", None, None, None, -1, date(2027, 12, 1)),
    ]


def test_brand_prices_round_half_away_from_zero(fleet):
    prices = {
        "EVEN": ["1", "9999", "10002", "90000"],
        "NEGATIVE": ["-1", "-2"],
        "UNPRICED": [None],
        " ": ["5"],
    }
    rows = [
        vehicle(f"{b}{p}", merk=b, catalogusprijs=p)
        for b, brand_prices in prices.items()
        for p in brand_prices
    ]
    assert collect_sorted_rows(
        fleet(rows).brand_dimension,
        "brand",
        "avg_catalogue_price_eur",
        "median_catalogue_price_eur",
    ) == [
        ("EVEN", 27501.0, 10001.0),
        ("NEGATIVE", -2.0, -2.0),
        ("UNPRICED", None, None),
    ]


def test_yearly_share_change_uses_rounded_shares_and_skips_missing_years(fleet):
    fuel_codes_by_year = {2009: "E", 2020: "EDD", 2021: "D", 2022: "EED", 2027: "E"}
    cars = [
        (f"{year}-{n}", year, code)
        for year, codes in fuel_codes_by_year.items()
        for n, code in enumerate(codes)
    ]
    mart_df = fleet(
        [vehicle(plate, first_registered=f"{year}0601") for plate, year, _ in cars],
        [
            fuel(plate, {"E": "Elektriciteit", "D": "Diesel"}[code])
            for plate, _, code in cars
        ],
    ).electrification_mart
    assert collect_sorted_rows(
        mart_df,
        "powertrain_class",
        "registration_year",
        "share_of_year_pct",
        "share_change_pp",
    ) == [
        ("BEV", 2020, 33.33, None),
        ("BEV", 2022, 66.67, 33.34),
        ("ICE", 2020, 66.67, None),
        ("ICE", 2021, 100.0, 33.33),
        ("ICE", 2022, 33.33, -66.67),
    ]


def test_aggregates_100k_distinct_fuels_for_one_plate(fleet):
    names = [f"Fuel {number:06d}" for number in range(100_000)]
    aggregated_df = fleet(
        fuels=[fuel("0000000", name, str(number)) for number, name in enumerate(names)]
    ).fuel_by_vehicle
    assert collect_sorted_rows(
        aggregated_df, "distinct_fuel_count", "fuel_combination"
    ) == [(len(names), "+".join(names))]
