"""Tests for declarative data quality checks, source freshness and the extract quality gate."""

from datetime import timedelta

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import day, make_dataframe, fuel, vehicle
from wagenpark.models.powertrain import fuel_by_vehicle
from wagenpark.models.staging import stage_fuel
from wagenpark.operators import checks
from wagenpark.quality.freshness import source_freshness
from wagenpark.quality.gate import run_quality_gate
from wagenpark.quality.suite import MODEL_CHECKS, check_model, check_models, share_sums
from wagenpark.storage.table import Table

SCHEMA = "id string, n int, share double"
ROWS = [
    ("a", 0, 99.9),
    ("a", 100, 100.1),
    ("x", 101, 100.11),
    ("x", -1, 100.0),
    (None, None, 50.0),
    (None, None, 50.0),
]
EXPECTED_FAILURE_COUNTS = {
    checks.not_null("id"): 2,
    checks.unique("id"): 2,
    checks.unique("n", within=["id"]): 0,
    checks.unique_combination("id", "n"): 1,
    checks.accepted_values("id", ["a"]).as_warning(): 1,
    checks.accepted_range("n", 0, 100): 2,
    checks.share_sum("share", per="n", tolerance=0.1): 1,
}


def test_batched_failure_counts_match_individual_checks(spark):
    df = make_dataframe(spark, SCHEMA, ROWS)
    assert {
        check: check.failing_rows(df).count() for check in EXPECTED_FAILURE_COUNTS
    } == EXPECTED_FAILURE_COUNTS
    assert checks.run_checks(df, list(EXPECTED_FAILURE_COUNTS)) == (
        len(ROWS),
        EXPECTED_FAILURE_COUNTS,
    )
    statuses = [
        check.status(failures) for check, failures in EXPECTED_FAILURE_COUNTS.items()
    ]
    assert statuses == ["error", "error", "pass", "error", "warn", "error", "error"]


def test_empty_table_passes_all_checks(spark):
    assert checks.run_checks(
        make_dataframe(spark, SCHEMA, []), list(EXPECTED_FAILURE_COUNTS)
    ) == (0, dict.fromkeys(EXPECTED_FAILURE_COUNTS, 0))


def test_enforce_raises_on_errors_but_not_warnings(spark):
    df = make_dataframe(spark, SCHEMA, ROWS)
    checks.enforce(df, [checks.not_null("id").as_warning()])
    with pytest.raises(checks.DataTestError, match="not_null"):
        checks.enforce(df, [checks.not_null("id")])


def test_aggregating_fuel_at_wrong_grain_fails_uniqueness_check(spark):
    staged_df = stage_fuel(
        make_dataframe(
            spark, "raw_fuel", [fuel("A", "Benzine"), fuel("A", "Elektriciteit", "2")]
        )
    )
    results = check_model(
        "fuel_by_vehicle", fuel_by_vehicle(staged_df, "fuel_sequence")
    )
    assert [result.test for result in results if result.status == "error"] == ["unique"]


def test_audit_fails_when_mart_shares_do_not_sum_to_100(spark):
    schema = "registration_year int, vehicles bigint, share_of_year_pct double"
    mart_df = make_dataframe(
        spark, schema, [(2020, 1, 33.3)] * 3 + [(2021, 1, 50.0), (2021, 1, 50.2)]
    )
    assert collect_sorted_rows(share_sums(mart_df)) == [
        (2020, 3, 3, 99.9, True),
        (2021, 2, 2, 100.2, False),
    ]
    with pytest.raises(checks.DataTestError, match="2021"):
        checks.enforce_audit(share_sums(mart_df), "passed")


def test_suite_reports_failing_rows_until_fixed(spark, tmp_path):
    assert sum(map(len, MODEL_CHECKS.values())) == 36
    rows = [
        vehicle("A"),
        vehicle("A", on=2),
        vehicle("B"),
        vehicle("B"),
        vehicle(None, merk="ALFARA"),
    ]
    unique_result, not_null_result = check_models(
        spark,
        {"raw_vehicles": make_dataframe(spark, "raw_vehicles", rows)},
        str(tmp_path),
    )
    assert [
        (result.test, result.failures) for result in (unique_result, not_null_result)
    ] == [("unique", 1), ("not_null", 1)]
    assert collect_sorted_rows(Table(spark, unique_result.failing_rows).read()) == [
        (day(1), "B", 2)
    ]
    assert collect_sorted_rows(
        Table(spark, not_null_result.failing_rows).read(), "merk"
    ) == [("ALFARA",)]

    results_after_fix = check_models(
        spark,
        {"raw_vehicles": make_dataframe(spark, "raw_vehicles", rows[:2])},
        str(tmp_path),
    )
    assert [(result.status, result.failing_rows) for result in results_after_fix] == [
        ("pass", None)
    ] * 2


def test_age_equal_to_freshness_threshold_is_not_a_breach(spark):
    expected = {-1.0: "pass", 48.0: "pass", 48.5: "warn", 168.0: "warn", 168.5: "error"}
    tables = {
        str(hours): make_dataframe(
            spark,
            "_extracted_at timestamp",
            [(day(30) - timedelta(hours=hours),), (day(1),)],
        )
        for hours in expected
    }
    report_df = source_freshness(
        tables | {"empty": make_dataframe(spark, "raw_body", [])}, day(30)
    )
    assert dict(collect_sorted_rows(report_df, "age_hours", "status")) == expected | {
        None: "error"
    }


def test_quality_gate_routes_extracts_idempotently_and_quarantines_newly_failing_ones(
    spark, tmp_path
):
    vehicles = [
        vehicle("A"),
        vehicle("B", on=2, first_registered=""),
        vehicle("C", on=3),
    ]
    fuel_df = make_dataframe(
        spark,
        "raw_fuel",
        [
            fuel("A", "Diesel"),
            fuel("C", "LPG", "1", on=3),
            fuel("C", "LPG", "01", on=3),
        ],
    )

    def run_gate():
        results_df = run_quality_gate(
            make_dataframe(spark, "raw_vehicles", vehicles), fuel_df, str(tmp_path)
        )
        output_dfs = (
            Table(spark, f"{tmp_path}/{name}/vehicles").read()
            for name in ("published", "quarantine")
        )
        plates = [
            "".join(plate for (plate,) in collect_sorted_rows(df, "kenteken"))
            for df in output_dfs
        ]
        return [
            status
            for _, status in collect_sorted_rows(results_df, "_extracted_at", "status")
        ], plates

    assert run_gate() == run_gate() == (["pass", "warn", "error"], ["AB", "C"])
    assert Table(spark, f"{tmp_path}/published/vehicles").version() == 1
    vehicles.append(vehicle("D", on=4))
    assert run_gate() == (["pass", "warn", "error", "pass"], ["ABD", "C"])
    vehicles.append(vehicle("A"))
    assert run_gate() == (["error", "warn", "error", "pass"], ["BD", "AAC"])
    assert Table(spark, f"{tmp_path}/published/fuel").read().isEmpty()
