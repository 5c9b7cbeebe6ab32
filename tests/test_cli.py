"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import re
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    make_car_record,
    make_dataframe,
    make_page,
    make_record,
    write_tables,
)
from wagenpark import cli, commands
from wagenpark.catalog import discover_queries, get_public_functions
from wagenpark.plans.warehouse import Warehouse
from wagenpark.storage.table import Table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a CLI command in the test Spark session; `{source}` is a small feed and `{out}` is the output path."""
    common_fields = {
        "merk": "ALFARA",
        "datum_eerste_tenaamstelling_in_nederland": "20200101",
    }
    records = [
        make_car_record("A", "20260101", **common_fields),
        make_car_record("B", "20260102", **common_fields),
        make_record(
            "fuel", {"kenteken": "A", "brandstof_omschrijving": "Elektriciteit"}
        ),
        make_record("body", {"kenteken": "A"}),
        # Synthetic truncated payload.
        make_record("vehicles", '{"kent'),
    ]
    source = write_tables(
        tmp_path / "feed",
        source_records=records,
        source_pages=[make_page(1, 0, [{"kenteken": "A"}])],
    )
    monkeypatch.setattr(cli, "session_builder", lambda: spark.builder)
    return lambda command: cli.main(
        [arg.format(source=source, out=tmp_path / "out") for arg in command.split()]
    )


def test_refresh_builds_warehouse_that_passes_checks_until_stale(spark, run, tmp_path):
    assert run("refresh --source {source} --target {out} --at 2026-07-01T00:00") == 0
    mart_df = Warehouse(spark, f"{tmp_path}/out").table("electrification_mart").read()
    assert collect_sorted_rows(mart_df, "powertrain_class", "share_of_year_pct") == [
        ("BEV", 50.0),
        ("Unknown", 50.0),
    ]

    for as_of, years in (("2019-12-31", []), ("2020-01-01", [(2020,)])):
        assert (
            run(
                f"query bev_share_by_year --source {{out}} --as-of {as_of} --target {tmp_path}/series"
            )
            == 0
        )
        assert (
            collect_sorted_rows(
                Table(spark, f"{tmp_path}/series").read(), "registration_year"
            )
            == years
        )

    assert run("check --target {out}") == 0
    assert Warehouse(spark, f"{tmp_path}/out").table("test_report").read().count() == 36
    assert run("check-shares --table {out}/marts/electrification_mart") == 0
    assert run("check-history --table {out}/snapshots/vehicle_state_snapshot") == 0
    assert [
        run(f"freshness --target {{out}} --at 2026-07-{n:02d}") for n in (2, 5, 9)
    ] == [0, 0, 1]


def test_pipeline_stages_run_individually(spark, run, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    for extracted_at, plates in (
        ("2026-07-01", [("A",)]),
        ("2026-07-02", [("A",), ("B",)]),
    ):
        assert (
            run(
                f"extract --source {{source}} --target {{out}} --at {extracted_at} --cap 1"
            )
            == 0
        )
        assert (
            run("snapshot --target {out}")
            == run("fact --target {out} --as-of 2026-07-01")
            == 0
        )
        for name in ("vehicle_state_snapshot", "registration_fact"):
            assert (
                collect_sorted_rows(warehouse.table(name).read(), "licence_plate")
                == plates
            )
    assert (
        run("backfill --source {source} --target {out}")
        == run("fact --target {out} --full-refresh")
        == 0
    )
    assert warehouse.table("registration_fact").version() == 3


def test_audit_fact_reports_stale_rows(spark, run, tmp_path):
    assert (
        run("extract --source {source} --target {out}")
        == run("fact --target {out} --as-of 2026-07-01")
        == 0
    )
    assert run("audit-fact --target {out} --as-of 2027-01-01") == 0
    stale_df = Warehouse(spark, f"{tmp_path}/out").table("fact_staleness").read()
    assert collect_sorted_rows(stale_df, "licence_plate", "stale_columns") == [
        (plate, "vehicle_age_years") for plate in "AB"
    ]


def test_json_download_can_be_ingested_and_queried_with_sql(run, tmp_path, capsys):
    (tmp_path / "download/vehicles").mkdir(parents=True)
    (tmp_path / "download/vehicles/1.jsonl").write_text(
        make_car_record("A", merk=" alfara")["payload"]
    )
    assert run(f"load-json --source {tmp_path}/download --target {tmp_path}/data") == 0
    assert (
        run(f"extract --source {tmp_path}/data --target {{out}}")
        == run("snapshot --target {out}")
        == 0
    )
    statement = "SELECT brand || '!' FROM stage_vehicles JOIN vehicle_state_snapshot USING (licence_plate, brand)"
    assert cli.main(["sql", statement, "--target", f"{tmp_path}/out"]) == 0
    assert "ALFARA!" in capsys.readouterr().out


def test_queries_command_lists_names_and_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    assert "bev_share_by_year: The headline series" in capsys.readouterr().out


def test_build_fails_on_data_quality_error(run, awkward_dir):
    assert run(f"build --source {awkward_dir} --target {{out}} --as-of 2026-07-01") == 1


def test_check_shares_fails_on_incorrect_shares(spark, run, tmp_path):
    schema = "registration_year int, vehicles bigint, share_of_year_pct double"
    Table(spark, f"{tmp_path}/out").replace(
        make_dataframe(spark, schema, [(2020, 1, 60.0), (2020, 1, 60.0)])
    )
    assert run("check-shares --table {out}") == 1


@pytest.mark.parametrize(
    ("command", "table", "row_count", "printed"),
    [
        ("decode", "", 2, "'unreadable': 1"),
        ("discover", "", 9, "brandstof_omschrijving"),
        ("screen", "quarantine", 1, "unreadable"),
        ("unpack", "vehicles", 1, "vehicles"),
        ("paginate --cap 1 --page-size 1", "", 1, "record_position"),
        ("stream vehicles", "vehicles", 2, ""),
        ("query date_twin_check", "", 4, "only_plain"),
    ],
)
def test_feed_job_writes_output_table(
    spark, run, tmp_path, capsys, command, table, row_count, printed
):
    assert run(f"{command} --source {{source}} --target {{out}}") == 0
    assert printed in capsys.readouterr().out
    assert Table(spark, f"{tmp_path}/out/{table}").read().count() == row_count


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("gate", "verdicts"),
        ("merge", "body"),
        ("diff", ""),
        ("sketch", ""),
        ("learn segments", "predictions"),
    ],
)
def test_raw_table_job_writes_output_readable_by_show(
    spark, run, small_dir, tmp_path, command, table
):
    assert (
        run(f"{command} --source {small_dir} --target {{out}}")
        == run(f"show --table {{out}}/{table}")
        == 0
    )
    assert not Table(spark, f"{tmp_path}/out/{table}").read().isEmpty()


def test_saved_model_reproduces_predictions_without_refitting(
    spark, run, small_dir, tmp_path
):
    assert run(f"learn segments --source {small_dir} --target {{out}}") == 0
    assert (
        run(
            f"predict segments --source {small_dir} --target {{out}} --table {{out}}/again"
        )
        == 0
    )
    original, rescored = (
        collect_sorted_rows(Table(spark, f"{tmp_path}/out/{name}").read())
        for name in ("predictions", "again")
    )
    assert original == rescored != []


def test_docs_list_every_command_and_query():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / name).read_text(encoding="utf-8")
        for name in ("README.md", "docs/queries.md")
    )
    assert [
        name
        for name in get_public_functions(commands)
        if f"`{name.replace('_', '-')}`" not in readme
    ] == []
    assert re.findall(r"^- `(\w+)`", query_docs, re.MULTILINE) == list(
        discover_queries()
    )
