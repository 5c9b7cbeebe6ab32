"""Scalability tests: queries handle data skew and avoid unnecessary scans and shuffles."""

import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from tests.conftest import LOCAL_SETTINGS
from tests.support.compare import collect_sorted_rows
from tests.support.resumed import RESUMED_JOBS
from tests.support.skew import (
    gather_each_plate,
    flatten_plan,
    observe_queries,
    write_skewed_tables,
)
from wagenpark.catalog import discover_queries
from wagenpark.models.fleet import Fleet
from wagenpark.operators.incremental import key_filter
from wagenpark.sources import tables
from wagenpark.sources.records import read_vehicle_records
from wagenpark.storage.table import Table

QUERIES = discover_queries() | RESUMED_JOBS
NAMES = sorted(QUERIES)

# A task that receives an entire hot key reads a third of its stage's rows. Small summary stages are ignored.
MAX_TASK_SHARE = 0.3
SKEW_ROW_THRESHOLD = 300

DISALLOWED_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "BatchEvalPython",
}


@pytest.fixture(scope="module")
def work(request, data_dir, tmp_path_factory):
    """Run the selected queries on skewed tables and return their plans and task metrics."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if {"work", "name"} <= {*item.fixturenames}
    ]
    queries = {name: QUERIES[name] for name in names} | {"unfit": gather_each_plate}
    skewed_dir = write_skewed_tables(data_dir, tmp_path_factory.mktemp("hot"))
    log_dir = str(tmp_path_factory.mktemp("events"))
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            observe_queries, queries, skewed_dir, log_dir, LOCAL_SETTINGS
        ).result()


def find_skewed_stages(query_metrics):
    stages = query_metrics.rows_per_task.values()
    return [
        counts
        for counts in stages
        if max(counts) > max(SKEW_ROW_THRESHOLD, MAX_TASK_SHARE * sum(counts))
    ]


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_detects_skewed_query(work):
    assert len(find_skewed_stages(work["unfit"])) == 1


@pytest.mark.parametrize("name", NAMES)
def test_plans_avoid_cross_joins_broadcasts_and_row_wise_python_udfs(work, name):
    assert work[name].operators
    assert work[name].operators & DISALLOWED_OPERATORS == set()


@pytest.mark.parametrize("name", ["warehouse_build", "data_test_suite"])
def test_each_raw_table_is_staged_once(work, name):
    scans = [
        node["simpleString"]
        for plan in work[name].plans
        for node in flatten_plan(plan)
        if not node["children"]
    ]
    non_null_plate_scans = [scan for scan in scans if "IsNotNull(kenteken)" in scan]
    for staging_only_column in (
        "handelsbenaming",
        "brandstof_omschrijving",
        "carrosserie_volgnummer",
    ):
        assert sum(staging_only_column in scan for scan in non_null_plate_scans) == 1


def test_vehicle_enriched_joins_reuse_input_partitioning(spark, small_dir, capsys):
    fleet = Fleet(spark, small_dir)
    models = (
        fleet.vehicle_enriched,
        fleet.stage_vehicles,
        fleet.fuel_by_vehicle,
        fleet.primary_body,
    )
    total_shuffles, *input_shuffles = (
        count_shuffles(capture_plan(df, capsys)) for df in models
    )
    assert total_shuffles == sum(input_shuffles) == 7


def test_report_scans_only_required_tables_and_columns(spark, small_dir, capsys):
    plan = capture_plan(QUERIES["bev_share_by_year"](spark, small_dir), capsys)
    assert [
        re.findall(r"(\w+):", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [
        [
            "row_id",
            "kenteken",
            "datum_eerste_tenaamstelling_in_nederland",
            "_extracted_at",
        ],
        [
            "row_id",
            "kenteken",
            "brandstof_volgnummer",
            "brandstof_omschrijving",
            "_extracted_at",
        ],
        ["kenteken", "_extracted_at"],
    ]


def test_key_lookup_filters_each_part_before_merging_upserts(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path))
    for step in range(3):
        table.upsert(spark.range(step, 100).selectExpr("id", f"{step} AS step"), ["id"])
    with key_filter(spark.range(4), "id") as filter_by_keys:
        df = table.read(filter_by_keys)
        plan = capture_plan(df, capsys)
        assert (
            plan.count("Join type: LeftSemi") == plan.count(f"{table.path}/parts/") > 0
        )
        assert plan.count("LessThanOrEqual(id,3)") >= plan.count(f"{table.path}/parts/")
        assert collect_sorted_rows(df) == [(0, 0), (1, 1), (2, 2), (3, 2)]


def test_eight_part_table_read_uses_one_anti_join_and_one_base_scan(
    many_partitions, tmp_path, capsys
):
    table = Table(many_partitions, str(tmp_path))
    base = table.stage(many_partitions.range(10).selectExpr("id", "0 AS step"))
    table.upsert(base, ["id"])
    for step in range(1, 8):
        table.upsert(
            many_partitions.range(step, 9).selectExpr("id", f"{step} AS step"), ["id"]
        )
    many_partitions.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = capture_plan(table.read(), capsys)
    assert (
        plan.count("Join type: "),
        plan.count("Join type: LeftAnti"),
        plan.count(base.path[1:]),
    ) == (2, 1, 1)
    assert collect_sorted_rows(table.read()) == [
        *((key, key) for key in range(8)),
        (8, 7),
        (9, 0),
    ]


def test_record_parsing_avoids_shuffle_and_pushes_down_filter(spark, data_dir, capsys):
    plan = capture_plan(
        read_vehicle_records(tables.read_table(spark, data_dir, "source_records")),
        capsys,
    )
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert "EqualTo(dataset,vehicles)" in plan
