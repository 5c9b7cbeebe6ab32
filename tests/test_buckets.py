"""Tests that rows are bucketed by key once and are not reshuffled downstream."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from tests.conftest import LOCAL_SETTINGS
from tests.support.compare import collect_sorted_rows
from tests.support.skew import flatten_plan, observe_queries
from wagenpark.catalog import discover_queries
from wagenpark.storage.buckets import Buckets, choose_balanced_buckets
from wagenpark.storage.table import Table


@pytest.fixture(scope="module")
def plans(request, data_dir, tmp_path_factory):
    """Return the executed plans of the selected queries on tables without a hot plate."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "plans" in item.fixturenames
    ]
    queries = {name: discover_queries()[name] for name in names}
    log_dir = str(tmp_path_factory.mktemp("plans"))
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        metrics = pool.submit(
            observe_queries, queries, data_dir, log_dir, LOCAL_SETTINGS
        ).result()
    return {name: metrics[name].plans for name in names}


def find_shuffles(plans):
    return [
        node
        for plan in plans
        for node in flatten_plan(plan)
        if node["nodeName"] == "Exchange"
    ]


def writes_to(plan, path):
    return any(
        "InsertInto" in node["nodeName"] and path in node["simpleString"]
        for node in flatten_plan(plan)
    )


@pytest.mark.parametrize("name", ["scheduled_refresh"])
def test_builds_models_from_current_rows_without_shuffle(plans, name):
    for path in (
        "intermediate/fuel_by_vehicle",
        "intermediate/vehicle_enriched",
        "marts/registration_fact",
    ):
        write_plans = [plan for plan in plans[name] if writes_to(plan, path)]
        assert write_plans and len(find_shuffles(write_plans)) == 0


def test_upsert_preserves_bucketing_until_unbucketed_batch(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/it's 100%")
    buckets = Buckets("id", 4)
    for step, bucket_spec in enumerate([buckets, buckets, buckets, None]):
        table.upsert(
            table.stage_bucketed(
                spark.range(step, 6).selectExpr(f"{step} AS step", "id"), bucket_spec
            ),
            ["id"],
        )
        assert table.buckets() == bucket_spec and table.read().columns == ["step", "id"]
        assert collect_sorted_rows(table.read().groupBy("id", "step").count()) == [
            (key, min(key, step), 1) for key in range(6)
        ]


def test_bucketing_scales_with_row_count_and_rejects_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("wagenpark.storage.buckets.ROWS_PER_BUCKET", 200)
    uniform_df = spark.range(100_000)
    skewed_df = uniform_df.selectExpr("if(id % 3 = 0, 0, id) AS id")
    assert choose_balanced_buckets([uniform_df], "id") == Buckets("id", 500)
    assert choose_balanced_buckets([uniform_df, skewed_df], "id") is None
    assert Buckets("id", 500).can_take(spark.range(100)) and not Buckets(
        "id", 500
    ).can_take(skewed_df)


@pytest.mark.parametrize("name", ["data_test_suite"])
def test_staging_joins_and_checks_do_not_reshuffle_by_plate(plans, name):
    shuffle_descriptions = [
        shuffle["simpleString"] for shuffle in find_shuffles(plans[name])
    ]
    assert (
        shuffle_descriptions
        and [
            description
            for description in shuffle_descriptions
            if "licence_plate" in description
        ]
        == []
    )


@pytest.mark.parametrize("name", ["warehouse_build"])
def test_raw_rows_are_not_sorted_before_shuffle(plans, name):
    shuffles = [
        shuffle
        for shuffle in find_shuffles(plans[name])
        if "kenteken" in shuffle["simpleString"]
    ]
    assert (
        sum(
            node["nodeName"] == "Sort"
            for shuffle in shuffles
            for node in flatten_plan(shuffle)
        )
        == 0
    )
    assert len(shuffles) == 3
