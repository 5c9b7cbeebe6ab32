"""Tests for table storage and scratch space."""

import random
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.rows import make_dataframe
from wagenpark.operators.checks import DataTestError, primary_key
from wagenpark.plans.warehouse import Warehouse
from wagenpark.storage import table as table_module
from wagenpark.storage.files import Location
from wagenpark.storage.scratch import materialize, materialized, create_scratch_folder
from wagenpark.storage.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table [1]")


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_dataframe(spark, "key string, value int", rows)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_its_snapshot_when_table_is_replaced(table, pairs):
    snapshot_df = table.replace(pairs(("a", 1)))
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    table.append(pairs(("a", 2)))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2), ("a", 2)],
    )
    assert [Path(part).is_dir() for part in table.unused_parts()] == [True]


def test_failure_before_commit_preserves_previous_version(table, pairs, stop_at_commit):
    table.replace(pairs(("a", 1)), {"batch": 1})
    stop_at_commit(table.path)
    with pytest.raises(InterruptedError):
        table.upsert(pairs(("a", 2)), ["key"], {"batch": 2})
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [("a", 1)],
        {"batch": 1},
    )


def test_conflicting_concurrent_write_is_rejected(table, pairs):
    with pytest.raises(FileExistsError):
        table.replace(
            pairs(("slow", 1)), audit=lambda _: table.replace(pairs(("fast", 1)))
        )
    assert collect_sorted_rows(table.read()) == [("fast", 1)]


def test_rows_that_fail_validation_are_not_published(spark, tmp_path, pairs):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish("fuel_by_vehicle", pairs(("a", 1)), *primary_key("key"))
    with pytest.raises(DataTestError):
        warehouse.publish(
            "fuel_by_vehicle", pairs(("b", 1), ("b", 2)), *primary_key("key")
        )
    assert collect_sorted_rows(warehouse.table("fuel_by_vehicle").read()) == [("a", 1)]


def test_upsert_replaces_all_rows_with_matching_keys_across_compactions(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(table_module, "UPSERTS_PER_FOLD", 3)
    rng, expected = random.Random(2), []
    for batch_id in range(7):
        batch = [(rng.choice([*"abcdefgh", None]), batch_id) for _ in range(4)]
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        table.upsert(pairs(*batch), ["key"])
        assert collect_sorted_rows(table.read()) == sort_rows(expected)
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_append_preserves_existing_files_until_compaction(table, pairs):
    initial_files = table.replace(pairs(("a", 0))).inputFiles()
    for batch_id in range(1, 4):
        table.append(pairs(("a", batch_id)), {"batch": batch_id})
    assert set(initial_files) < set(table.read().inputFiles())
    table.fold()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [("a", batch_id) for batch_id in range(4)],
        {"batch": 3},
    )


def test_partitioned_write_reads_back_as_one_table(table, pairs):
    df = pairs(("a", 1), ("b", 2), (None, 3))
    stored_df = table.replace(table.stage(df, folders={"letter": df["key"]}))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    assert {"letter=a", "letter=b"} < {
        Path(file).parent.name for file in stored_df.inputFiles()
    }


def test_appends_and_upserts_can_be_interleaved(table, pairs):
    table.append(pairs(("a", 1), ("b", 1)))
    table.append(pairs(("a", 2)))
    table.upsert(pairs(("b", 3)), ["key"])
    table.append(pairs(("b", 4)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2), ("b", 3), ("b", 4)]


def test_empty_upsert_is_noop(table, pairs):
    table.replace(pairs(("a", 1)))
    table.upsert(pairs(), ["key"])
    assert table.version() == 1


def test_empty_upsert_with_new_columns_evolves_schema(spark, table, pairs):
    table.replace(pairs(("a", 1)))
    for _ in range(2):
        table.upsert(make_dataframe(spark, "key string, extra boolean", []), ["key"])
    assert (collect_sorted_rows(table.read()), table.version()) == ([("a", 1, None)], 2)


def test_schema_evolution_is_additive_and_rejects_type_changes(spark, table, pairs):
    table.replace(pairs(("a", 1), ("b", 2)))
    table.upsert(
        make_dataframe(spark, "extra boolean, key string", [(True, "b")]), ["key"]
    )
    assert collect_sorted_rows(table.read()) == [("a", 1, None), ("b", None, True)]
    with pytest.raises(ValueError, match="value"):
        table.upsert(
            make_dataframe(spark, "key string, value string", [("a", "x")]), ["key"]
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or str(
        Path(create_scratch_folder(spark)).parent
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(scratch_root.removeprefix("file:") in file for file in files)


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_existing_directory_is_rejected_as_temp_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).folder_for_block():
        pass
    assert tmp_path.exists()


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
