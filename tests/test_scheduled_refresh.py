"""Tests comparing the scheduled refresh with a step-by-step SQL reference implementation."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, run_sql
from tests.support.rows import write_tables
from wagenpark.catalog import load_expected_sql, inline_sql_dependencies, find_sql_files
from wagenpark.plans.queries import scheduled_refresh
from wagenpark.sources.schemas import DATASETS


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_builds_mart_after_upserting_new_extract_into_stored_fact(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    incremental_sql = "-- uses: extract_incremental\nSELECT * FROM extract_incremental NATURAL JOIN source_records"
    raw_tables = {
        f"raw_{name}": run_sql(f"FROM raw_{name}", data_dir).to_pylist()
        for name in DATASETS
    }
    for record in run_sql(
        inline_sql_dependencies(incremental_sql), data_dir
    ).to_pylist():
        metadata = {
            "row_id": record["record_id"],
            "_extracted_at": record["_extracted_at"],
        }
        raw_tables[f"raw_{record['dataset']}"].append(
            json.loads(record["payload"], parse_int=str) | metadata
        )
    write_tables(tmp_path, **raw_tables)

    for name, source_dir in (("stored", data_dir), ("fresh", tmp_path)):
        pq.write_table(
            run_sql(load_expected_sql("registration_fact"), source_dir),
            tmp_path / f"{name}.parquet",
        )
    reported_sql, mart_sql = (
        find_sql_files()[name].read_text()
        for name in ("reported", "electrification_mart")
    )
    expected_sql = f"""
        WITH newer AS (FROM fresh WHERE _extracted_at > (SELECT max(_extracted_at) FROM stored)),
            registration_fact AS (FROM stored ANTI JOIN newer USING (vehicle_sk) UNION ALL FROM newer),
            reported AS ({reported_sql})
        FROM ({mart_sql})
    """
    assert_matches_sql(scheduled_refresh(spark, data_dir), expected_sql, tmp_path)
