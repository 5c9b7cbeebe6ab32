"""Tests that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.rows import (
    make_car_record,
    day,
    make_dataframe,
    fuel,
    make_record,
    vehicle,
    write_tables,
)
from wagenpark.catalog import load_expected_sql
from wagenpark.models.fleet import Fleet
from wagenpark.storage.table import Table
from wagenpark.streaming.batches import MicroBatch
from wagenpark.streaming.feed import possible_partners
from wagenpark.streaming.jobs import STREAMS, start_job

# Maps each job to its reference SQL query and the last table each micro-batch commits to.
JOBS = {
    "vehicles": ("stream_land_vehicles", "quarantine"),
    "hourly": ("stream_feed_monitor", "hourly"),
    "pairs": ("stream_vehicle_fuel_match", "waiting"),
    "fact": ("stream_fact_upsert", "fact"),
    "history": ("stream_state_history", "sightings"),
    "counts": ("stream_powertrain_counts", "entries"),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends source rows, runs a job on all available data and reads its output table."""

    def run_job(job, rows=None):
        data_dir = write_tables(
            tmp_path / "data", **({STREAMS[job][0]: rows} if rows is not None else {})
        )
        start_job(job, Fleet(spark, data_dir), f"{tmp_path}/out").awaitTermination()
        return Table(spark, f"{tmp_path}/out/{job}").read()

    return run_job


def fail_before_checkpoint_commit(patch):
    """Patch foreachBatch to fail after writing a micro-batch but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_result_with_late_data_failures_and_replays(
    arrive, tmp_path, monkeypatch, stop_at_commit, job
):
    query_name, last_table = JOBS[job]
    tables = generate_edge_case_tables(seed=3)
    rows = tables.pop(STREAMS[job][0])
    data_dir = write_tables(tmp_path / "data", **tables)

    arrive(job, rows[:200])
    stop_at_commit(f"out/{last_table}")
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        arrive(job, rows[200:400])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        fail_before_checkpoint_commit(patch)
        arrive(job)
    assert_matches_sql(
        arrive(job, rows[400:]).drop("row_id"), load_expected_sql(query_name), data_dir
    )


def test_batch_id_reset_raises_instead_of_skipping_batch(spark, tmp_path):
    first_batch, later_batch = (
        MicroBatch(spark.range(1), batch_id, str(tmp_path)) for batch_id in (0, 5)
    )
    later_batch.table("rows").append(later_batch.rows, later_batch.notes)
    with pytest.raises(RuntimeError, match="checkpoint"):
        first_batch.is_new_to(first_batch.table("rows"))


def test_late_row_splits_existing_scd2_version(arrive):
    assert (
        arrive(
            "history",
            [
                vehicle("A", extract_day, wam_verzekerd="Ja")
                for extract_day in (1, 3, 4)
            ],
        ).count()
        == 1
    )
    history_df = arrive("history", [vehicle("A", on=2, wam_verzekerd="Nee")])
    assert collect_sorted_rows(
        history_df, "valid_from", "valid_to", "insured_indicator"
    ) == [
        (day(1), day(2), "JA"),
        (day(2), day(3), "NEE"),
        (day(3), None, "JA"),
    ]


def test_vehicle_is_reclassified_when_new_fuel_rows_arrive(arrive):
    assert collect_sorted_rows(arrive("counts", [fuel("A", "Benzine")])) == [
        ("ICE", 1, 1)
    ]
    assert collect_sorted_rows(arrive("counts", [fuel("A", "Elektriciteit", "2")])) == [
        ("Hybrid / PHEV", 1, 2)
    ]


def test_join_matches_arbitrarily_late_records_within_inclusive_window(arrive):
    arrive(
        "pairs",
        [make_car_record("A", at=day(10)), make_car_record("LATER", at=day(300))],
    )
    event_times = [day(8), day(12), day(12) + timedelta(microseconds=1)]
    matched_df = arrive(
        "pairs",
        [
            make_record("fuel", {"kenteken": "A"}, event_time)
            for event_time in event_times
        ],
    )
    assert collect_sorted_rows(matched_df, "fuel_published_at") == [
        (day(8),),
        (day(12),),
    ]


def test_late_record_loads_join_state_only_for_its_own_plate(spark, tmp_path):
    schema = "licence_plate string, period bigint"
    state_table = Table(spark, str(tmp_path))
    state_table.append(
        make_dataframe(
            spark,
            schema,
            [
                (plate, period)
                for plate in ("LATE", "NEW", "IDLE")
                for period in range(20)
            ],
        )
    )
    with possible_partners(
        state_table, make_dataframe(spark, schema, [("LATE", 1), ("NEW", 20)])
    ) as candidates_df:
        assert collect_sorted_rows(candidates_df) == [
            ("LATE", 0),
            ("LATE", 1),
            ("LATE", 2),
            ("NEW", 19),
        ]


def test_malformed_vehicle_payloads_are_quarantined(spark, tmp_path, arrive):
    # The truncated payloads are synthetic.
    landed_df = arrive(
        "vehicles",
        [
            make_car_record("A"),
            make_record("vehicles", '{"kent'),
            make_record("fuel", '{"brand'),
        ],
    )
    assert collect_sorted_rows(landed_df, "kenteken") == [("A",)]
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/out/quarantine").read(), "payload"
    ) == [('{"kent',)]


def test_running_monitor_counts_late_records_by_event_time_hour(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        source_records=[
            make_car_record("A", at=day(1)),
            make_car_record("B", at=day(90)),
        ],
    )
    query = start_job(
        "hourly", Fleet(spark, data_dir), f"{tmp_path}/out", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        late_dir = Path(
            write_tables(
                tmp_path / "late", source_records=[make_car_record("", at=day(1))]
            )
        )
        (file,) = late_dir.glob("*/*.parquet")
        # Add the file atomically so the running query cannot read a partial write.
        Path(data_dir, file.relative_to(late_dir)).hardlink_to(file)
        # Wait twice: the first call may return on a directory listing that started before the file was added.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()

    hourly_df = Table(spark, f"{tmp_path}/out/hourly").read()
    assert collect_sorted_rows(hourly_df, "hour_start", "records", "missing_plate") == [
        (day(1), 2, 1),
        (day(90), 1, 0),
    ]
