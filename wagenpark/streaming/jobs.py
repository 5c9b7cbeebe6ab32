"""Registry of streaming jobs and their source tables in the data directory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wagenpark.models.fleet import Fleet
from wagenpark.models.vehicles import FACT_COLUMNS
from wagenpark.parallel import run_concurrently
from wagenpark.sources.tables import FILES_PER_BATCH, stream_table
from wagenpark.storage.scratch import materialize
from wagenpark.streaming import feed, landed

# Maps each job name, which is also its output table name, to its source table and start function.
STREAMS = {
    "vehicles": ("source_records", feed.land_vehicles),
    "hourly": ("source_records", feed.monitor_feed),
    "pairs": ("source_records", feed.match_vehicles_to_fuel),
    "fact": ("raw_vehicles", landed.upsert_fact),
    "history": ("raw_vehicles", landed.keep_history),
    "counts": ("raw_fuel", landed.count_powertrains),
}


def start_job(
    name: str,
    fleet: Fleet,
    target: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the job that maintains `<target>/<name>`, or resume it from its checkpoint."""
    source_table, start_query = STREAMS[name]
    if start_query is landed.upsert_fact:
        lookup_tasks = [
            partial(_materialize_fact_columns, df)
            for df in (fleet.fuel_by_vehicle, fleet.primary_body)
        ]
        fuel_df, body_df = run_concurrently(fleet.spark, lookup_tasks)
        start_query = partial(
            start_query, fuels=fuel_df, bodies=body_df, as_of=fleet.as_of
        )
    return start_query(
        stream_table(fleet.spark, fleet.data_dir, source_table, files_per_batch),
        target=target,
        every=every,
    )


def _materialize_fact_columns(per_plate: DataFrame) -> DataFrame:
    """Materialize the model columns used by the fact table, so they are not recomputed for every batch."""
    return materialize(
        per_plate.select([name for name in per_plate.columns if name in FACT_COLUMNS])
    )
