"""Run each incremental job in several batches, so later batches resume from previously persisted state."""

from functools import partial

from pyspark.sql import functions as F

from tests.support.rows import day
from wagenpark.ingest.merge import merge_new_extracts
from wagenpark.models.fleet import Fleet
from wagenpark.plans.fact import refresh_fact
from wagenpark.plans.snapshot import update_snapshot
from wagenpark.storage.scratch import create_scratch_folder
from wagenpark.storage.table import Table
from wagenpark.streaming.jobs import start_job


def until(df, cutoff_day):
    return df.filter(F.col("_extracted_at") <= day(cutoff_day))


def resumed_fact(spark, data_dir):
    fleet = Fleet(spark, data_dir)
    fact_table = Table(spark, create_scratch_folder(spark))
    for cutoff_day in (100, 365):
        refresh_fact(
            {name: until(df, cutoff_day) for name, df in fleet.raw.items()},
            fact_table,
            fleet.as_of,
        )
    return fact_table.read()


def resumed_snapshot(spark, data_dir):
    fleet = Fleet(spark, data_dir)
    history_table = Table(spark, create_scratch_folder(spark))
    for cutoff_day in (100, 160, 365):
        update_snapshot(
            until(fleet.raw_vehicles, cutoff_day), fleet.extract_runs, history_table
        )
    return history_table.read()


def resumed_merge(dataset, spark, data_dir):
    raw_df = Fleet(spark, data_dir).raw[f"raw_{dataset}"]
    target_dir = create_scratch_folder(spark)
    for cutoff_day in (100, 365):
        merge_new_extracts(until(raw_df, cutoff_day), dataset, target_dir)
    return Table(spark, f"{target_dir}/{dataset}").read()


def resumed_stream(job, spark, data_dir):
    target_dir = create_scratch_folder(spark)
    start_job(
        job, Fleet(spark, data_dir), target_dir, files_per_batch=2
    ).awaitTermination()
    return Table(spark, f"{target_dir}/{job}").read()


RESUMED_JOBS = {
    "resumed_fact": resumed_fact,
    "resumed_snapshot": resumed_snapshot,
    **{
        f"resumed_{dataset}_merge": partial(resumed_merge, dataset)
        for dataset in ("vehicles", "fuel")
    },
    **{
        f"resumed_{job}_stream": partial(resumed_stream, job)
        for job in ("pairs", "fact", "history", "counts")
    },
}
