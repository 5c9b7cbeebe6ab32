"""Helpers for running queries on tables with hot keys and measuring task skew from the Spark event log."""

import json
import shutil
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.compare import run_sql
from wagenpark.session import session_builder
from wagenpark.sources.tables import read_table

PARTITIONS = 12

# Make Spark plan small inputs as it would large ones: no automatic broadcast joins or partition coalescing.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": PARTITIONS,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

_FILES_PER_TABLE = 4
_HOT_PLATE = "if(hash(row_id) % 3 = 0, '0000000', kenteken) AS kenteken"
_HOT_EXTRACT = "if(hash(row_id) % 3 = 0, max(_extracted_at) OVER (), _extracted_at) AS _extracted_at"
_HOT_REQUEST = """if(hash(page_id) % 3 = 0, 0, request_id) AS request_id,
    if(hash(page_id) % 3 = 0, (page_id % 100000)::INT, page_offset) AS page_offset"""
# A third of the rows share one plate or request ID, and half of the vehicles share one brand, model, price and date.
# The hot plate's fuel and body rows are distinct entries in one extract, so deduplication cannot remove the skew.
_HOT_COLUMNS = {
    "raw_vehicles": f"""{_HOT_PLATE},
        if(hash(kenteken) % 2 = 0, 'ALFARA', merk) AS merk,
        if(hash(kenteken) % 2 = 0, 'UNO', handelsbenaming) AS handelsbenaming,
        if(hash(kenteken) % 2 = 0, '30000', catalogusprijs) AS catalogusprijs,
        if(hash(kenteken) % 2 = 0, '20200601', datum_eerste_tenaamstelling_in_nederland)
            AS datum_eerste_tenaamstelling_in_nederland""",
    "raw_fuel": f"""{_HOT_PLATE},
        if(hash(row_id) % 3 = 0, row_id::VARCHAR, brandstof_volgnummer) AS brandstof_volgnummer,
        if(hash(row_id) % 3 = 0, 'Fuel ' || row_id, brandstof_omschrijving) AS brandstof_omschrijving,
        {_HOT_EXTRACT}""",
    "raw_body": f"""{_HOT_PLATE},
        if(hash(row_id) % 3 = 0, row_id::VARCHAR, carrosserie_volgnummer) AS carrosserie_volgnummer,
        {_HOT_EXTRACT}""",
    "source_records": """
        if(hash(record_id) % 3 = 0, regexp_replace(payload, '"kenteken": ?"\\w*"', '"kenteken":"0000000"'), payload)
            AS payload""",
    "source_pages": _HOT_REQUEST,
    "followup_pages": _HOT_REQUEST,
}


@dataclass
class QueryMetrics:
    """A query's physical plans, their operators, and the shuffle records read per task in each stage."""

    plans: list[dict] = field(default_factory=list)
    operators: set[str] = field(default_factory=set)
    rows_per_task: dict[int, list[int]] = field(default_factory=dict)


def write_skewed_tables(data_dir, output_dir):
    """Copy a data directory, injecting hot keys into each table that scales with data volume."""
    for name, replacements in _HOT_COLUMNS.items():
        skewed_table = run_sql(
            f"SELECT * REPLACE ({replacements}) FROM {name}", data_dir
        )
        table_dir = Path(output_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True)
        for part in range(_FILES_PER_TABLE):
            pq.write_table(
                skewed_table[part::_FILES_PER_TABLE], table_dir / f"{part}.parquet"
            )
    for name in ("extract_runs", "extract_caps", "national_figures"):
        shutil.copyfile(
            Path(data_dir, f"{name}.parquet"), Path(output_dir, f"{name}.parquet")
        )
    return str(output_dir)


def gather_each_plate(spark, data_dir):
    """Build a deliberately skew-prone query that shuffles all rows for a plate to a single task."""
    return read_table(spark, data_dir, "raw_fuel").selectExpr(
        "count(*) OVER (PARTITION BY kenteken)"
    )


def observe_queries(queries, data_dir, log_dir, settings):
    """Run queries in a dedicated SparkSession and return metrics by query name. Requires a separate process."""
    event_log_settings = {
        "enabled": True,
        "dir": log_dir,
        "compress": False,
        "rolling.enabled": False,
    }
    settings = (
        settings
        | LARGE_SCALE_SETTINGS
        | {
            f"spark.eventLog.{name}": value
            for name, value in event_log_settings.items()
        }
    )
    spark = session_builder("wagenpark-skew").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")

    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        queries[name](spark, data_dir).write.format("noop").mode("append").save()

    with spark, ThreadPoolExecutor(4) as pool:
        list(pool.map(run_query, queries))
    return _parse_query_metrics(next(Path(log_dir).glob("local-*")))


def _parse_query_metrics(event_log_path):
    metrics = defaultdict(QueryMetrics)
    query_by_stage = {}
    query_by_execution = {}
    plans = {}
    with open(event_log_path, encoding="utf-8") as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                query = query_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("query")
                query_by_execution[
                    event["Properties"].get("spark.sql.execution.id")
                ] = query
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics[query_by_stage[event["Stage ID"]]].rows_per_task.setdefault(
                    event["Stage ID"], []
                ).append(records_read)
            elif "sparkPlanInfo" in event:
                plans[str(event["executionId"])] = event["sparkPlanInfo"]
    for execution_id, query in query_by_execution.items():
        if execution_id in plans:
            metrics[query].plans.append(plans[execution_id])
            metrics[query].operators |= {
                node["nodeName"] for node in flatten_plan(plans[execution_id])
            }
    return dict(metrics)


def flatten_plan(plan):
    return [plan, *(node for child in plan["children"] for node in flatten_plan(child))]
