"""Warehouse storage layout: `<root>/<layer>/<table>`."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagenpark.ingest.raw_zone import RawZone
from wagenpark.models.staging import stage_body, stage_fuel, stage_vehicles
from wagenpark.operators.checks import Check, enforce
from wagenpark.storage.table import Notes, Table

LAYERS = {
    "vehicle_state_snapshot": "snapshots",
    "fuel_by_vehicle": "intermediate",
    "vehicle_enriched": "intermediate",
    "brand_dimension": "marts",
    "registration_fact": "marts",
    "electrification_mart": "marts",
    "build_status": "reports",
    "build_tests": "reports",
    "source_tests": "reports",
    "held_requests": "reports",
    "test_report": "reports",
    "freshness": "reports",
    "fact_staleness": "reports",
}

# User-facing tables are sorted on write. Each sort column maps to its ascending flag.
_SORT_ORDERS = {
    "brand_dimension": {"total_vehicles": False, "brand": True},
    "electrification_mart": {"registration_year": True, "powertrain_class": True},
}


class Warehouse:
    """The raw zone and the derived tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawZone(spark, f"{self.root}/raw")
        self.current_dir = f"{self.root}/current"
        self.failures_dir = f"{self.root}/failing_rows"

    def table(self, name: str) -> Table:
        """Return a handle to a derived table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{LAYERS[name]}/{name}")

    def models(self, raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return all models with data tests: raw vehicles, staging models and existing persisted models."""
        model_tables = {
            name: self.table(name)
            for name, layer in LAYERS.items()
            if layer != "reports"
        }
        return {
            "raw_vehicles": raw_tables["raw_vehicles"],
            "stage_vehicles": stage_vehicles(raw_tables["raw_vehicles"]),
            "stage_fuel": stage_fuel(raw_tables["raw_fuel"]),
            "stage_body": stage_body(raw_tables["raw_body"]),
            **{
                name: table.read()
                for name, table in model_tables.items()
                if table.exists()
            },
        }

    def create_views(self, raw_tables: Mapping[str, DataFrame]) -> None:
        """Register the raw tables, staging models and all existing derived tables as temp views."""
        report_tables = {
            name: self.table(name)
            for name, layer in LAYERS.items()
            if layer == "reports"
        }
        report_dfs = {
            name: table.read()
            for name, table in report_tables.items()
            if table.exists()
        }
        for name, df in (
            dict(raw_tables) | self.models(raw_tables) | report_dfs
        ).items():
            df.createOrReplaceTempView(name)

    def publish(
        self, name: str, df: DataFrame, *checks: Check, notes: Notes | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back. If the written data fails a check, the previous version is kept."""
        if sort_order := _SORT_ORDERS.get(name):
            df = df.orderBy(list(sort_order), ascending=list(sort_order.values()))
        return self.table(name).replace(
            df, notes, partial(enforce, checks=checks) if checks else None
        )
