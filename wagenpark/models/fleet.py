"""The dependency graph of all models for one data directory, built lazily on first access."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wagenpark.models import history, marts, powertrain, staging, vehicles
from wagenpark.models.extracts import Extract, full_extract_times, list_landed_extracts
from wagenpark.settings import REPORTING_DATE
from wagenpark.sources.tables import read_table
from wagenpark.storage.buckets import Buckets, choose_balanced_buckets


@dataclass(frozen=True)
class Fleet:
    """Models computed directly from the raw tables, for analysis without a materialized warehouse.

    Queries on these models read only the tables and columns they need.
    """

    spark: SparkSession
    data_dir: str
    as_of: date = REPORTING_DATE
    buckets: Buckets | None = None

    def bucketed(self, *table_names: str) -> Self:
        """Return a copy that buckets each raw table by plate in a single shuffle, unless a plate is a hot key.

        This scans the plate column of the given raw tables (all by default). It is worthwhile when most columns are needed.
        """
        raw_tables = (getattr(self, name) for name in table_names or self.raw)
        return replace(self, buckets=choose_balanced_buckets(raw_tables, "kenteken"))

    @cached_property
    def raw_vehicles(self) -> DataFrame:
        """Raw vehicle rows from all extracts."""
        return self._raw_table("vehicles")

    @cached_property
    def raw_fuel(self) -> DataFrame:
        """Raw fuel rows from all extracts."""
        return self._raw_table("fuel")

    @cached_property
    def raw_body(self) -> DataFrame:
        """Raw body rows from all extracts."""
        return self._raw_table("body")

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        """The three raw tables, keyed by name."""
        return {
            "raw_vehicles": self.raw_vehicles,
            "raw_fuel": self.raw_fuel,
            "raw_body": self.raw_body,
        }

    @cached_property
    def extract_runs(self) -> DataFrame:
        """All started extract runs, each flagged as full or incremental."""
        return read_table(self.spark, self.data_dir, "extract_runs")

    @cached_property
    def extracts(self) -> list[Extract]:
        """The extracts that landed vehicle rows."""
        return list_landed_extracts(self.raw_vehicles, self.extract_runs)

    @cached_property
    def full_extracts(self) -> list[datetime]:
        """Timestamps of the full extracts that landed vehicle rows."""
        return full_extract_times(self.extracts)

    @cached_property
    def plates(self) -> DataFrame:
        """All licence plates seen in any extract."""
        return staging.registered_plates(self.raw_vehicles)

    @cached_property
    def stage_vehicles(self) -> DataFrame:
        """The latest record for each plate, with typed columns."""
        return staging.stage_vehicles(self.raw_vehicles, self.buckets)

    @cached_property
    def stage_fuel(self) -> DataFrame:
        """The current fuel records for each plate, with typed columns."""
        return staging.stage_fuel(self.raw_fuel, self.buckets)

    @cached_property
    def stage_body(self) -> DataFrame:
        """The current body records for each plate, with typed columns."""
        return staging.stage_body(self.raw_body, self.buckets)

    @cached_property
    def fuel_by_vehicle(self) -> DataFrame:
        """Fuel records aggregated to one row per plate, with the powertrain class."""
        return powertrain.fuel_by_vehicle(self.stage_fuel)

    @cached_property
    def powertrains(self) -> DataFrame:
        """Every vehicle's plate with its aggregated fuels and powertrain class."""
        return powertrain.with_fuels(self.plates, self.fuel_by_vehicle)

    @cached_property
    def primary_body(self) -> DataFrame:
        """The primary body record for each plate."""
        return vehicles.primary_body(
            self.stage_body if self.buckets else vehicles.body_entries(self.raw_body)
        )

    @cached_property
    def vehicle_enriched(self) -> DataFrame:
        """Vehicles enriched with fuel, body, year and flag columns."""
        return vehicles.vehicle_enriched(
            self.stage_vehicles, self.fuel_by_vehicle, self.primary_body, self.as_of
        )

    @cached_property
    def registration_fact(self) -> DataFrame:
        """The central fact table: one row per vehicle with a registration date."""
        return vehicles.registration_fact(self.vehicle_enriched, self.as_of)

    @cached_property
    def classified(self) -> DataFrame:
        """Enriched vehicles without the body columns, which avoids a join for most analyses."""
        joined = powertrain.with_fuels(self.stage_vehicles, self.fuel_by_vehicle)
        return vehicles.with_years_and_flags(joined, self.as_of)

    @cached_property
    def registrations(self) -> DataFrame:
        """Registration fact rows without the body columns."""
        return vehicles.registrations(self.classified, self.as_of)

    @cached_property
    def reported(self) -> DataFrame:
        """Registrations covered by the yearly reports, with their `registration_year`."""
        return marts.filter_reporting_years(self.classified, self.as_of)

    @cached_property
    def brand_dimension(self) -> DataFrame:
        """One row per brand."""
        return marts.brand_dimension(self.classified)

    @cached_property
    def electrification_mart(self) -> DataFrame:
        """One row per registration year and powertrain class."""
        return marts.electrification_mart(self.classified, self.as_of)

    @cached_property
    def vehicle_state_snapshot(self) -> DataFrame:
        """One row per version of a vehicle's state."""
        return history.build_vehicle_history(
            self.raw_vehicles, self.full_extracts, self.buckets
        )

    def _raw_table(self, dataset: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, f"raw_{dataset}")
