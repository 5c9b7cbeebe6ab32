"""Load fleet models for analysis from either a plain data folder or a warehouse."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wagenpark.models.fleet import Fleet
from wagenpark.models.vehicles import inspection_expired
from wagenpark.plans.warehouse import Warehouse
from wagenpark.settings import REPORTING_DATE


class StoredFleet(Fleet):
    """The models materialised by the last warehouse build, so reports can avoid restaging the raw rows.

    A model that has not been materialised yet is computed from the raw zone.
    """

    @cached_property
    def extract_runs(self) -> DataFrame:
        """The runs that requested a full extract."""
        return self._warehouse.raw.extract_runs()

    @cached_property
    def fuel_by_vehicle(self) -> DataFrame:
        """Fuel records aggregated to one row per plate, with the powertrain class."""
        table = self._warehouse.table("fuel_by_vehicle")
        return table.read() if table.exists() else super().fuel_by_vehicle

    @cached_property
    def vehicle_enriched(self) -> DataFrame:
        """Vehicles with their fuels, body, years and flags. The date-dependent `apk_expired` flag is recomputed."""
        table = self._warehouse.table("vehicle_enriched")
        if not table.exists():
            return super().vehicle_enriched
        return table.read().withColumn("apk_expired", inspection_expired(self.as_of))

    @cached_property
    def classified(self) -> DataFrame:
        """The enriched vehicles. Once they are materialised, omitting the body data saves no work."""
        return self.vehicle_enriched

    @cached_property
    def vehicle_state_snapshot(self) -> DataFrame:
        """One row per version of a vehicle's state."""
        table = self._warehouse.table("vehicle_state_snapshot")
        return table.read() if table.exists() else super().vehicle_state_snapshot

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir)

    def _raw_table(self, dataset: str) -> DataFrame:
        return self._warehouse.raw.read(dataset)


def open_fleet(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> Fleet:
    """Return the fleet models for a data folder or a warehouse."""
    is_warehouse = Warehouse(spark, data_dir).raw.tables["vehicles"].exists()
    return (
        StoredFleet(spark, data_dir, as_of)
        if is_warehouse
        else Fleet(spark, data_dir, as_of)
    )
