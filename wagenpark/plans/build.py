"""Build the models in dependency order, testing each one before its downstream models run."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wagenpark.models import marts, powertrain, staging, vehicles
from wagenpark.operators.checks import ERROR, PASS, worst_status
from wagenpark.operators.joins import upsert_rows
from wagenpark.parallel import map_concurrently, job_pool
from wagenpark.plans.fact import FACT_KEY, filter_above_high_water_mark, upsert_newer
from wagenpark.plans.warehouse import LAYERS, Warehouse
from wagenpark.quality.suite import CheckResult, check_model, results_table
from wagenpark.sources.tables import create_small_dataframe
from wagenpark.storage.buckets import Buckets, choose_balanced_buckets
from wagenpark.storage.scratch import materialize
from wagenpark.storage.table import Notes

SKIPPED = "skipped"

_STATUS_SCHEMA = (
    "model string, status string, row_count bigint, tests_run int, tests_failed int"
)


class Model(NamedTuple):
    """A model's input tables or models, and the transformation that takes them in that order."""

    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]


class ModelStatus(NamedTuple):
    """The build result of one model. Skipped models have no counts."""

    model: str
    status: str
    row_count: int | None = None
    tests_run: int | None = None
    tests_failed: int | None = None


def warehouse_models(
    as_of: date, *, merged: bool = False, buckets: Buckets | None = None
) -> dict[str, Model]:
    """Return the models in dependency order. `merged` means the raw tables hold only each plate's current rows."""

    def create_staging_model(
        dataset: str, stage_all_extracts: Callable[..., DataFrame]
    ) -> Model:
        stage_current = partial(staging.stage_current_rows, dataset=dataset)
        return Model(
            (f"raw_{dataset}",),
            stage_current if merged else partial(stage_all_extracts, buckets=buckets),
        )

    def enrich_vehicles(
        vehicles_df: DataFrame, fuel_df: DataFrame, body_df: DataFrame
    ) -> DataFrame:
        return vehicles.vehicle_enriched(
            vehicles_df, fuel_df, vehicles.primary_body(body_df), as_of
        )

    return {
        "stage_vehicles": create_staging_model("vehicles", staging.stage_vehicles),
        "stage_fuel": create_staging_model("fuel", staging.stage_fuel),
        "stage_body": create_staging_model("body", staging.stage_body),
        "fuel_by_vehicle": Model(("stage_fuel",), powertrain.fuel_by_vehicle),
        "vehicle_enriched": Model(
            ("stage_vehicles", "fuel_by_vehicle", "stage_body"), enrich_vehicles
        ),
        "brand_dimension": Model(("vehicle_enriched",), marts.brand_dimension),
        "registration_fact": Model(
            ("vehicle_enriched",), partial(vehicles.registration_fact, as_of=as_of)
        ),
        "electrification_mart": Model(
            ("registration_fact",), partial(marts.electrification_mart, as_of=as_of)
        ),
    }


class Build:
    """A single build of the warehouse from its three raw tables.

    Staging models are materialized once in scratch space and registered as temporary views; the others are tables.
    A model that fails an error-severity test is still written so that it can be inspected, but all downstream
    models are skipped and keep their previous tables. With `incremental`, an existing fact table is upserted instead
    of overwritten. With `merged`, the raw tables already hold each plate's current rows, so the views only cast types.
    If they are bucketed by plate (`buckets`), the intermediate tables are too, and joins on plate need no shuffle.
    Other raw tables are staged into buckets of bounded size, unless a skewed plate has too many rows for one bucket.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        warehouse: Warehouse,
        as_of: date,
        *,
        incremental: bool = False,
        merged: bool = False,
        buckets: Buckets | None = None,
    ) -> None:
        if not merged:
            buckets = buckets or choose_balanced_buckets(raw.values(), "kenteken")
        self.statuses: dict[str, ModelStatus] = {}
        self._results: dict[str, list[CheckResult]] = {}
        self._warehouse = warehouse
        self._as_of = as_of
        self._merged = merged
        self._buckets = buckets
        self._models = warehouse_models(as_of, merged=merged, buckets=buckets)
        self._built = dict(raw)
        self._upserted = (
            {"registration_fact"}
            if incremental and warehouse.table("registration_fact").exists()
            else ()
        )

    @property
    def failed(self) -> bool:
        """Whether any model failed an error-severity test."""
        return any(model.status == ERROR for model in self.statuses.values())

    def run(self, raw_versions: Mapping[str, int] | None = None) -> "Build":
        """Build and test each model as soon as its inputs have passed, then write the statuses and test results.

        If the last build completed for the same date and `raw_versions`, its tables and results are reused.
        """
        spark, futures = self._warehouse.spark, {}
        status_table, tests_table = map(
            self._warehouse.table, ("build_status", "build_tests")
        )
        if raw_versions and status_table.notes() == tests_table.notes() == self._state(
            raw_versions
        ):
            self.statuses = {
                row.model: ModelStatus(*row) for row in status_table.read().collect()
            }
            stored_models = (
                name
                for name, model in self.statuses.items()
                if name in LAYERS and model.status != SKIPPED
            )
            self._built |= {
                name: self._warehouse.table(name).read() for name in stored_models
            }
            return self

        with job_pool(spark) as submit:
            for name, model in self._models.items():
                upstream_futures = [
                    futures[input_name]
                    for input_name in model.inputs
                    if input_name in futures
                ]
                futures[name] = submit(self._build_after, upstream_futures, name)
        self.statuses = {name: future.result() for name, future in futures.items()}

        results = (
            result for name in self._models for result in self._results.get(name, ())
        )
        reports = {
            tests_table: results_table(spark, results),
            status_table: create_small_dataframe(
                spark, _STATUS_SCHEMA, self.statuses.values()
            ),
        }
        state = self._state(raw_versions)
        map_concurrently(
            spark, lambda table: table.replace(reports[table], state), reports
        )
        return self

    def model(self, name: str) -> DataFrame:
        """Return a model's built rows or, if it was skipped, the rows it would have produced."""
        if name in self._built:
            return self._built[name]
        df = self._computed(name)
        if name in self._upserted:
            table = self._warehouse.table(name)
            return upsert_rows(
                table.read(), filter_above_high_water_mark(df, table), FACT_KEY
            )
        return df

    def _computed(self, name: str) -> DataFrame:
        inputs, transform = self._models[name]
        return transform(*map(self.model, inputs))

    def _build_after(
        self, upstream_futures: Iterable[Future[ModelStatus]], name: str
    ) -> ModelStatus:
        if any(
            future.result().status in (ERROR, SKIPPED) for future in upstream_futures
        ):
            return ModelStatus(name, SKIPPED)
        buckets = (
            None
            if LAYERS.get(name) == "marts"
            else staging.staged_buckets(self._buckets)
        )
        self._built[name] = self._stored(name, self._computed(name), buckets)
        self._results[name] = results = check_model(
            name, self._built[name], buckets=buckets
        )
        statuses = [result.status for result in results]
        failed_count = len(statuses) - statuses.count(PASS)
        return ModelStatus(
            name,
            worst_status(statuses),
            results[0].row_count,
            len(statuses),
            failed_count,
        )

    def _stored(self, name: str, df: DataFrame, buckets: Buckets | None) -> DataFrame:
        if name in self._upserted:
            return upsert_newer(df, self._warehouse.table(name))
        if name in LAYERS and buckets:
            table = self._warehouse.table(name)
            return table.replace(table.stage_bucketed(df, buckets))
        if name in LAYERS:
            return self._warehouse.publish(name, df)
        staged_df = df if self._merged else materialize(df, buckets)
        staged_df.createOrReplaceTempView(name)
        return staged_df

    def _state(self, raw_versions: Mapping[str, int] | None) -> Notes:
        """Return the state a build depends on, including model table versions, since other jobs may write to them."""
        stored_versions = {
            name: self._warehouse.table(name).version()
            for name in self._models
            if name in LAYERS
        }
        return {
            "raw": raw_versions,
            "stored": stored_versions,
            "as_of": self._as_of.isoformat(),
        }
