"""Data tests for all models. Known source data issues are warnings; grain or invariant violations are errors."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagenpark.models.fleet import Fleet
from wagenpark.models.marts import (
    BRAND_TIERS,
    YEAR_AND_CLASS,
    brand_dimension,
    electrification_mart,
)
from wagenpark.models.powertrain import KNOWN_FUELS, POWERTRAIN_CLASSES, fuel_by_vehicle
from wagenpark.models.staging import staged_buckets
from wagenpark.models.vehicles import primary_body, registration_fact, vehicle_enriched
from wagenpark.operators.checks import (
    Check,
    accepted_range,
    accepted_values,
    not_null,
    primary_key,
    run_checks,
    share_sum,
    share_total,
    unique,
    unique_combination,
)
from wagenpark.parallel import map_concurrently, job_pool
from wagenpark.sources.tables import create_small_dataframe
from wagenpark.storage.buckets import Buckets
from wagenpark.storage.scratch import materialize
from wagenpark.storage.table import Table

PLAUSIBLE_YEARS = (1900, 2100)

RAW_ROW_HAS_PLATE = not_null("kenteken")
RAW_PLATE_IS_UNIQUE = unique("kenteken", within=["_extracted_at"])
VEHICLE_HAS_REGISTRATION_DATE = not_null("first_nl_registration_date").as_warning()
FUEL_IS_KNOWN = accepted_values("fuel_type", KNOWN_FUELS).as_warning()
CLASS_IS_KNOWN = accepted_values("powertrain_class", POWERTRAIN_CLASSES)
YEAR_IS_PLAUSIBLE = accepted_range("nl_registration_year", *PLAUSIBLE_YEARS)
SHARES_SUM_TO_100 = share_sum(
    "share_of_year_pct", per="registration_year", tolerance=0.1
)

MODEL_CHECKS = {
    "raw_vehicles": (RAW_PLATE_IS_UNIQUE, RAW_ROW_HAS_PLATE),
    "stage_vehicles": (*primary_key("licence_plate"), VEHICLE_HAS_REGISTRATION_DATE),
    "stage_fuel": (
        unique_combination("licence_plate", "fuel_sequence"),
        not_null("licence_plate"),
        FUEL_IS_KNOWN,
    ),
    "stage_body": (not_null("licence_plate"),),
    "fuel_by_vehicle": (*primary_key("licence_plate"), CLASS_IS_KNOWN),
    "vehicle_enriched": (*primary_key("licence_plate"), CLASS_IS_KNOWN),
    "brand_dimension": (
        *primary_key("brand_sk"),
        *primary_key("brand"),
        not_null("bev_share_pct"),
        accepted_range("bev_share_pct", 0, 100),
        accepted_values("brand_tier", BRAND_TIERS),
    ),
    "registration_fact": (
        *primary_key("vehicle_sk"),
        *primary_key("licence_plate"),
        not_null("powertrain_class"),
        CLASS_IS_KNOWN,
        not_null("nl_registration_year"),
        YEAR_IS_PLAUSIBLE,
    ),
    "electrification_mart": (
        unique_combination(*YEAR_AND_CLASS),
        not_null("share_of_year_pct"),
        accepted_range("share_of_year_pct", 0, 100),
        SHARES_SUM_TO_100,
    ),
    "vehicle_state_snapshot": (not_null("licence_plate"), not_null("valid_from")),
}

_RESULT_SCHEMA = (
    "model string, test string, subject string, severity string, failures bigint, status string, "
    "row_count bigint, failing_rows string"
)


class CheckResult(NamedTuple):
    """The result of one test, including the number of rows tested and the path to any stored failing rows."""

    model: str
    test: str
    subject: str
    severity: str
    failures: int
    status: str
    row_count: int
    failing_rows: str | None


def check_model(
    model: str,
    df: DataFrame,
    failures_dir: str | None = None,
    buckets: Buckets | None = None,
) -> list[CheckResult]:
    """Run all of a model's tests together, using its existing `buckets` where possible.

    If `failures_dir` is set, each failed test also writes its failing rows or groups to a table there.
    """
    row_count, failure_counts = run_checks(
        df, MODEL_CHECKS[model], buckets and buckets.column
    )

    def record_result(check: Check) -> CheckResult:
        path, count = None, failure_counts[check]
        if count and failures_dir:
            path = f"{failures_dir}/{model}/{check.kind}_{check.subject}"
            Table(df.sparkSession, path).replace(check.failing_rows(df))
        status = check.status(count)
        return CheckResult(
            model,
            check.kind,
            check.subject,
            check.severity,
            count,
            status,
            row_count,
            path,
        )

    return list(
        map_concurrently(df.sparkSession, record_result, failure_counts).values()
    )


def check_models(
    spark: SparkSession, models: Mapping[str, DataFrame], failures_dir: str
) -> list[CheckResult]:
    """Test models concurrently and store their failing rows. Every model is tested even if another fails its tests."""
    results_by_model = map_concurrently(
        spark, lambda model: check_model(model, models[model], failures_dir), models
    )
    return [result for results in results_by_model.values() for result in results]


def check_fleet(fleet: Fleet, failures_dir: str) -> list[CheckResult]:
    """Run all declared tests on the models built from a data directory, without a persisted warehouse.

    Upstream models are materialized once to scratch storage and reused by their tests and downstream models. They
    keep the bucketing by plate from staging, so joins and tests on plate need no additional shuffle.
    """
    fleet = fleet.bucketed()
    buckets = staged_buckets(fleet.buckets)

    def await_model(model: str) -> DataFrame:
        return model_futures[model].result()

    def build_enriched() -> DataFrame:
        bodies = primary_body(await_model("stage_body"))
        return vehicle_enriched(
            await_model("stage_vehicles"),
            await_model("fuel_by_vehicle"),
            bodies,
            fleet.as_of,
        )

    upstream_models = {
        "stage_fuel": lambda: fleet.stage_fuel,
        "stage_vehicles": lambda: fleet.stage_vehicles,
        "stage_body": lambda: fleet.stage_body,
        "fuel_by_vehicle": lambda: fuel_by_vehicle(await_model("stage_fuel")),
        "vehicle_enriched": build_enriched,
    }
    leaf_models = {
        "raw_vehicles": lambda: fleet.raw_vehicles,
        "vehicle_state_snapshot": lambda: fleet.vehicle_state_snapshot,
        "brand_dimension": lambda: brand_dimension(await_model("vehicle_enriched")),
        "registration_fact": lambda: registration_fact(
            await_model("vehicle_enriched"), fleet.as_of
        ),
        "electrification_mart": lambda: electrification_mart(
            await_model("vehicle_enriched"), fleet.as_of
        ),
    }

    def run_model_checks(model: str) -> list[CheckResult]:
        return check_model(
            model,
            await_model(model) if model in upstream_models else leaf_models[model](),
            failures_dir,
            buckets,
        )

    model_futures = {}
    with job_pool(fleet.spark) as submit:
        for model, builder in upstream_models.items():
            model_futures[model] = submit(
                lambda build: materialize(build(), buckets), builder
            )
        check_futures = [submit(run_model_checks, model) for model in MODEL_CHECKS]
    return [result for future in check_futures for result in future.result()]


def results_table(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    """Convert test results to a report DataFrame."""
    return create_small_dataframe(spark, _RESULT_SCHEMA, results)


def share_sums(mart: DataFrame) -> DataFrame:
    """Sum a mart's rounded shares per year and flag whether each total is within tolerance of 100."""
    return mart.groupBy(*SHARES_SUM_TO_100.group_by).agg(
        F.count("*").alias("classes"),
        F.sum("vehicles").alias("vehicles"),
        share_total(SHARES_SUM_TO_100.subject).cast("double").alias("total_share_pct"),
        (~SHARES_SUM_TO_100.fails()).alias("passed"),
    )
