"""Source tests for a newly landed extract: vehicle plates must be non-null and unique."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.measures import sum_or_zero
from wagenpark.operators.checks import Check
from wagenpark.operators.joins import filter_by_keys
from wagenpark.parallel import map_concurrently
from wagenpark.quality.suite import RAW_PLATE_IS_UNIQUE, RAW_ROW_HAS_PLATE
from wagenpark.sources.tables import create_small_dataframe
from wagenpark.storage.table import Table

_REPORT_SCHEMA = (
    "model string, test string, subject string, severity string, rows_tested bigint, failures bigint, "
    "failing_rows bigint, status string, _extracted_at timestamp_ltz"
)


def run_source_tests(
    vehicles: DataFrame, extracted_at: datetime, failures_dir: str
) -> DataFrame:
    """Run the not-null and uniqueness tests on one extract's vehicle plates and return one row per test.

    Plates are compared exactly, and an empty string is not null. `failures` counts null-plate rows or distinct
    duplicated plates, and `failing_rows` counts the affected rows. Those rows are upserted into
    `<failures_dir>/source_tests/<test>`, so retesting an extract replaces its rows.
    """
    spark = vehicles.sparkSession
    count = F.col("count")
    is_duplicate = F.isnotnull("kenteken") & (count > 1)
    row_counts = map(
        sum_or_zero,
        [count, F.when(F.isnull("kenteken"), count), F.when(is_duplicate, count)],
    )
    totals = (
        vehicles.groupBy("kenteken").count().agg(*row_counts, F.count_if(is_duplicate))
    )
    total_count, null_count, duplicate_row_count, duplicate_plate_count = totals.first()
    duplicate_keys = RAW_PLATE_IS_UNIQUE.failing_rows(vehicles).select("kenteken")
    failures_by_check = {
        RAW_ROW_HAS_PLATE: (
            null_count,
            null_count,
            RAW_ROW_HAS_PLATE.failing_rows(vehicles),
        ),
        RAW_PLATE_IS_UNIQUE: (
            duplicate_plate_count,
            duplicate_row_count,
            filter_by_keys(vehicles, duplicate_keys),
        ),
    }

    def record_result(check: Check) -> tuple:
        failures, failed_row_count, failed_df = failures_by_check[check]
        if failures:
            Table(spark, f"{failures_dir}/source_tests/{check.kind}").upsert(
                failed_df, ["_extracted_at"]
            )
        metadata = "raw_vehicles", check.kind, check.subject, check.severity
        return (
            *metadata,
            total_count,
            failures,
            failed_row_count,
            check.status(failures),
            extracted_at.astimezone(UTC),
        )

    return create_small_dataframe(
        spark,
        _REPORT_SCHEMA,
        map_concurrently(spark, record_result, failures_by_check).values(),
    )
