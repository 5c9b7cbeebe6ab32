"""Source freshness checks for the raw tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.times import hours_between
from wagenpark.operators.checks import ERROR, PASS, WARN

WARN_AFTER_HOURS = 48
ERROR_AFTER_HOURS = 168


def source_freshness(
    tables: Mapping[str, DataFrame],
    checked_at: datetime,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return each table's latest extract timestamp, age in hours and status. Empty tables get an error status."""
    latest_extracts = (
        df.agg(
            F.lit(name).alias("source_table"),
            F.max("_extracted_at").alias("last_extracted_at"),
        )
        for name, df in tables.items()
    )
    age = hours_between(F.col("last_extracted_at"), F.lit(checked_at))
    status = (
        F.when(age <= warn_after_hours, PASS)
        .when(age <= error_after_hours, WARN)
        .otherwise(ERROR)
    )
    return reduce(DataFrame.union, latest_extracts).withColumns(
        {"age_hours": age, "status": status}
    )
