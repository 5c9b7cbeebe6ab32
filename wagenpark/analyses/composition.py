"""Fleet composition and vehicle status reports by powertrain class."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.measures import percent
from wagenpark.functions.times import utc_date
from wagenpark.models.marts import YEAR_AND_CLASS
from wagenpark.models.powertrain import with_fuels
from wagenpark.models.vehicles import NO, YES, registration_lag_days
from wagenpark.operators.shares import previous_period_value, share_of
from wagenpark.operators.versions import versions_valid_at


def emission_trend(registrations_df: DataFrame) -> DataFrame:
    """Compute mean combined and weighted CO2 emissions, with non-null counts, by year and powertrain class."""
    combined_co2 = F.col("co2_combined_gkm")
    weighted_co2 = F.col("co2_weighted_gkm")
    return (
        registrations_df.groupBy(*YEAR_AND_CLASS)
        .agg(
            F.count("*").alias("vehicles"),
            F.count(combined_co2).alias("with_combined"),
            F.count(weighted_co2).alias("with_weighted"),
            F.avg(combined_co2).alias("avg_combined_gkm"),
            F.avg(weighted_co2).alias("avg_weighted_gkm"),
            F.avg(F.coalesce(weighted_co2, combined_co2)).alias("avg_preferred_gkm"),
        )
        .withColumn(
            "previous_preferred_gkm",
            previous_period_value(
                "avg_preferred_gkm", "registration_year", ["powertrain_class"]
            ),
        )
    )


def import_profile(vehicles_df: DataFrame) -> DataFrame:
    """Compare imported and domestic vehicles by powertrain mix, registration lag and emissions.

    Spark's exact median buffers one count per distinct value. That is safe here: lag in days has low cardinality.
    """
    is_import = F.col("is_import")
    origin = (
        F.when(is_import, "import").when(~is_import, "domestic").otherwise("unknown")
    )
    return (
        vehicles_df.groupBy(origin.alias("origin"), "powertrain_class")
        .agg(
            F.count("*").alias("vehicles"),
            F.median(registration_lag_days()).alias("median_lag_days"),
            F.avg("co2_combined_gkm").alias("avg_co2_gkm"),
        )
        .withColumn("share_of_origin_pct", share_of(F.col("vehicles"), ["origin"]))
        .select(
            "origin",
            "powertrain_class",
            "vehicles",
            "share_of_origin_pct",
            "median_lag_days",
            "avg_co2_gkm",
        )
    )


def inspection_expiry_by_age(registrations_df: DataFrame) -> DataFrame:
    """Compute the expired inspection rate by vehicle age and powertrain class, excluding known exports."""
    is_expired = F.col("apk_expired")
    return (
        registrations_df.filter("is_exported IS NOT TRUE")
        .groupBy("vehicle_age_years", "powertrain_class")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if(is_expired).alias("expired"),
            F.count_if(is_expired.isNull()).alias("undated"),
            percent(F.count_if(is_expired), F.count(is_expired)).alias("expired_pct"),
        )
    )


def month_starts(end_date: date, num_months: int) -> list[datetime]:
    """Return UTC month-start timestamps for the `num_months` months ending with the month of `end_date`."""
    end_month = 12 * end_date.year + end_date.month - 1
    return [
        datetime(month // 12, month % 12 + 1, 1, tzinfo=UTC)
        for month in range(end_month - num_months + 1, end_month + 1)
    ]


def monthly_fleet_stock(
    history_df: DataFrame, fuels: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Count vehicles at each month start by current powertrain class.

    Includes counts of uninsured vehicles, exported vehicles and expired inspections.
    """
    return (
        versions_valid_at(with_fuels(history_df, fuels), snapshot_times)
        .withColumn("month_start", utc_date(F.col("as_of")))
        .groupBy("month_start", "powertrain_class")
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if(F.col("insured_indicator") == NO).alias("uninsured"),
            F.count_if(F.col("export_indicator") == YES).alias("exported"),
            F.count_if(F.col("apk_expiry_date") < F.col("month_start")).alias(
                "inspection_expired"
            ),
        )
    )
