"""Battery-electric vehicle (BEV) share of first registrations, over time and by scope."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.functions.measures import percent
from wagenpark.models.marts import YEAR_AND_CLASS, is_reporting_year
from wagenpark.models.powertrain import fuel_timeline, is_bev
from wagenpark.models.staging import deduplicate_per_extract, staged
from wagenpark.operators.shares import with_rounded_share
from wagenpark.operators.versions import versions_valid_at
from wagenpark.settings import FIRST_YEAR

TRAILING_MONTHS = 12


def bev_share_by_year(mart_df: DataFrame) -> DataFrame:
    """Select the BEV rows from the yearly powertrain share mart."""
    bev_df = mart_df.filter(is_bev()).withColumnRenamed("vehicles", "bev_vehicles")
    return bev_df.select(
        "registration_year",
        "bev_vehicles",
        "year_total_vehicles",
        "share_of_year_pct",
        "share_change_pp",
    )


def scope_matched_shares(registrations_df: DataFrame) -> DataFrame:
    """Compute yearly powertrain shares with and without used imports, which national figures exclude.

    Import status is unknown when a date is missing, so shares are reported both with and without those vehicles.
    """
    is_import = F.col("is_import")
    scope_filters = {
        "all": F.lit(True),
        "not_import": ~is_import,
        "unknown_kept": is_import.isNull() | ~is_import,
    }
    counts_df = (
        registrations_df.groupBy(*YEAR_AND_CLASS)
        .agg(
            *(
                F.count_if(condition).alias(scope)
                for scope, condition in scope_filters.items()
            )
        )
        .unpivot(list(YEAR_AND_CLASS), list(scope_filters), "scope_name", "vehicles")
        .select("scope_name", *YEAR_AND_CLASS, "vehicles")
    )
    group_cols = ["scope_name", "registration_year"]
    shares_df = with_rounded_share(
        counts_df, "vehicles", group_cols, "year_total_vehicles", "share_of_year_pct"
    )
    return shares_df.filter("vehicles > 0")


def monthly_bev_trend(registrations_df: DataFrame, as_of: date) -> DataFrame:
    """Count registrations per completed month, with the trailing 12-month BEV share and cumulative BEV count."""
    completed_months = 12 * (as_of.year - FIRST_YEAR) + as_of.month - 1
    month = F.add_months(F.lit(date(FIRST_YEAR, 1, 1)), F.col("id").cast("int")).alias(
        "registration_month"
    )
    month_spine_df = registrations_df.sparkSession.range(
        completed_months, numPartitions=1
    ).select(month)
    counts_df = registrations_df.groupBy(
        F.col("nl_registration_month").alias("registration_month")
    ).agg(F.count("*").alias("vehicles"), F.count_if(is_bev()).alias("bev_vehicles"))
    cumulative_window = Window.orderBy("registration_month")
    trailing_window = cumulative_window.rowsBetween(1 - TRAILING_MONTHS, 0)
    vehicle_count = F.col("vehicles")
    bev_count = F.col("bev_vehicles")
    return (
        month_spine_df.join(counts_df, "registration_month", "left")
        .fillna(0)
        .select(
            "*",
            percent(bev_count, vehicle_count).alias("bev_share_pct"),
            percent(
                F.sum(bev_count).over(trailing_window),
                F.sum(vehicle_count).over(trailing_window),
            ).alias("trailing_share_pct"),
            F.sum(bev_count).over(cumulative_window).alias("cumulative_bev"),
        )
    )


def bev_share_by_extract(
    raw_vehicles_df: DataFrame,
    raw_fuel_df: DataFrame,
    snapshot_times: Sequence[datetime],
    as_of: date,
) -> DataFrame:
    """Compute the point-in-time BEV share per registration year at each of `snapshot_times`.

    To avoid rebuilding the fact table for each timestamp, every version of a plate emits a +1 delta when it
    arrives and a -1 delta when it is superseded. Running sums of the deltas give the counts at any point in time.
    """
    # Use 0 as a sentinel for undated rows so the forward fill does not carry over the plate's previous year.
    year = F.coalesce(F.year(staged("first_nl_registration_date")), F.lit(0))
    years_df = deduplicate_per_extract(raw_vehicles_df).select(
        staged("licence_plate"), "_extracted_at", year.alias("year")
    )
    fuels_df = fuel_timeline(raw_fuel_df).select(
        "licence_plate", "_extracted_at", is_bev().alias("is_bev")
    )

    def make_delta(timestamp_col: str, delta: int) -> Column:
        return F.struct(
            F.col(timestamp_col).alias("changed_at"), F.lit(delta).alias("step")
        )

    plate_window = Window.partitionBy("licence_plate").orderBy("_extracted_at")
    deltas_df = (
        years_df.unionByName(fuels_df, allowMissingColumns=True)
        .select(
            F.last("year", ignorenulls=True)
            .over(plate_window)
            .alias("registration_year"),
            F.last("is_bev", ignorenulls=True).over(plate_window).alias("is_bev"),
            F.col("_extracted_at").alias("since"),
            F.lead("_extracted_at").over(plate_window).alias("until"),
        )
        .filter(is_reporting_year(F.col("registration_year"), as_of))
        .select(
            "registration_year",
            "is_bev",
            F.inline(F.array(make_delta("since", 1), make_delta("until", -1))),
        )
        .filter("changed_at IS NOT NULL")
        .groupBy("registration_year", "changed_at")
        .agg(
            F.sum("step").alias("step"),
            F.sum(F.when(F.col("is_bev"), F.col("step")).otherwise(0)).alias(
                "bev_step"
            ),
        )
    )
    year_window = Window.partitionBy("registration_year").orderBy("changed_at")
    counts_df = deltas_df.select(
        "registration_year",
        F.sum("step").over(year_window).alias("vehicles"),
        F.sum("bev_step").over(year_window).alias("bev_vehicles"),
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(year_window).alias("valid_to"),
    )
    snapshots_df = versions_valid_at(
        counts_df.filter("vehicles > 0"), snapshot_times, "known_at"
    ).drop("valid_from", "valid_to")
    return snapshots_df.withColumn(
        "bev_share_pct", percent(F.col("bev_vehicles"), F.col("vehicles"))
    )
