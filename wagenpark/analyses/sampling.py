"""Detect imbalanced coverage of registration years and correct it with stratified sampling or reweighting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.models.marts import is_reporting_year
from wagenpark.models.staging import with_landed_flag
from wagenpark.operators.raking import rake
from wagenpark.operators.ranking import rank_cutoff, with_rank
from wagenpark.operators.shares import share_of


def yearly_volume_balance(vehicles: DataFrame) -> DataFrame:
    """Compare each year's vehicle count with the median and with the mean of the adjacent calendar years."""
    count = F.col("vehicles")
    window = Window.orderBy("registration_year").rangeBetween(-1, 1)
    adjacent_years_mean = F.try_divide(
        F.sum(count).over(window) - count, F.count("*").over(window) - 1
    )
    return (
        _with_registration_year(vehicles)
        .groupBy("registration_year")
        .agg(F.count("*").alias("vehicles"))
        .select(
            "*",
            share_of(count).alias("share_pct"),
            (count / F.median(count).over(Window.partitionBy())).alias(
                "ratio_to_median"
            ),
            (count / adjacent_years_mean).alias("ratio_to_neighbours"),
        )
    )


def stratified_year_sample(vehicles: DataFrame, one_in: int = 10) -> DataFrame:
    """Sample 1/`one_in` of each year's vehicles, rounded up. Ranking by plate hash makes the sample deterministic."""
    plates = _with_registration_year(vehicles).select(
        "licence_plate",
        "registration_year",
        F.unhex(F.md5("licence_plate")).alias("lot"),
    )
    return (
        with_rank(plates, ["lot", "licence_plate"], groups=["registration_year"])
        .filter(F.col("rank") <= rank_cutoff(one_in))
        .select(
            "licence_plate",
            "registration_year",
            F.col("rank").alias("sample_rank"),
            (F.col("group_size") / rank_cutoff(one_in)).alias("sample_weight"),
        )
    )


def capped_extract_reweighting(
    vehicles: DataFrame, raw_vehicles: DataFrame, as_of: date, iterations: int = 10
) -> DataFrame:
    """Compute raking weights per year and brand that calibrate the first extract to the full fleet's totals."""
    first_extract = raw_vehicles.filter(
        F.col("_extracted_at") == raw_vehicles.agg(F.min("_extracted_at")).scalar()
    )
    fleet = _with_registration_year(vehicles).filter(
        F.isnotnull("brand") & is_reporting_year(F.col("registration_year"), as_of)
    )
    cell_counts = (
        with_landed_flag(fleet, first_extract, "sampled")
        .groupBy("registration_year", "brand")
        .agg(
            F.count("*").alias("fleet_vehicles"),
            F.count_if("sampled").alias("sample_vehicles"),
        )
        .filter("sample_vehicles > 0")
    )
    return rake(
        cell_counts,
        "registration_year",
        "brand",
        "sample_vehicles",
        "fleet_vehicles",
        iterations,
    )


def _with_registration_year(vehicles: DataFrame) -> DataFrame:
    dated_vehicles = vehicles.filter("first_nl_registration_date IS NOT NULL")
    return dated_vehicles.withColumn(
        "registration_year", F.year("first_nl_registration_date")
    )
