"""Named queries that compute a report from a data folder or a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wagenpark.analyses import (
    adoption,
    brands,
    composition,
    national,
    sampling,
    sketches,
)
from wagenpark.folders import open_fleet
from wagenpark.models import marts
from wagenpark.models.extracts import list_landed_extracts
from wagenpark.settings import REPORTING_DATE
from wagenpark.sources.tables import read_table
from wagenpark.storage.scratch import create_scratch_folder
from wagenpark.storage.table import Table

STOCK_MONTHS = 6


def bev_share_by_year(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """The headline series: the battery-electric share of first registrations per year, and its change."""
    fleet = open_fleet(spark, data_dir, as_of)
    return adoption.bev_share_by_year(
        marts.yearly_shares(fleet.classified, fleet.as_of)
    )


def scope_matched_shares(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """The yearly powertrain shares with and without used imports."""
    return adoption.scope_matched_shares(open_fleet(spark, data_dir, as_of).reported)


def monthly_bev_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Monthly first registrations, the trailing twelve-month battery-electric share and a running total."""
    fleet = open_fleet(spark, data_dir, as_of)
    return adoption.monthly_bev_trend(fleet.registrations, fleet.as_of)


def bev_share_by_extract(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """The yearly BEV share as of each extract, showing how later data restated it."""
    fleet = open_fleet(spark, data_dir, as_of)
    extract_times = [
        extract.extracted_at for extract in list_landed_extracts(fleet.raw_vehicles)
    ]
    return adoption.bev_share_by_extract(
        fleet.raw_vehicles, fleet.raw_fuel, extract_times, fleet.as_of
    )


def national_validation(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """The yearly BEV share compared with published national figures: raw, without imports, and the remaining gap."""
    figures = read_table(spark, data_dir, "national_figures")
    return national.national_validation(
        open_fleet(spark, data_dir, as_of).reported, figures
    )


def national_trend_agreement(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Metrics for how closely the raw and scope-matched BEV shares follow the published trend."""
    return national.score_trend_agreement(national_validation(spark, data_dir, as_of))


def national_gap_attribution(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """The gap to the published share, decomposed into register exits, capped extraction and a residual."""
    fleet = open_fleet(spark, data_dir, as_of)
    figures = read_table(spark, data_dir, "national_figures")
    return national.attribute_share_gap(
        fleet.reported, fleet.raw_vehicles, fleet.extracts, figures
    )


def register_exit_rates(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Register exit rates by powertrain and their effect on each year's shares."""
    fleet = open_fleet(spark, data_dir, as_of)
    return national.register_exit_rates(fleet.reported, fleet.extracts)


def emission_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """The yearly trend in combined and weighted CO2 emissions per powertrain."""
    return composition.emission_trend(open_fleet(spark, data_dir, as_of).reported)


def import_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported versus domestic vehicles: powertrain mix, registration delay and emissions."""
    return composition.import_profile(open_fleet(spark, data_dir).classified)


def inspection_expiry_by_age(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """The rate of expired inspections by vehicle age and powertrain."""
    return composition.inspection_expiry_by_age(
        open_fleet(spark, data_dir, as_of).registrations
    )


def monthly_fleet_stock(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Fleet size at the start of each recent month, with counts of uninsured, exported and overdue vehicles."""
    fleet = open_fleet(spark, data_dir, as_of)
    month_starts = composition.month_starts(fleet.as_of, STOCK_MONTHS)
    return composition.monthly_fleet_stock(
        fleet.vehicle_state_snapshot, fleet.fuel_by_vehicle, month_starts
    )


def tier_electrification(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Battery-electric adoption and pricing by brand tier and year."""
    fleet = open_fleet(spark, data_dir, as_of)
    return brands.tier_electrification(fleet.classified, fleet.as_of)


def top_models_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most registered models of each brand."""
    return brands.top_models_per_brand(open_fleet(spark, data_dir).registrations)


def brand_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt brands grouped under their most common spelling."""
    return brands.cluster_brand_spellings(open_fleet(spark, data_dir).stage_vehicles)


def yearly_volume_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registration year's vehicle count compared with the median and with adjacent years."""
    return sampling.yearly_volume_balance(open_fleet(spark, data_dir).stage_vehicles)


def stratified_year_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deterministic 10% sample stratified by registration year, with sample weights."""
    return sampling.stratified_year_sample(open_fleet(spark, data_dir).stage_vehicles)


def capped_extract_reweighting(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Raking weights that calibrate the imbalanced first extract to the fleet's year and brand totals."""
    fleet = open_fleet(spark, data_dir, as_of)
    return sampling.capped_extract_reweighting(
        fleet.stage_vehicles, fleet.raw_vehicles, fleet.as_of
    )


def approx_brand_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct model counts and median prices per brand."""
    return sketches.approx_brand_dimension(open_fleet(spark, data_dir).stage_vehicles)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Approximate price quantiles per registration year and powertrain."""
    return sketches.approx_price_quantiles(open_fleet(spark, data_dir, as_of).reported)


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-extract and cumulative distinct plate counts, from a stored sketch per extract."""
    sketch_table = Table(spark, create_scratch_folder(spark))
    sketches.update_plate_sketches(
        open_fleet(spark, data_dir).raw_vehicles, sketch_table
    )
    return sketches.distinct_plate_trend(sketch_table.read())


def approx_frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent brand-model pairs in a long-tailed distribution of free-text names."""
    return sketches.approx_frequent_models(open_fleet(spark, data_dir).stage_vehicles)
