"""The brand dimension and the yearly electrification mart.

Both first pre-aggregate vehicles into additive measures per group and price. This scans the vehicles only
once and spreads a skewed group across its prices. Means and medians are derived from the partial aggregates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.keys import surrogate_key
from wagenpark.functions.measures import rounded_percent, rounded_ratio
from wagenpark.functions.rules import assign_tier
from wagenpark.models.powertrain import is_bev
from wagenpark.operators.median import exact_median
from wagenpark.operators.shares import previous_period_value, with_rounded_share
from wagenpark.settings import FIRST_YEAR
from wagenpark.storage.scratch import materialize

# Minimum vehicle count for each brand tier.
TIER_MINIMUMS = {"volume": 10_000, "mainstream": 1_000, "niche": 50}
LOWEST_TIER = "marginal"
BRAND_TIERS = (*TIER_MINIMUMS, LOWEST_TIER)

YEAR_AND_CLASS = ("registration_year", "powertrain_class")

_PRICE = "catalogue_price_eur"
# Prices have cent precision, so a band holds at most a million distinct values.
_PRICE_BAND_EUR = 10_000


def reporting_years(as_of: date) -> range:
    """Return the reporting years, from the first year of the extracts through the as-of year."""
    return range(FIRST_YEAR, as_of.year + 1)


def is_reporting_year(year: Column, as_of: date) -> Column:
    """Check whether `year` is a reporting year."""
    # isin references the year once. With two bounds, Spark would parse the underlying date twice.
    return year.isin(*reporting_years(as_of))


def filter_reporting_years(registrations: DataFrame, as_of: date) -> DataFrame:
    """Keep vehicles first registered in a reporting year, and add that year as `registration_year`."""
    year = F.col("nl_registration_year")
    return registrations.filter(is_reporting_year(year, as_of)).withColumn(
        "registration_year", year
    )


def brand_dimension(vehicles: DataFrame) -> DataFrame:
    """Build the brand dimension: vehicle count, tier, models, prices, emissions, and BEV and import shares."""
    measures = {
        "vehicles": F.count("*"),
        "bevs": F.count_if(is_bev()),
        "imports": F.count_if("is_import"),
        "earliest": F.min("first_nl_registration_date"),
        "latest": F.max("first_nl_registration_date"),
        **_partial_mean_aggregates(_PRICE, "co2_combined_gkm"),
    }
    # The same scan also yields a row per model. Its measures are null to avoid double counting.
    is_price_grouping = F.grouping("trade_name") == 1
    partial_aggs = materialize(
        vehicles.filter("brand IS NOT NULL")
        .groupingSets(
            [["brand", _PRICE], ["brand", "trade_name"]], "brand", _PRICE, "trade_name"
        )
        .agg(
            *(
                F.when(is_price_grouping, measure).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    total = F.sum("vehicles")
    brands = partial_aggs.groupBy("brand").agg(
        total.alias("total_vehicles"),
        F.count("trade_name").alias("distinct_models"),
        F.min("earliest").alias("first_seen_in_nl"),
        F.max("latest").alias("last_seen_in_nl"),
        _rounded_mean(_PRICE, 0).alias("avg_catalogue_price_eur"),
        _rounded_mean("co2_combined_gkm", 1).alias("avg_co2_gkm"),
        F.sum("bevs").alias("bev_count"),
        rounded_percent(F.sum("bevs"), total).alias("bev_share_pct"),
        rounded_percent(F.sum("imports"), total).alias("import_share_pct"),
        brand_tier(total),
    )
    return with_median_price(brands, partial_aggs, ["brand"]).select(
        surrogate_key(F.col("brand")).alias("brand_sk"),
        "brand",
        "total_vehicles",
        "distinct_models",
        "first_seen_in_nl",
        "last_seen_in_nl",
        "avg_catalogue_price_eur",
        "median_catalogue_price_eur",
        "avg_co2_gkm",
        "bev_count",
        "bev_share_pct",
        "import_share_pct",
        "brand_tier",
    )


def brand_tier(vehicles: Column) -> Column:
    """Return the brand tier for a vehicle count."""
    return assign_tier(vehicles, TIER_MINIMUMS, LOWEST_TIER).alias("brand_tier")


def electrification_mart(fact: DataFrame, as_of: date) -> DataFrame:
    """Build the powertrain mix per registration year: emissions, prices, shares and year-over-year share change."""
    measures = {
        "vehicles": F.count("*"),
        **_partial_mean_aggregates(
            "co2_combined_gkm", "electric_range_km", "net_max_power_kw"
        ),
    }
    partial_aggs = materialize(
        filter_reporting_years(fact, as_of)
        .groupBy(*YEAR_AND_CLASS, _PRICE)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    class_summary = partial_aggs.groupBy(*YEAR_AND_CLASS).agg(
        F.sum("vehicles").alias("vehicles"),
        _rounded_mean("co2_combined_gkm", 1).alias("avg_co2_gkm"),
        _rounded_mean("electric_range_km", 0).alias("avg_electric_range_km"),
        _rounded_mean("net_max_power_kw", 1).alias("avg_power_kw"),
    )
    return with_median_price(
        _with_yearly_shares(class_summary), partial_aggs, YEAR_AND_CLASS
    ).select(
        *YEAR_AND_CLASS,
        "vehicles",
        "avg_co2_gkm",
        "median_catalogue_price_eur",
        "avg_electric_range_km",
        "avg_power_kw",
        "year_total_vehicles",
        "share_of_year_pct",
        "share_change_pp",
    )


def yearly_shares(fact: DataFrame, as_of: date) -> DataFrame:
    """Return the electrification mart's counts and shares, without the cost of its means and medians."""
    class_counts = (
        filter_reporting_years(fact, as_of)
        .groupBy(*YEAR_AND_CLASS)
        .agg(F.count("*").alias("vehicles"))
    )
    return _with_yearly_shares(class_counts)


def with_median_price(
    summary: DataFrame, price_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's exact median price in whole euros, from materialized `vehicles` counts per price."""
    medians = exact_median(
        price_counts, group_cols, _PRICE, "vehicles", _PRICE_BAND_EUR
    )
    rounded_median = (
        F.round("median").cast("double").alias("median_catalogue_price_eur")
    )
    return summary.join(
        medians.select(*group_cols, rounded_median), list(group_cols), "left"
    )


def _with_yearly_shares(class_counts: DataFrame) -> DataFrame:
    """Add each class's yearly share. The change uses rounded shares, so it matches the published values."""
    shares = with_rounded_share(
        class_counts,
        "vehicles",
        ["registration_year"],
        "year_total_vehicles",
        "share_of_year_pct",
    )
    previous_share = previous_period_value(
        "share_of_year_pct", "registration_year", ["powertrain_class"]
    )
    return shares.withColumn(
        "share_change_pp", F.round(F.col("share_of_year_pct") - previous_share, 2)
    )


def _partial_mean_aggregates(*columns: str) -> dict[str, Column]:
    sums = {f"{column}_sum": F.sum(column) for column in columns}
    return sums | {f"{column}_count": F.count(column) for column in columns}


def _rounded_mean(column: str, decimals: int) -> Column:
    return rounded_ratio(F.sum(f"{column}_sum"), F.sum(f"{column}_count"), decimals)
