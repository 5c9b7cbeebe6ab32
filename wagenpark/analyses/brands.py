"""Brand and model reports. Brand is a skewed key, so rows are pre-aggregated before joins and window functions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.functions.measures import percent
from wagenpark.models.marts import brand_tier, is_reporting_year, with_median_price
from wagenpark.models.powertrain import is_bev
from wagenpark.operators.latest import top_n_per_key
from wagenpark.operators.spelling import with_spelling_cluster
from wagenpark.storage.scratch import materialize

UNBRANDED = "unbranded"

# Minimum name length for fuzzy matching. Shorter names are too often one edit away from a different brand.
MIN_LINKED_LENGTH = 5


def tier_electrification(vehicles_df: DataFrame, as_of: date) -> DataFrame:
    """Compute BEV adoption and pricing metrics by registration year and brand tier.

    Vehicles are pre-aggregated by brand, year and price. The aggregate is used to derive each brand's tier and
    median price, as defined by the brand dimension, and replaces the fact table in the join to those attributes.
    """
    year = F.col("nl_registration_year")
    price = F.col("catalogue_price_eur")
    bev_count = F.col("bevs")
    counts_df = materialize(
        vehicles_df.groupBy("brand", year, price).agg(
            F.count("*").alias("vehicles"), F.count_if(is_bev()).alias("bevs")
        )
    )
    branded_df = counts_df.filter("brand IS NOT NULL")
    brand_dim_df = with_median_price(
        branded_df.groupBy("brand").agg(brand_tier(F.sum("vehicles"))),
        branded_df,
        ["brand"],
    )
    is_above_median = price > F.col("median_catalogue_price_eur")
    return (
        counts_df.filter(is_reporting_year(year, as_of))
        .join(brand_dim_df, "brand", "left")
        .fillna({"brand_tier": UNBRANDED})
        .groupBy(year.alias("registration_year"), "brand_tier")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            F.count_distinct("brand").alias("brands"),
            F.sum(bev_count).alias("bev_vehicles"),
            percent(F.sum(bev_count), F.sum("vehicles")).alias("bev_share_pct"),
            F.sum(F.when(is_above_median, bev_count).otherwise(0)).alias(
                "bev_above_brand_median"
            ),
        )
    )


def top_models_per_brand(registrations_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each brand's `top_n` models by registrations, with their share of the brand total and BEV count."""
    counts_df = (
        registrations_df.filter("brand IS NOT NULL")
        .groupingSets([["brand", "trade_name"], ["brand"]], "brand", "trade_name")
        .agg(
            (F.grouping("trade_name") == 1).alias("is_total"),
            F.count("*").alias("vehicles"),
            F.count_if(is_bev()).alias("bev_vehicles"),
        )
        .filter("is_total OR trade_name IS NOT NULL")
    )
    # Rank the brand total first so the pre-shuffle top-N filter keeps it along with the top models.
    order_by = [F.desc("is_total"), F.desc("vehicles"), "trade_name"]
    brand_total = F.max("vehicles").over(Window.partitionBy("brand"))
    return (
        top_n_per_key(counts_df, ["brand"], order_by, top_n + 1, "place")
        .withColumns(
            {
                "model_rank": F.col("place") - 1,
                "share_of_brand_pct": percent(F.col("vehicles"), brand_total),
            }
        )
        .filter("NOT is_total")
        .select(
            "brand",
            "model_rank",
            "trade_name",
            "vehicles",
            "bev_vehicles",
            "share_of_brand_pct",
        )
    )


def cluster_brand_spellings(
    vehicles_df: DataFrame, min_length: int = MIN_LINKED_LENGTH
) -> DataFrame:
    """Cluster brand names transitively linked by edit distance 1, using the most common spelling as canonical."""
    brand_counts_df = materialize(
        vehicles_df.filter("brand IS NOT NULL")
        .groupBy("brand")
        .agg(F.count("*").alias("vehicles"))
    )
    members_df = materialize(
        with_spelling_cluster(brand_counts_df, "brand", min_length)
    )
    clusters_df = members_df.groupBy("cluster").agg(
        F.min_by("brand", F.struct(-F.col("vehicles"), "brand")).alias(
            "canonical_brand"
        ),
        F.count("*").alias("cluster_spellings"),
        F.sum("vehicles").alias("cluster_vehicles"),
    )
    return members_df.join(materialize(clusters_df), "cluster").drop("cluster")
