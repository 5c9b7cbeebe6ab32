"""Single-pass approximate aggregations for very large fleets. Tasks shuffle fixed-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.models.extracts import (
    applied_extracts_metadata,
    list_landed_extracts,
    filter_by_extracts,
    list_pending_extracts,
)
from wagenpark.models.marts import YEAR_AND_CLASS
from wagenpark.storage.table import Table

# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# This many counters keep the error in a frequent item's count below 0.04% of the total row count.
TRACKED_ITEMS = 10_000


def approx_brand_dimension(vehicles: DataFrame) -> DataFrame:
    """Return each brand's exact vehicle count, approximate distinct model count and approximate median price."""
    return (
        vehicles.filter("brand IS NOT NULL")
        .groupBy("brand")
        .agg(
            F.count("*").alias("total_vehicles"),
            F.count("catalogue_price_eur").alias("priced_vehicles"),
            F.hll_sketch_estimate(F.hll_sketch_agg("trade_name", HLL_BITS)).alias(
                "approx_distinct_models"
            ),
            F.percentile_approx("catalogue_price_eur", 0.5, QUANTILE_ACCURACY).alias(
                "approx_median_price_eur"
            ),
        )
    )


def approx_price_quantiles(
    reported: DataFrame, pct_levels: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate price percentiles per registration year and powertrain class."""
    quantiles = F.percentile_approx(
        "catalogue_price_eur", [level / 100 for level in pct_levels], QUANTILE_ACCURACY
    )
    exploded_quantiles = F.explode(F.map_from_arrays(F.lit(list(pct_levels)), "prices"))
    return (
        reported.filter("catalogue_price_eur IS NOT NULL")
        .groupBy(*YEAR_AND_CLASS)
        .agg(F.count("*").alias("priced_vehicles"), quantiles.alias("prices"))
        .select("*", exploded_quantiles.alias("pct_level", "approx_price_eur"))
        .select(*YEAR_AND_CLASS, "pct_level", "priced_vehicles", "approx_price_eur")
    )


def update_plate_sketches(
    raw_vehicles: DataFrame, sketch_table: Table, *, full_refresh: bool = False
) -> None:
    """Upsert a row count and a HyperLogLog sketch of the plates for each extract.

    Plates are read only for extracts that are new or have late-arriving pages. `full_refresh` recomputes every
    extract in `raw_vehicles`.
    """
    extracts = list_landed_extracts(raw_vehicles)
    # The sketch ignores empty strings, so add a prefix to ensure an empty plate is counted.
    plate_sketch = F.hll_sketch_agg(F.concat(F.lit("#"), "kenteken"), HLL_BITS)
    summaries = (
        filter_by_extracts(
            raw_vehicles,
            extracts if full_refresh else list_pending_extracts(extracts, sketch_table),
        )
        .groupBy("_extracted_at")
        .agg(F.count("*").alias("row_count"), plate_sketch.alias("plates"))
    )
    sketch_table.upsert(
        summaries, ["_extracted_at"], applied_extracts_metadata(extracts)
    )


def distinct_plate_trend(sketches: DataFrame) -> DataFrame:
    """Estimate per-extract and cumulative distinct plate counts from the stored sketches."""
    cumulative_sketch = F.hll_union_agg("plates").over(Window.orderBy("_extracted_at"))
    return sketches.select(
        "_extracted_at",
        "row_count",
        F.hll_sketch_estimate("plates").alias("approx_plates"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_plates_so_far"),
    )


def approx_frequent_models(vehicles: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find brand-model pairs that account for at least `min_share` of vehicles with a non-null brand and model.

    The threshold is set to 75% of `min_share` so that sketch error cannot cause false negatives.
    """
    top_k = int(2 / min_share)
    sketch_limits = F.lit(top_k), F.lit(max(TRACKED_ITEMS, 10 * top_k))
    frequent_items = F.call_function(
        "approx_top_k", F.to_json(F.array("brand", "trade_name")), *sketch_limits
    )
    brand_model = F.from_json("item", "array<string>")
    return (
        vehicles.filter("brand IS NOT NULL AND trade_name IS NOT NULL")
        .agg(F.count("*").alias("total_vehicles"), frequent_items.alias("commonest"))
        .select(
            "total_vehicles", F.inline("commonest").alias("item", "approx_vehicles")
        )
        .filter(F.col("approx_vehicles") >= 0.75 * min_share * F.col("total_vehicles"))
        .select(
            brand_model[0].alias("brand"),
            brand_model[1].alias("trade_name"),
            "approx_vehicles",
            "total_vehicles",
        )
    )
