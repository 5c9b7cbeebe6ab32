"""Join cardinality and coverage profiles for vehicles and their satellites, plus powertrain class cross-checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.measures import percent, sum_or_zero
from wagenpark.models.powertrain import (
    BEV,
    ELECTRICITY,
    FCEV,
    HYBRID,
    HYDROGEN,
    powertrain_class,
)
from wagenpark.operators.joins import sort_merge_join, lookup
from wagenpark.operators.shares import share_of, total_over
from wagenpark.storage.scratch import materialize

# Each rule pairs a fuel type with the powertrain classes whose vehicles should have exactly one row for that fuel.
_FUEL_RECONCILIATION_RULES = {
    "hydrogen": (HYDROGEN, [FCEV]),
    "electric": (ELECTRICITY, [BEV, HYBRID, FCEV]),
}


def fanout_profile(entries: DataFrame, dataset: str) -> DataFrame:
    """Return the distribution of rows per plate in a satellite table.

    The percentage of multi-row plates is easily confused with the percentage of extra rows, so both are reported.
    """
    plates = F.col("plates")
    extra_rows = F.col("rows_per_plate") - 1
    return (
        _rows_per_plate(entries)
        .groupBy("rows_per_plate")
        .agg(F.count("*").alias("plates"))
        .select(
            F.lit(dataset).alias("dataset"),
            "*",
            share_of(plates).alias("plate_share_pct"),
            percent(
                total_over(F.when(extra_rows > 0, plates).otherwise(0)),
                total_over(plates),
            ).alias("multi_row_pct"),
            percent(total_over(extra_rows * plates), total_over(plates)).alias(
                "extra_row_pct"
            ),
        )
    )


def satellite_coverage(
    plates: DataFrame, entries: DataFrame, dataset: str
) -> DataFrame:
    """Count vehicles missing from a satellite table, and that table's orphan plates and rows."""
    has_vehicle = F.col("has_vehicle")
    row_count = F.col("rows_per_plate")
    vehicle_count = F.count_if(has_vehicle)
    unmatched_count = F.count_if(row_count.isNull())
    return _join_vehicle_plates(_rows_per_plate(entries), plates, "full").agg(
        F.lit(dataset).alias("dataset"),
        vehicle_count.alias("vehicles"),
        unmatched_count.alias("uncovered"),
        percent(unmatched_count, vehicle_count).alias("gap_pct"),
        F.count_if(~has_vehicle).alias("orphan_plates"),
        sum_or_zero(F.when(~has_vehicle, row_count)).alias("orphan_rows"),
    )


def count_reconciliation(plates: DataFrame, staged_fuel: DataFrame) -> DataFrame:
    """Reconcile counts of vehicles classified as using hydrogen or electricity with the matching fuel row counts."""
    row_counts = (
        F.count_if(F.col("fuel_type") == fuel).alias(name)
        for name, (fuel, _) in _FUEL_RECONCILIATION_RULES.items()
    )
    plate_counts = staged_fuel.groupBy("licence_plate").agg(
        powertrain_class(), *row_counts
    )
    has_vehicle = F.col("has_vehicle")
    checks = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(has_vehicle & F.col("powertrain_class").isin(*classes)).alias(
                "vehicles"
            ),
            sum_or_zero(F.when(has_vehicle, F.col(name))).alias("fuel_rows"),
            sum_or_zero(F.when(~has_vehicle, F.col(name))).alias("orphan_rows"),
        )
        for name, (_, classes) in _FUEL_RECONCILIATION_RULES.items()
    )
    difference = F.col("fuel_rows") - F.col("vehicles")
    return (
        _join_vehicle_plates(plate_counts, plates, "left")
        .agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
        .withColumns({"difference": difference, "balanced": difference == 0})
    )


def naive_join_inflation(powertrains: DataFrame) -> DataFrame:
    """Compute the fan-out of a direct vehicle-to-fuel join per powertrain class, without running the join."""
    return (
        powertrains.groupBy("powertrain_class")
        .agg(
            F.count("*").alias("vehicles"),
            sum_or_zero("fuel_row_count").alias("joined_rows"),
            F.count_if(F.isnull("fuel_row_count")).alias("dropped_vehicles"),
        )
        .withColumns(
            {
                "true_share_pct": share_of(F.col("vehicles")),
                "naive_share_pct": share_of(F.col("joined_rows")),
            }
        )
    )


def hybrid_class_crosscheck(vehicles: DataFrame) -> DataFrame:
    """Cross-tabulate the derived powertrain class against the register's own hybrid class."""
    counts = vehicles.groupBy("powertrain_class", "hybrid_class").agg(
        F.count("*").alias("vehicles")
    )
    return counts.withColumn(
        "share_of_class_pct", share_of(F.col("vehicles"), ["powertrain_class"])
    )


def category_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for categorical string columns in one pass, treating null as a separate category."""
    unpivoted = df.unpivot([], list(columns), "column_name", "category")
    counts = materialize(
        unpivoted.groupBy("column_name", "category").agg(
            F.count("*").alias("row_count")
        )
    )
    total = lookup(
        counts.groupBy("column_name").agg(F.sum("row_count").alias("total")),
        F.col("column_name"),
    )
    return counts.withColumn("share_pct", percent(F.col("row_count"), total))


def column_profile(df: DataFrame) -> DataFrame:
    """Profile every column in one pass, returning its fill rate and its min and max as strings."""

    def summarize_column(name: str) -> Column:
        column = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled"),
            F.min(column).cast("string").alias("lowest"),
            F.max(column).cast("string").alias("highest"),
        )

    summaries = df.agg(
        F.array(*map(summarize_column, df.columns)).alias("summaries")
    ).select(F.inline("summaries"))
    return summaries.withColumn(
        "fill_pct", percent(F.col("filled"), F.col("row_count"))
    )


def _rows_per_plate(entries: DataFrame) -> DataFrame:
    return entries.groupBy("licence_plate").agg(F.count("*").alias("rows_per_plate"))


def _join_vehicle_plates(
    plate_counts: DataFrame, plates: DataFrame, how: str
) -> DataFrame:
    vehicles = plates.withColumn("has_vehicle", F.lit(True))
    return sort_merge_join(plate_counts, vehicles, "licence_plate", how).fillna(
        {"has_vehicle": False}
    )
