"""Change detection: which register changes a date watermark captures and which it misses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.functions.keys import differing_fields
from wagenpark.functions.times import first_after, last_before
from wagenpark.ingest.extract import get_registration_watermark
from wagenpark.models.extracts import (
    Extract,
    list_applied_extracts,
    applied_extracts_metadata,
    full_extract_times,
)
from wagenpark.models.history import VEHICLE_STATE
from wagenpark.models.staging import raw_field, stage_vehicles, staged, drop_null_plates
from wagenpark.operators.incremental import above
from wagenpark.operators.joins import sort_merge_join, lookup
from wagenpark.operators.latest import first_per_key
from wagenpark.sources.records import has_plate, vehicles_in_scope
from wagenpark.sources.schemas import RAW_FIELDS, WATERMARK_FIELD
from wagenpark.storage.scratch import materialize
from wagenpark.storage.table import Part, Table


def trace_watermark(raw_vehicles: DataFrame) -> DataFrame:
    """Return the watermark before and after each extract, with row counts above, at and below its prior value."""
    day = F.col(WATERMARK_FIELD)
    watermark = F.col("watermark_before")
    daily_counts = materialize(
        raw_vehicles.groupBy("_extracted_at", day).agg(
            F.count_distinct("row_id").alias("rows")
        )
    )
    preceding_window = Window.orderBy("_extracted_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_dates = daily_counts.groupBy("_extracted_at").agg(F.max(day).alias("newest"))
    watermarks = max_dates.select(
        "_extracted_at", F.max("newest").over(preceding_window).alias("mark")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        daily_counts.withColumn(
            "watermark_before", lookup(watermarks, F.col("_extracted_at"))
        )
        .groupBy("_extracted_at", watermark)
        .agg(
            F.greatest(watermark, F.max(day)).alias("watermark_after"),
            F.sum("rows").alias("landed_rows"),
            count_rows_where(F.coalesce(day > watermark, day.isNotNull())).alias(
                "rows_above"
            ),
            count_rows_where(day == watermark).alias("rows_at"),
            count_rows_where(day < watermark).alias("rows_below"),
            count_rows_where(day.isNull()).alias("rows_undated"),
        )
    )


def find_missed_changes(records: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Return the new and changed vehicles in the feed that a strict watermark skips, with the cause."""
    watermark = get_registration_watermark(raw_vehicles)
    day = F.col(WATERMARK_FIELD)
    columns = ("licence_plate", *VEHICLE_STATE.tracked)
    state = F.struct(*VEHICLE_STATE.tracked)
    landed_state = F.col("known")
    cause = (
        F.when(day.isNull(), "no_date")
        .when(day == watermark, "at_watermark")
        .otherwise("below_watermark")
    )

    published = (
        vehicles_in_scope(records, map(raw_field, columns))
        .filter(has_plate())
        .select("record_id", "fields.*")
    )
    skipped = (
        first_per_key(published, ["kenteken"], [F.desc("record_id")])
        .filter(~above(day, watermark).eqNullSafe(True))
        .select("record_id", *map(staged, columns), cause.alias("cause"))
    )
    landed = stage_vehicles(raw_vehicles).select("licence_plate", state.alias("known"))
    change_type = F.when(landed_state.isNull(), "new").otherwise("changed")
    return (
        sort_merge_join(skipped, landed, "licence_plate")
        .filter(~landed_state.eqNullSafe(state))
        .select("licence_plate", "record_id", change_type.alias("finding"), "cause")
    )


def full_extract_diff(
    raw_vehicles: DataFrame, full_extracts: Sequence[datetime]
) -> DataFrame:
    """Diff each full extract against the previous one on raw values, returning added, removed and changed plates.

    Each row is exploded into the comparisons with the previous and the next extract, so a single aggregation
    both deduplicates plates and pairs the before and after rows.
    """
    compare_cols = [name for name in RAW_FIELDS["vehicles"] if name != "kenteken"]
    extracted_at = F.col("_extracted_at")
    compared_at = F.col("compared_at")
    before, after = F.col("before"), F.col("after")
    in_both = before.isNotNull() & after.isNotNull()

    def latest_row_where(condition: Column) -> Column:
        return F.max_by("content", F.when(condition, F.col("row_id")))

    return (
        drop_null_plates(raw_vehicles)
        .filter(extracted_at.isin(*full_extracts))
        .withColumn("content", F.struct(*compare_cols))
        .withColumn(
            "compared_at",
            F.explode(F.array(extracted_at, first_after(extracted_at, full_extracts))),
        )
        .filter(compared_at.isin(*sorted(full_extracts)[1:]))
        .groupBy("kenteken", "compared_at")
        .agg(
            latest_row_where(extracted_at < compared_at).alias("before"),
            latest_row_where(extracted_at == compared_at).alias("after"),
        )
        .filter(~before.eqNullSafe(after))
        .select(
            compared_at.alias("_extracted_at"),
            last_before(compared_at, full_extracts).alias("previous_at"),
            "kenteken",
            F.when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.when(in_both, differing_fields(before, after, compare_cols)).alias(
                "changed_columns"
            ),
        )
    )


def store_change_sets(
    raw_vehicles: DataFrame, extracts: Sequence[Extract], table: Table
) -> DataFrame:
    """Write the diffs between consecutive full extracts, partitioned by extract, and return the whole table.

    Diffs for new full extracts are appended. The table is rebuilt if late-arriving pages changed an applied extract.
    """

    def stage_diff(batch: Sequence[Extract]) -> Part:
        partition_value = F.date_format("_extracted_at", "yyyyMMdd'T'HHmmssZ")
        return table.stage(
            full_extract_diff(raw_vehicles, full_extract_times(batch)),
            folders={"extract": partition_value},
        )

    full_extracts = [extract for extract in extracts if extract.is_full]
    applied = list_applied_extracts(table)
    if not applied or applied != full_extracts[: len(applied)]:
        return table.replace(
            stage_diff(full_extracts), applied_extracts_metadata(full_extracts)
        )
    if applied != full_extracts:
        table.append(
            stage_diff(full_extracts[len(applied) - 1 :]),
            applied_extracts_metadata(full_extracts),
        )
    return table.read()
