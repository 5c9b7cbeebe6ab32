"""Refresh the registration fact table incrementally, and audit the resulting staleness.

A fact row is updated only when its vehicle is re-ingested. Late-arriving fuel or body rows, a removed
registration date and time-dependent values are otherwise picked up only by a full refresh.
"""

from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.keys import differing_fields
from wagenpark.models.staging import has_registration_date, drop_null_plates
from wagenpark.models.vehicles import (
    FACT_COLUMNS,
    build_full_refresh_facts,
    replay_incremental_facts,
)
from wagenpark.operators.incremental import above, high_water_mark, key_filter
from wagenpark.operators.joins import filter_by_keys, sort_merge_join
from wagenpark.parallel import map_concurrently
from wagenpark.storage.buckets import Buckets, choose_balanced_buckets
from wagenpark.storage.scratch import materialize
from wagenpark.storage.table import Table

FACT_KEY = ["vehicle_sk"]

# High-water mark used while the fact table is empty.
INITIAL_HIGH_WATER_MARK = datetime(1900, 1, 1, tzinfo=UTC)


def refresh_fact(
    raw: Mapping[str, DataFrame],
    fact_table: Table,
    as_of: date,
    *,
    full_refresh: bool = False,
    buckets: Buckets | None = None,
) -> None:
    """Upsert the extracts above the stored high-water mark, or rebuild the fact table if `full_refresh` is set.

    If the raw rows are already bucketed by plate (`buckets`), the rebuild needs no shuffle.
    """
    if full_refresh:
        fact_table.replace(
            build_full_refresh_facts(
                **raw,
                as_of=as_of,
                buckets=buckets or choose_balanced_buckets(raw.values(), "kenteken"),
            )
        )
        return
    watermark = high_water_mark(fact_table, "_extracted_at")
    vehicles_df = raw["raw_vehicles"].filter(
        above(F.col("_extracted_at"), watermark or INITIAL_HIGH_WATER_MARK)
    )
    if watermark is None:
        fact_table.upsert(
            replay_incremental_facts(
                vehicles_df, raw["raw_fuel"], raw["raw_body"], as_of
            ),
            FACT_KEY,
        )
        return
    with key_filter(vehicles_df, "kenteken") as plate_filter:
        fact_table.upsert(
            replay_incremental_facts(
                vehicles_df,
                plate_filter(raw["raw_fuel"]),
                plate_filter(raw["raw_body"]),
                as_of,
            ),
            FACT_KEY,
        )


def filter_above_high_water_mark(df: DataFrame, fact_table: Table) -> DataFrame:
    """Keep the rows whose `_extracted_at` is above the fact table's high-water mark."""
    return df.filter(
        above(F.col("_extracted_at"), high_water_mark(fact_table, "_extracted_at"))
    )


def upsert_newer(df: DataFrame, fact_table: Table) -> DataFrame:
    """Upsert the rows above the fact table's high-water mark, and return the updated table.

    Supports schema evolution: new columns are appended without a rebuild, and existing ones are never dropped.
    """
    fact_table.upsert(filter_above_high_water_mark(df, fact_table), FACT_KEY)
    return fact_table.read()


def audit_staleness(stored_fact_df: DataFrame, fresh_fact_df: DataFrame) -> DataFrame:
    """Return the stored fact rows that a full refresh would delete ('obsolete') or replace ('stale')."""
    compared_cols = [
        name for name in FACT_COLUMNS if name not in ("vehicle_sk", "licence_plate")
    ]
    values = F.struct(*compared_cols)
    stored = F.col("stored")
    fresh = F.col("fresh")
    stored_df = stored_fact_df.select("licence_plate", values.alias("stored"))
    fresh_df = fresh_fact_df.select("licence_plate", values.alias("fresh"))
    return (
        sort_merge_join(stored_df, fresh_df, "licence_plate")
        .filter(~stored.eqNullSafe(fresh))
        .select(
            "licence_plate",
            F.when(fresh.isNull(), "obsolete").otherwise("stale").alias("finding"),
            F.when(
                fresh.isNotNull(), differing_fields(stored, fresh, compared_cols)
            ).alias("stale_columns"),
            stored["powertrain_class"].alias("stored_class"),
            fresh["powertrain_class"].alias("fresh_class"),
        )
    )


def audit_incremental_staleness(raw: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Audit the fact table that upserting each extract in order would produce, without writing that table.

    The incremental and full-refresh facts use the same input rows unless a plate's latest extract has a row without
    a registration date, or its fuel or body rows arrived later. One pass over a few columns finds those plates, and
    only their rows are staged and compared.
    """
    extracted_at = F.col("_extracted_at")
    undated_at = F.when(~has_registration_date(), extracted_at).alias("undated_at")
    extract_time_dfs = [
        raw["raw_vehicles"].select(
            "kenteken", extracted_at.alias("vehicle_at"), undated_at
        )
    ]
    extract_time_dfs += [
        raw[name].select("kenteken", extracted_at.alias("entry_at"))
        for name in ("raw_fuel", "raw_body")
    ]
    candidates_df = materialize(
        drop_null_plates(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                extract_time_dfs,
            )
        )
        .groupBy("kenteken")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("vehicle_at", "undated_at", "entry_at")
            )
        )
        .filter("undated_at = vehicle_at OR entry_at > vehicle_at")
        .select("kenteken")
    )
    filtered_raw = map_concurrently(
        candidates_df.sparkSession,
        lambda name: materialize(filter_by_keys(raw[name], candidates_df)),
        raw,
    )
    return audit_staleness(
        replay_incremental_facts(**filtered_raw, as_of=as_of),
        build_full_refresh_facts(**filtered_raw, as_of=as_of),
    )
