"""Streaming jobs that consume the register's record feed."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagenpark.functions.cleaning import sentence_text
from wagenpark.models.staging import raw_field
from wagenpark.operators.joins import filter_by_keys, find_hot_keys, join_salted
from wagenpark.parallel import run_concurrently
from wagenpark.settings import FIRST_YEAR
from wagenpark.sources.records import (
    field,
    has_plate,
    in_scope,
    parse_records,
    parse_valid_records,
)
from wagenpark.sources.schemas import VEHICLE_FIELDS
from wagenpark.storage.scratch import cached, materialized
from wagenpark.storage.table import Notes, Table
from wagenpark.streaming.batches import MicroBatch, start_foreach_batch

MATCH_WINDOW = timedelta(hours=48)

_MATCH_KEY = ("licence_plate", "period")
_PAIR_COLUMNS = (
    "vehicle_record_id",
    "fuel_record_id",
    "licence_plate",
    "fuel_type",
    "vehicle_published_at",
    "fuel_published_at",
)


def land_vehicles(
    records: DataFrame,
    target: str,
    every: str | None = None,
    min_admission_year: int = FIRST_YEAR,
) -> StreamingQuery:
    """Append in-scope cars to `<target>/vehicles`, and malformed vehicle payloads to `<target>/quarantine`."""
    is_malformed = F.isnull("fields")
    parsed_df = (
        parse_records(records.filter("dataset = 'vehicles'"), VEHICLE_FIELDS)
        .filter(is_malformed | in_scope(min_admission_year))
        .select(
            "record_id",
            "published_at",
            "fields",
            F.when(is_malformed, F.col("payload")).alias("payload"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            outputs = [
                (
                    batch.table("vehicles"),
                    batch_df.filter(~is_malformed).select(
                        "record_id", "published_at", "fields.*"
                    ),
                ),
                (
                    batch.table("quarantine"),
                    batch_df.filter(is_malformed).drop("fields"),
                ),
            ]
            appends = [
                partial(table.append, df, batch.notes)
                for table, df in outputs
                if batch.is_new_to(table)
            ]
            run_concurrently(batch_df.sparkSession, appends)

    return start_foreach_batch(parsed_df, target, process_batch, every)


def monitor_feed(
    records: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain volume and data quality metrics per dataset and UTC publication hour in `<target>/hourly`.

    The state is one small row per dataset and hour, so it is kept indefinitely and late records are never dropped.
    """
    is_malformed = F.isnull("fields")
    hourly_df = (
        parse_records(records, ["kenteken"])
        .groupBy(
            "dataset", F.window("published_at", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_malformed).alias("unreadable"),
            F.count_if(~is_malformed & ~has_plate()).alias("missing_plate"),
            F.max("published_at").alias("last_published_at"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        # Upsert replayed batches too: it is idempotent, and Spark commits its state only if the batch is consumed.
        batch.table("hourly").upsert(
            batch.rows.hint("rebalance"), ["dataset", "hour_start"], batch.notes
        )

    return start_foreach_batch(
        hourly_df, target, process_batch, every, output_mode="update"
    )


def match_vehicles_to_fuel(
    records: DataFrame,
    target: str,
    every: str | None = None,
    window: timedelta = MATCH_WINDOW,
) -> StreamingQuery:
    """Join vehicle and fuel records published at most `window` apart on plate, appending to `<target>/pairs`.

    Records are buffered in `<target>/waiting` so that arbitrarily late arrivals still match. Time is binned into
    periods of length `window`, and a record is joined only within its own and the adjacent periods. A batch can
    therefore skip the buffered files of all other periods, and joins only the buffered records for its own plates
    and periods. A plate that is still a hot key within a period is salted.
    """
    window_micros = window // timedelta(microseconds=1)
    fuel_field = raw_field("fuel_type")
    parsed_df = (
        parse_valid_records(records, ["vehicles", "fuel"], ["kenteken", fuel_field])
        .filter(has_plate())
        .select(
            "record_id",
            "dataset",
            "published_at",
            field("kenteken").alias("licence_plate"),
            sentence_text(field(fuel_field)).alias("fuel_type"),
            F.call_function(
                "div", F.unix_micros("published_at"), F.lit(window_micros)
            ).alias("period"),
        )
    )
    within_window = (
        F.abs(
            F.unix_micros("vehicle_published_at") - F.unix_micros("fuel_published_at")
        )
        <= window_micros
    )

    def append_pairs(
        new: DataFrame, buffered_df: DataFrame, pairs: Table, notes: Notes
    ) -> None:
        combined_df = new.union(buffered_df)
        with materialized(
            find_hot_keys(
                _vehicle_side(combined_df), _fuel_side(combined_df), _MATCH_KEY
            )
        ) as hot_keys_df:
            joined_dfs = (
                join_salted(
                    _vehicle_side(vehicles_df),
                    _fuel_side(fuel_df),
                    _MATCH_KEY,
                    hot_keys_df,
                )
                for vehicles_df, fuel_df in ((new, combined_df), (buffered_df, new))
            )
            pairs.append(
                reduce(DataFrame.union, joined_dfs)
                .filter(within_window)
                .select(*_PAIR_COLUMNS),
                notes,
            )

    def process_batch(batch: MicroBatch) -> None:
        pairs = batch.table("pairs")
        waiting = batch.table("waiting")
        if not batch.is_new_to(waiting):
            return
        part = waiting.stage(batch.rows)
        # Commit the batch to the buffer last, so a replay sees the buffer as it was before this batch.
        if batch.is_new_to(pairs):
            with possible_partners(
                waiting, new := waiting.read_part(part)
            ) as buffered_df:
                append_pairs(new, buffered_df, pairs, batch.notes)
        waiting.append(part, batch.notes)

    return start_foreach_batch(parsed_df, target, process_batch, every)


@contextmanager
def possible_partners(waiting: Table, new: DataFrame) -> Iterator[DataFrame]:
    """Yield the buffered records that share a plate with a new record in the same or an adjacent period."""
    min_period, max_period = (
        new.agg(F.min("period"), F.max("period")).first()
        if waiting.exists()
        else (None, None)
    )
    if min_period is None:
        yield new.limit(0)
        return
    in_range_df = waiting.read().filter(
        F.col("period").between(min_period - 1, max_period + 1)
    )
    with (
        materialized(
            new.select("licence_plate", _adjacent_periods()).distinct()
        ) as keys_df,
        materialized(filter_by_keys(in_range_df, keys_df)) as candidates_df,
    ):
        yield candidates_df


def _adjacent_periods() -> Column:
    period = F.col("period")
    return F.explode(F.array(period - 1, period, period + 1)).alias("period")


def _vehicle_side(records: DataFrame) -> DataFrame:
    return records.filter("dataset = 'vehicles'").select(
        F.col("record_id").alias("vehicle_record_id"),
        F.col("published_at").alias("vehicle_published_at"),
        "licence_plate",
        _adjacent_periods(),
    )


def _fuel_side(records: DataFrame) -> DataFrame:
    return records.filter("dataset = 'fuel'").select(
        F.col("record_id").alias("fuel_record_id"),
        F.col("published_at").alias("fuel_published_at"),
        "fuel_type",
        *_MATCH_KEY,
    )
