"""Extract vehicles from the record feed and land them in the raw zone with their fuel and body records."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.ingest.capped import stratified_extract
from wagenpark.ingest.raw_zone import RawZone, StagedRows
from wagenpark.models.staging import first_seen_times
from wagenpark.operators.incremental import above, key_filter
from wagenpark.operators.ranking import with_rank
from wagenpark.parallel import map_concurrently
from wagenpark.settings import FIRST_YEAR
from wagenpark.sources.records import field, parse_valid_records, vehicles_in_scope
from wagenpark.sources.schemas import (
    DATASETS,
    SATELLITES,
    VEHICLE_FIELDS,
    WATERMARK_FIELD,
)
from wagenpark.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """An extract's starting watermark, if any, and its landed row count per dataset."""

    watermark: str | None
    landed: dict[str, int]


@dataclass(frozen=True)
class BackfillReport:
    """Counts of backfilled rows and of plates still missing records, per satellite dataset."""

    landed: dict[str, int]
    still_lacking: dict[str, int]


def get_registration_watermark(raw_vehicles: DataFrame) -> str | None:
    """Return the latest landed registration date as a raw string, or `None` if there is none yet."""
    return raw_vehicles.agg(F.max(WATERMARK_FIELD)).collect()[0][0] or None


def run_extract(
    records: DataFrame,
    raw_zone: RawZone,
    extracted_at: datetime,
    min_admission_year: int = FIRST_YEAR,
    *,
    inclusive: bool = False,
    cap: int | None = None,
) -> ExtractReport:
    """Land the passenger cars registered after the watermark, or all of them on the initial load.

    A strict watermark misses cars registered later on the watermark date. `inclusive` also loads new or
    changed cars from that date. `cap` limits the run to the earliest registrations, but always includes
    the whole of the last date so that the next run resumes without a gap.
    """
    raw_zone.finish_landing()
    watermark = raw_zone.watermark()
    if watermark is None and raw_zone.last_vehicles_at() == extracted_at.astimezone(
        UTC
    ):
        # Undated vehicles set no watermark, so a rerun can only be detected by its extract timestamp.
        return ExtractReport(None, dict.fromkeys(DATASETS, 0))
    if watermark is not None and watermark > f"{extracted_at:%Y%m%d}":
        log.warning(
            "watermark %r lies ahead of the run, so only a full extract will find new vehicles",
            watermark,
        )

    vehicles = vehicles_in_scope(records, None, min_admission_year)
    vehicles = vehicles.filter(above(field(WATERMARK_FIELD), watermark, inclusive))
    if inclusive:
        vehicles = _exclude_already_landed(
            vehicles,
            raw_zone.read("vehicles").filter(
                above(F.col(WATERMARK_FIELD), watermark, True)
            ),
        )
    if cap is not None:
        vehicles = _limit_to_earliest_days(vehicles, cap)
    return ExtractReport(
        watermark, _land_with_satellites(vehicles, records, raw_zone, extracted_at)
    )


def run_full_extract(
    records: DataFrame,
    raw_zone: RawZone,
    extracted_at: datetime,
    min_admission_year: int = FIRST_YEAR,
) -> ExtractReport:
    """Land every in-scope car regardless of the watermark, so that the history can detect deletions.

    Idempotent: rerunning with the same `extracted_at` lands nothing.
    """
    raw_zone.finish_landing()
    if extracted_at.astimezone(UTC) in raw_zone.full_extracts():
        return ExtractReport(None, dict.fromkeys(DATASETS, 0))
    vehicles = vehicles_in_scope(records, None, min_admission_year)
    return ExtractReport(
        None,
        _land_with_satellites(vehicles, records, raw_zone, extracted_at, is_full=True),
    )


def run_stratified_extract(
    records: DataFrame, raw_zone: RawZone, extracted_at: datetime, one_in: int = 5
) -> ExtractReport:
    """Land a 1/`one_in` sample of the in-scope cars, stratified proportionally by registration year.

    Idempotent: rerunning with the same `extracted_at` lands nothing. Later incremental extracts resume from the
    sample's latest registration date, so only a full extract loads the unsampled cars.
    """
    raw_zone.finish_landing()
    if any(
        extract.extracted_at == extracted_at.astimezone(UTC)
        for extract in raw_zone.extracts("vehicles")
    ):
        return ExtractReport(None, dict.fromkeys(DATASETS, 0))
    with key_filter(
        stratified_extract(records, one_in), "record_id"
    ) as filter_to_sample:
        vehicles = vehicles_in_scope(filter_to_sample(records))
        return ExtractReport(
            None, _land_with_satellites(vehicles, records, raw_zone, extracted_at)
        )


def backfill_satellites(
    records: DataFrame, raw_zone: RawZone, extracted_at: datetime
) -> BackfillReport:
    """Backfill fuel and body records for landed plates that have none, e.g. after an interrupted extract."""
    raw_zone.finish_landing()
    plates = first_seen_times(raw_zone.read_all()).filter(
        "kenteken != '' AND vehicles IS NOT NULL"
    )
    incomplete_plates = materialize(plates.filter("fuel IS NULL OR body IS NULL"))
    missing_plates = {
        dataset: incomplete_plates.filter(F.isnull(dataset)).select("kenteken")
        for dataset in SATELLITES
    }

    def stage_backfill(dataset: str) -> StagedRows | None:
        matched_records = _satellite_records(records, dataset).join(
            missing_plates[dataset], "kenteken", "left_semi"
        )
        return raw_zone.stage(dataset, matched_records, extracted_at)

    def count_still_missing(dataset: str) -> int:
        backfilled_count = (
            staged[dataset].rows.select("kenteken").distinct().count()
            if staged[dataset]
            else 0
        )
        return missing_plates[dataset].count() - backfilled_count

    staged = map_concurrently(raw_zone.spark, stage_backfill, SATELLITES)
    return BackfillReport(
        raw_zone.land(staged, extracted_at),
        map_concurrently(raw_zone.spark, count_still_missing, SATELLITES),
    )


def _exclude_already_landed(vehicles: DataFrame, landed: DataFrame) -> DataFrame:
    """Drop cars that match a landed row on all declared fields. Row ids from other sources are not comparable."""
    join_conditions = [field(name).eqNullSafe(F.col(name)) for name in VEHICLE_FIELDS]
    return vehicles.join(
        materialize(landed.select(*VEHICLE_FIELDS).distinct()),
        join_conditions,
        "left_anti",
    )


def _limit_to_earliest_days(vehicles: DataFrame, cap: int) -> DataFrame:
    """Keep vehicles through the date of the `cap`-th earliest, plus undated ones, which a watermark would miss."""
    day = F.coalesce(field(WATERMARK_FIELD), F.lit(""))
    ranked = with_rank(vehicles.select(day.alias("day")).filter("day != ''"), ["day"])
    cutoff_day = ranked.filter(F.col("rank") <= cap).agg(F.max("day")).first()[0]
    return vehicles.filter(day <= (cutoff_day or ""))


def _land_with_satellites(
    vehicles: DataFrame,
    records: DataFrame,
    raw_zone: RawZone,
    extracted_at: datetime,
    *,
    is_full: bool = False,
) -> dict[str, int]:
    staged = raw_zone.stage("vehicles", vehicles, extracted_at)
    if staged is None:
        return dict.fromkeys(DATASETS, 0)
    with key_filter(
        staged.rows.filter("kenteken != ''"), "kenteken"
    ) as filter_by_plate:
        matched_records = {
            dataset: filter_by_plate(_satellite_records(records, dataset))
            for dataset in SATELLITES
        }
        satellites = map_concurrently(
            raw_zone.spark,
            lambda dataset: raw_zone.stage(
                dataset, matched_records[dataset], extracted_at
            ),
            SATELLITES,
        )
    return raw_zone.land(
        {"vehicles": staged, **satellites}, extracted_at, is_full=is_full
    )


def _satellite_records(records: DataFrame, dataset: str) -> DataFrame:
    return parse_valid_records(records, [dataset]).select(
        "record_id", "fields", field("kenteken").alias("kenteken")
    )
