"""Vehicle selection for capped and sampled extracts of the register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.models.staging import raw_field, staged
from wagenpark.operators.ranking import rank_cutoff, with_rank
from wagenpark.operators.shares import share_of
from wagenpark.settings import FIRST_YEAR
from wagenpark.sources.records import field, vehicles_in_scope

# Default row limit and page size of a capped extract, in vehicles.
DEFAULT_CAP = 300_000
DEFAULT_PAGE_SIZE = 5_000


def bounded_extract(
    records: DataFrame,
    cap: int = DEFAULT_CAP,
    page_size: int = DEFAULT_PAGE_SIZE,
    min_admission_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return the first `cap` in-scope vehicles by id, each with its zero-based position and page offset."""
    if cap < 0 or page_size < 1:
        raise ValueError(
            "the cap cannot be negative, and a page holds at least one record"
        )
    vehicles = vehicles_in_scope(records, ["kenteken"], min_admission_year)
    candidates = vehicles.filter(
        F.col("record_id") <= _find_id_upper_bound(vehicles, cap)
    )
    position = F.col("rank") - 1
    return (
        with_rank(
            candidates.select("record_id", field("kenteken").alias("kenteken")),
            ["record_id"],
        )
        .filter(position < cap)
        .select(
            "record_id",
            "kenteken",
            position.alias("record_position"),
            (position - position % page_size).alias("page_offset"),
        )
    )


def cap_sampling_bias(records: DataFrame, one_in: int = 5) -> DataFrame:
    """Measure the per-year sampling bias of keeping only the first 1/`one_in` of in-scope vehicles by id."""
    return (
        with_rank(_vehicles_by_year(records).drop("kenteken"), ["record_id"])
        .groupBy("registration_year")
        .agg(
            F.count("*").alias("source_count"),
            F.count_if(F.col("rank") <= rank_cutoff(one_in)).alias("capped_count"),
        )
        .withColumns(
            {
                "source_pct": share_of(F.col("source_count")),
                "capped_pct": share_of(F.col("capped_count")),
            }
        )
        .withColumn("representation", F.col("capped_pct") / F.col("source_pct"))
    )


def stratified_extract(records: DataFrame, one_in: int = 5) -> DataFrame:
    """Sample 1/`one_in` of the in-scope vehicles per registration year, avoiding the bias of capping by id.

    Ids are clustered by year, so rows are ranked by a hash of the id instead. Undated vehicles form their own
    stratum. Each year's `sample_weight` values sum to its vehicle count in the source.
    """
    hashed = _vehicles_by_year(records).withColumn(
        "lot", F.unhex(F.md5(F.col("record_id").cast("string")))
    )
    weight = F.col("group_size") / rank_cutoff(one_in)
    return (
        with_rank(hashed, ["lot", "record_id"], groups=["registration_year"])
        .filter(F.col("rank") <= rank_cutoff(one_in))
        .select(
            "record_id", "kenteken", "registration_year", weight.alias("sample_weight")
        )
    )


def _find_id_upper_bound(records: DataFrame, limit: int) -> int | None:
    """Find an id bound covering the first `limit` records and at most 12.5% more, without sorting the records.

    Ids are unique, so a range's row count cannot exceed its width, and only the first `limit` ranges are needed.
    """
    shift_bits = max(0, limit.bit_length() - 4)
    range_counts = (
        records.groupBy(F.shiftright("record_id", shift_bits).alias("range"))
        .count()
        .orderBy("range")
        .limit(limit)
    )
    rows_before = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    last_range = (
        range_counts.withColumn("before", rows_before)
        .filter(F.col("before") < limit)
        .agg(F.max("range"))
        .first()[0]
    )
    return None if last_range is None else ((last_range + 1) << shift_bits) - 1


def _vehicles_by_year(records: DataFrame) -> DataFrame:
    vehicles = vehicles_in_scope(
        records, ["kenteken", raw_field("first_nl_registration_date")]
    )
    year = F.year(staged("first_nl_registration_date"))
    return vehicles.select("record_id", "fields.*").select(
        "record_id", "kenteken", year.alias("registration_year")
    )
