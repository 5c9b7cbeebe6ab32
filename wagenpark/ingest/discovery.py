"""Schema discovery and profiling. The register omits null fields, so finding every field requires a full scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.functions.cleaning import parse_date, parse_iso_date, sentence_text
from wagenpark.functions.measures import percent
from wagenpark.functions.times import utc_date
from wagenpark.models.staging import VEHICLE_COLUMNS, raw_field
from wagenpark.operators.joins import join_with_skew_split
from wagenpark.operators.latest import top_n_per_key
from wagenpark.sources.records import (
    field,
    is_passenger_car,
    parse_records,
    aggregate_by_shape_and_field,
    parse_valid_records,
    record_shape,
)
from wagenpark.sources.tables import create_small_dataframe
from wagenpark.storage.scratch import materialize
from wagenpark.storage.table import Table

# Size of the baseline sample that discovery is compared with, and maximum length of a report's example values.
SAMPLE_SIZE = 50
EXAMPLE_WIDTH = 44

_FIELD_SALT_BUCKETS = 256

DATE_FIELDS = tuple(
    name for name, convert in VEHICLE_COLUMNS.values() if convert is parse_date
)


def discover_fields(records: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """List each dataset's fields with their non-null count and first value. Vehicles are limited to passenger cars.

    The last column flags whether the field appears in the first `sample_size` records.
    """
    # Count records per shape, and also per hash bucket: the buckets' minimum ids give an upper bound for the sample.
    stats = materialize(
        _parse_eligible_records(records)
        .withColumns(
            {
                "shape": record_shape(),
                "lot": F.pmod(F.xxhash64("record_id"), F.lit(4 * sample_size)),
            }
        )
        .groupingSets(
            [["dataset", "shape"], ["dataset", "lot"]], "dataset", "shape", "lot"
        )
        .agg(F.count("*").alias("records"), F.min("record_id").alias("record_id"))
        .withColumn("field", F.explode_outer(F.array_distinct("shape")))
        .groupBy("dataset", "field", "lot")
        .agg(F.sum("records").alias("records"), F.min("record_id").alias("record_id"))
    )
    bucket_stats = stats.filter("lot IS NOT NULL")
    dataset_counts = bucket_stats.groupBy("dataset").agg(
        F.sum("records").alias("dataset_records")
    )
    sample_end_ids = _find_sample_end_ids(records, bucket_stats, sample_size)
    # Fetch examples afterwards from each field's first record to avoid shuffling field values.
    example_records = stats.filter("field IS NOT NULL").join(
        records.select("record_id", "payload"), "record_id"
    )
    return (
        parse_records(example_records)
        .withColumn(
            "example", F.substring(F.col("fields")[F.col("field")], 1, EXAMPLE_WIDTH)
        )
        .join(dataset_counts.join(sample_end_ids, "dataset"), "dataset")
        .select(
            "dataset",
            "field",
            "records",
            "dataset_records",
            "example",
            (F.col("record_id") <= F.col("sample_end")).alias(
                f"in_first_{sample_size}"
            ),
        )
    )


def _parse_eligible_records(records: DataFrame) -> DataFrame:
    is_eligible = F.when(F.col("dataset") == "vehicles", is_passenger_car()).otherwise(
        F.isnotnull("fields")
    )
    return parse_records(records).filter(is_eligible)


def _find_sample_end_ids(
    records: DataFrame, known_ids: DataFrame, sample_size: int
) -> DataFrame:
    """Find the last record id in each dataset's sample, given a few `known_ids` of eligible records.

    The `sample_size`-th smallest known id is an upper bound, so later records need not be parsed again.
    """
    upper_bound = F.get(F.sort_array(F.collect_list("record_id")), sample_size - 1)
    bounds = materialize(known_ids.groupBy("dataset").agg(upper_bound.alias("bound")))
    candidates = join_with_skew_split(records, bounds, ["dataset"]).filter(
        "bound IS NULL OR record_id <= bound"
    )
    sample = top_n_per_key(
        _parse_eligible_records(candidates),
        ["dataset"],
        ["record_id"],
        sample_size,
        "rank",
    )
    return sample.groupBy("dataset").agg(F.max("record_id").alias("sample_end"))


def store_discovery_report(fields: DataFrame, report: Table) -> DataFrame:
    """Write the discovered fields with a per-dataset `field_count`, partitioned by dataset and sorted by field."""
    with_counts = fields.withColumn(
        "field_count", F.count("*").over(Window.partitionBy("dataset"))
    )
    sorted_fields = with_counts.sortWithinPartitions("dataset", "field")
    return report.replace(
        report.stage(sorted_fields, folders={"report": F.col("dataset")})
    )


def schema_drift(
    records: DataFrame, declared: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compare the observed fields with those `declared` per dataset, and count the UTC days each was present."""
    day = utc_date(F.col("published_at")).alias("day")
    time_range_aggs = F.min("published_at").alias("first"), F.max("published_at").alias(
        "last"
    )
    field_stats = materialize(
        aggregate_by_shape_and_field(
            parse_valid_records(records, list(declared)),
            ["dataset", day],
            *time_range_aggs,
        )
        .groupBy("dataset", "field")
        .agg(
            F.min("first").alias("first_published_at"),
            F.max("last").alias("last_published_at"),
            F.count_distinct("day").alias("days"),
        )
    )
    dataset_days = field_stats.filter("field IS NULL").select(
        "dataset", F.col("days").alias("dataset_days")
    )
    expected = create_small_dataframe(
        records.sparkSession,
        "dataset string, field string, is_declared boolean",
        (
            (dataset, name, True)
            for dataset, names in declared.items()
            for name in names
        ),
    )
    status = (
        F.when(F.isnull("days"), "missing")
        .when(F.col("is_declared"), "declared")
        .otherwise("undeclared")
    )
    return (
        field_stats.filter("field IS NOT NULL")
        .join(expected, ["dataset", "field"], "full")
        .join(dataset_days, "dataset", "left")
        .select(
            "dataset",
            "field",
            status.alias("status"),
            "first_published_at",
            "last_published_at",
            F.zeroifnull("days").alias("days_present"),
            (F.zeroifnull("dataset_days") - F.zeroifnull("days")).alias("days_absent"),
        )
    )


def fuel_field_coverage(records: DataFrame) -> DataFrame:
    """Compute each field's fill rate per fuel type, including fields that are never populated for that type."""
    field_counts = materialize(
        aggregate_by_shape_and_field(
            parse_valid_records(records, ["fuel"]),
            [field(raw_field("fuel_type")).alias("description")],
        )
        .withColumn("fuel_type", sentence_text(F.col("description")))
        .filter("fuel_type IS NOT NULL")
        .groupBy("fuel_type", "field")
        .agg(F.sum("records").alias("filled"))
    )
    # Salt the cross join of fuel types and field names so that no task needs all the names.
    field_salt = F.pmod(F.hash("field"), F.lit(_FIELD_SALT_BUCKETS))
    all_salts = F.sequence(F.lit(0), F.lit(_FIELD_SALT_BUCKETS - 1))
    salted_fields = (
        field_counts.select("field").dropna().distinct().withColumn("lot", field_salt)
    )
    return (
        field_counts.filter("field IS NULL")
        .select(
            "fuel_type",
            F.col("filled").alias("records"),
            F.explode(all_salts).alias("lot"),
        )
        .join(salted_fields, "lot")
        .drop("lot")
        .join(field_counts, ["fuel_type", "field"], "left")
        .fillna({"filled": 0})
        .withColumn("fill_pct", percent(F.col("filled"), F.col("records")))
    )


def date_twin_check(records: DataFrame) -> DataFrame:
    """Reconcile each parsed date with its ISO counterpart (`<field>_dt`) in the register and count the outcomes."""
    iso_fields = {name: f"{name}_dt" for name in DATE_FIELDS}

    def build_date_pair(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("field"),
            field(name).alias("plain"),
            field(iso_fields[name]).alias("twin"),
        )

    plain_date = F.col("plain")
    iso_date = F.col("twin")
    outcome = (
        F.when(plain_date == iso_date, "agree")
        .when(plain_date != iso_date, "differ")
        .when(plain_date.isNotNull(), "only_plain")
        .when(iso_date.isNotNull(), "only_twin")
        .otherwise("neither")
    )
    return (
        parse_valid_records(records, ["vehicles"], [*iso_fields, *iso_fields.values()])
        .select(F.inline(F.array(*map(build_date_pair, iso_fields))))
        .withColumns(
            {"plain": parse_date(plain_date), "twin": parse_iso_date(iso_date)}
        )
        .groupBy("field", outcome.alias("outcome"))
        .agg(F.count("*").alias("records"))
    )
