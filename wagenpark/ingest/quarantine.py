"""Validate incoming records against their dataset's key and quarantine rejects before downstream use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.parallel import map_concurrently
from wagenpark.sources.records import field, has_plate, parse_records, sequence_text
from wagenpark.sources.schemas import DATASETS, SEQUENCE_FIELDS
from wagenpark.storage.scratch import materialize, materialized
from wagenpark.storage.table import Table


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add `reason`: the first failed check, 'superseded' if a later valid record has the same key, or else null.

    Deduplication shuffles only keys. Reasons are joined back to the payloads on record id, avoiding skew from hot plates.
    """
    validation_error = (
        F.when(~F.col("dataset").isin(*DATASETS), "unknown_dataset")
        .when(F.isnull("fields"), "unreadable")
        .when(~has_plate(), "missing_plate")
    )
    parsed = parse_records(records, ["kenteken", *SEQUENCE_FIELDS.values()])
    key_columns = field("kenteken").alias("plate"), sequence_text().alias("entry")
    with materialized(
        parsed.select(
            "record_id", "dataset", *key_columns, validation_error.alias("defect")
        )
    ) as keys:
        valid_keys = keys.filter("defect IS NULL")
        latest_ids = valid_keys.groupBy("dataset", "plate", "entry").agg(
            F.max("record_id").alias("record_id")
        )
        rejected = keys.join(latest_ids, "record_id", "left_anti")
        reasons = materialize(
            rejected.select(
                "record_id", F.coalesce("defect", F.lit("superseded")).alias("reason")
            )
        )
    return records.join(reasons, "record_id", "left")


def validate_and_route_records(records: DataFrame, target: str) -> DataFrame:
    """Write each record to `<target>/accepted/<dataset>` or `<target>/quarantine`, and return the quarantined rows."""
    spark = records.sparkSession
    validated = with_rejection_reason(records)
    accepted = validated.filter("reason IS NULL").drop("reason")
    outputs = {
        "quarantine": validated.filter("reason IS NOT NULL").select(
            "record_id", "dataset", "reason", "payload"
        ),
        **{
            f"accepted/{dataset}": accepted.filter(F.col("dataset") == dataset)
            for dataset in DATASETS
        },
    }
    written = map_concurrently(
        spark,
        lambda name: Table(spark, f"{target}/{name}").replace(outputs[name]),
        outputs,
    )
    return written["quarantine"]
