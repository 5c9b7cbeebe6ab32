"""Convert the register's JSON exports into the record feed consumed by extracts."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from wagenpark.operators.ranking import with_rank
from wagenpark.sources.schemas import DATASETS
from wagenpark.sources.strict_json import with_parsed_json
from wagenpark.storage.files import Location, escape_glob


def read_json_exports(
    spark: SparkSession, export_dir: str, published_at: datetime
) -> DataFrame:
    """Read the files in `<export_dir>/<dataset>` as `source_records`, numbered by file path and position in the file.

    A `.jsonl` file contains one record per line and can be any size. A `.json` file contains one page as an array of
    records. Both may be compressed. Malformed JSON is kept as a record so downstream validation can detect it.
    """
    dfs = [
        read(spark, escape_glob(f"{export_dir}/{dataset}")).withColumn(
            "dataset", F.lit(dataset)
        )
        for dataset in DATASETS
        if Location(spark, f"{export_dir}/{dataset}").exists()
        for read in (_read_json_lines, _read_json_pages)
    ]
    if not dfs:
        raise FileNotFoundError(
            f"{export_dir} has no folder named {', '.join(DATASETS)}"
        )
    ranked = with_rank(reduce(DataFrame.unionByName, dfs), ["file", "block", "place"])
    return ranked.select(
        F.col("rank").alias("record_id"),
        "dataset",
        F.lit(published_at).alias("published_at"),
        "payload",
    )


def _read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files. A task reads each block sequentially, so monotonic IDs preserve order within a block."""
    lines = spark.read.text(path, pathGlobFilter="*.{jsonl,jsonl.*}")
    return lines.filter(F.col("value").rlike(r"\S")).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("payload"),
    )


def _read_json_pages(spark: SparkSession, path: str) -> DataFrame:
    pages = spark.read.text(path, wholetext=True, pathGlobFilter="*.{json,json.*}")
    file_contents = pages.select(F.col("_metadata.file_path").alias("file"), "value")
    payloads = F.posexplode(F.coalesce("records", F.array("value"))).alias(
        "place", "payload"
    )
    parsed = with_parsed_json(
        file_contents, "records", F.col("value"), ArrayType(StringType())
    )
    return parsed.select("file", F.lit(0).alias("block"), payloads)
