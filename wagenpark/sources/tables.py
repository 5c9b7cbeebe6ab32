"""Input table readers. Each table is stored in the data directory as a `<name>.parquet` file or directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagenpark.sources.schemas import DATASETS, SCHEMAS
from wagenpark.storage.files import Location

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read `raw_vehicles`, `raw_fuel` and `raw_body`, keyed by table name."""
    return {
        f"raw_{dataset}": read_table(spark, data_dir, f"raw_{dataset}")
        for dataset in DATASETS
    }


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if not Location(spark, table_path(data_dir, name)).is_file():
        return reader.parquet(table_path(data_dir, name))
    # A file stream requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a run's result. Using Arrow avoids starting Python workers."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return create_small_dataframe(spark, SCHEMAS[name])
