"""Raw zone tables, to which each extract is appended as a single batch."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagenpark.ingest.landing import to_text_table, dataset_folder
from wagenpark.models.extracts import Extract
from wagenpark.parallel import map_concurrently
from wagenpark.sources.schemas import DATASETS, SCHEMAS, WATERMARK_FIELD
from wagenpark.sources.tables import empty_table, create_small_dataframe, table_path
from wagenpark.storage.files import CommitLog
from wagenpark.storage.scratch import materialized
from wagenpark.storage.table import Part, Table, column_types


class StagedRows(NamedTuple):
    """An extract's written but uncommitted rows for one dataset, with their latest registration date."""

    part: Part
    rows: DataFrame
    row_count: int
    watermark: str | None


class RawZone:
    """One raw table per dataset under a shared folder, with a commit log of landed batches.

    All of a batch's files are staged first, then a single log entry commits the batch, and then its parts are
    appended, vehicles last. A failure before the commit leaves the tables unchanged; after the commit,
    `finish_landing` completes the batch. Either way, each record lands exactly once.

    Each part's extracts and watermark are stored as metadata, so looking them up needs no table scan.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.tables = {dataset: self.table(dataset) for dataset in DATASETS}
        self.receipts = Table(spark, f"{path}/landed-pages")
        self._batches = CommitLog(spark, f"{path}/_batches")
        self._full_extracts = CommitLog(spark, f"{path}/_full_extracts")

    def table(self, dataset: str) -> Table:
        """Return the raw table for any dataset name, whether or not the table exists yet."""
        return Table(self.spark, f"{self.path}/{dataset_folder(dataset)}")

    def read(self, dataset: str) -> DataFrame:
        """Read a raw table, or return an empty DataFrame if it does not exist yet."""
        table = self.tables[dataset]
        return (
            table.read()
            if table.exists()
            else empty_table(self.spark, f"raw_{dataset}")
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read `raw_vehicles`, `raw_fuel` and `raw_body`, keyed by table name."""
        return {f"raw_{dataset}": self.read(dataset) for dataset in DATASETS}

    def versions(self) -> dict[str, int]:
        """Return the version of each table in `read_all`, which changes whenever its rows change."""
        return {
            f"raw_{dataset}": table.version() for dataset, table in self.tables.items()
        }

    def watermark(self) -> str | None:
        """Return the latest landed registration date as its source string, or `None` if there is none yet."""
        return max(
            filter(
                None,
                (
                    summary["watermark"]
                    for summary in self.tables["vehicles"].notes().values()
                ),
            ),
            default=None,
        )

    def extracts(self, dataset: str) -> list[Extract]:
        """List the extracts that landed rows in a raw table, oldest first."""
        row_counts = Counter()
        full_timestamps = self.full_extracts()
        for summary in self.tables[dataset].notes().values():
            row_counts.update(
                {
                    datetime.fromisoformat(ts): row_count
                    for ts, row_count in summary["extracts"].items()
                }
            )
        return sorted(
            Extract(ts, row_count, ts in full_timestamps)
            for ts, row_count in row_counts.items()
        )

    def last_landed(self, dataset: str) -> DataFrame:
        """Read the rows that the latest batch added to a raw table."""
        if entry := self._last_batch()["datasets"].get(dataset):
            return self.tables[dataset].read_part(Part(**entry["part"]))
        return empty_table(self.spark, f"raw_{dataset}")

    def last_vehicles_at(self) -> datetime | None:
        """Return the timestamp of the latest batch, or `None` if it contains no vehicles."""
        batch = self._last_batch()
        return (
            datetime.fromisoformat(batch["extracted_at"])
            if "vehicles" in batch["datasets"]
            else None
        )

    def full_extracts(self) -> set[datetime]:
        """Return the timestamps of the full extracts. All other extracts are incremental."""
        return set(
            map(
                datetime.fromisoformat, self._full_extracts.latest()[1].get("times", ())
            )
        )

    def extract_runs(self) -> DataFrame:
        """Return the full extracts as a DataFrame with the `extract_runs` schema."""
        return create_small_dataframe(
            self.spark,
            SCHEMAS["extract_runs"],
            ((ts, True) for ts in self.full_extracts()),
        )

    def mark_full(self, timestamps: Iterable[datetime]) -> None:
        """Mark the extracts with these timestamps as full, meaning that they requested every vehicle."""
        known_timestamps = self.full_extracts()
        if (
            new_timestamps := {ts.astimezone(UTC) for ts in timestamps}
            - known_timestamps
        ):
            self._full_extracts.add(
                {
                    "times": [
                        ts.isoformat()
                        for ts in sorted(known_timestamps | new_timestamps)
                    ]
                }
            )

    def adopt(self, data_dir: str, datasets: Sequence[str] = DATASETS) -> "RawZone":
        """Register a data folder's raw tables as earlier extracts, without copying or modifying them.

        Call this again if rows are appended to them externally.
        """

        def register_table(dataset: str) -> None:
            table = self.tables[dataset]
            path = table_path(data_dir, f"raw_{dataset}")
            actual_schema = self.spark.read.parquet(path).schema
            declared_schema = StructType.fromDDL(SCHEMAS[f"raw_{dataset}"])
            part = Part(
                path, column_types(actual_schema) | column_types(declared_schema)
            )
            extract_stats = (
                table.read_part(part)
                .groupBy("_extracted_at")
                .agg(F.count("*"), _watermark(dataset))
                .collect()
            )
            watermark = max(
                filter(None, (row.watermark for row in extract_stats)), default=None
            )
            _append_part_once(
                table,
                part,
                _build_summary(
                    {ts: row_count for ts, row_count, _ in extract_stats}, watermark
                ),
            )

        map_concurrently(self.spark, register_table, datasets)
        return self

    def stage(
        self, dataset: str, records: DataFrame, extracted_at: datetime
    ) -> StagedRows | None:
        """Stage parsed records as string columns plus the extract timestamp; return `None` if there are no records.

        The record id becomes `row_id`, which is therefore only unique within an extract.
        """
        table = self.table(dataset)
        with materialized(
            records.select(F.col("record_id").alias("row_id"), "fields")
        ) as parsed:
            text_table = to_text_table(parsed, dataset, keep=["row_id"])
            if text_table is None:
                return None
            part = table.stage(
                text_table.rows.withColumn("_extracted_at", F.lit(extracted_at))
            )
        staged_df = table.read_part(part)
        watermark = (
            staged_df.agg(_watermark(dataset)).collect()[0][0]
            if dataset == "vehicles"
            else None
        )
        return StagedRows(part, staged_df, text_table.row_count, watermark)

    def land(
        self,
        batch: Mapping[str, StagedRows | None],
        extracted_at: datetime,
        *,
        is_full: bool = False,
        receipt: Part | None = None,
    ) -> dict[str, int]:
        """Commit staged rows as one extract and return row counts per dataset. Empty datasets are skipped.

        A `receipt`, staged in `receipts`, records the source of the rows and is committed together with them.
        """
        datasets = {
            dataset: {
                "part": asdict(staged.part),
                "note": _build_summary(
                    {extracted_at: staged.row_count}, staged.watermark
                ),
            }
            for dataset, staged in batch.items()
            if staged
        }
        if datasets:
            self.finish_landing()
            metadata = {
                "extracted_at": extracted_at.astimezone(UTC).isoformat(),
                "is_full": is_full,
            }
            self._batches.add(
                {"datasets": datasets, "receipt": receipt and asdict(receipt)}
                | metadata
            )
            self.finish_landing()
        return {
            dataset: staged.row_count if staged else 0
            for dataset, staged in batch.items()
        }

    def finish_landing(self) -> None:
        """Apply any pending changes from the latest committed batch."""
        batch = self._last_batch()
        if batch.get("is_full"):
            self.mark_full([datetime.fromisoformat(batch["extracted_at"])])
        if batch.get("receipt"):
            self.receipts.append(Part(**batch["receipt"]))
        # Vehicles advance the watermark, so they must not become visible before their fuel and body rows.
        for dataset, entry in sorted(
            batch["datasets"].items(), key=lambda item: item[0] == "vehicles"
        ):
            _append_part_once(self.table(dataset), Part(**entry["part"]), entry["note"])

    def _last_batch(self) -> dict:
        return {"datasets": {}} | self._batches.latest()[1]


def _append_part_once(table: Table, part: Part, summary: dict) -> None:
    """Append a part idempotently. Existing parts are detected by their metadata, which survives compaction."""
    if part.path in table.notes():
        table.annotate({part.path: summary})
    else:
        table.append(part, {part.path: summary})


def _watermark(dataset: str) -> Column:
    return F.max(WATERMARK_FIELD if dataset == "vehicles" else F.lit("")).alias(
        "watermark"
    )


def _build_summary(row_counts: Mapping[datetime, int], watermark: str | None) -> dict:
    extracts = {
        ts.astimezone(UTC).isoformat(): row_count
        for ts, row_count in row_counts.items()
    }
    return {"extracts": extracts, "watermark": watermark or None}
