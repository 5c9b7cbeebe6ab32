"""Parquet tables with atomic commits, which stay readable during writes and after a failed write.

Plain Parquet cannot be overwritten safely, so each change is written to a new directory under `parts/` and becomes
visible once a commit log entry in `_journal/` references it. A table supports one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagenpark.operators.joins import sort_merge_join, join_with_skew_split
from wagenpark.storage.buckets import (
    Buckets,
    supports_bucketing,
    repartition_by_buckets,
)
from wagenpark.storage.files import CommitLog, Location, escape_glob

type Notes = dict[str, Any]
type Audit = Callable[[DataFrame], None]
type KeyFilter = Callable[[DataFrame], DataFrame]

# Readers scan each upserted batch separately, so the table is compacted after this many upserts.
UPSERTS_PER_FOLD = 16

_RELATIVE_PARTS_PREFIX = "./parts/"


@dataclass(frozen=True)
class Part:
    """A set of written Parquet files, not visible in a table until committed."""

    path: str
    columns: dict[str, str]
    buckets: Buckets | None = None


@dataclass(frozen=True)
class _Contents:
    """A table snapshot in the commit log: ordered parts, merged schema, bucket spec, upsert key and metadata."""

    parts: list[str] = field(default_factory=list)
    columns: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    notes: Notes = field(default_factory=dict)
    buckets: Buckets | None = None

    def including(self, part: Part) -> "_Contents":
        """Return a snapshot with `part` added. New columns are appended; none is dropped or changes type."""
        for name, dtype in part.columns.items():
            if self.columns.get(name, dtype) != dtype:
                raise ValueError(
                    f"column {name} is stored as {self.columns[name]}, not {dtype}"
                )
        buckets = (
            part.buckets if not self.parts or part.buckets == self.buckets else None
        )
        return replace(
            self,
            parts=[*self.parts, part.path],
            columns=self.columns | part.columns,
            buckets=buckets,
        )


def column_types(schema: StructType) -> dict[str, str]:
    """Map each column name in a schema to its SQL type name."""
    return {column.name: column.dataType.simpleString() for column in schema}


def all_keys(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged. This is the default key filter."""
    return rows


class Table:
    """A stored table that supports overwrite, append and upsert.

    Each write accepts `notes`: metadata committed atomically with the rows, such as the last applied batch ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._journal = CommitLog(spark, f"{self.path}/_journal")

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._journal.latest()[0]

    def exists(self) -> bool:
        """Check whether the table has at least one commit."""
        return self.version() > 0

    def notes(self) -> Notes:
        """Return the metadata as of the latest commit."""
        return self._load()[1].notes

    def buckets(self) -> Buckets | None:
        """Return the bucket spec shared by all parts, if any."""
        return self._load()[1].buckets

    def read(self, key_filter: KeyFilter = all_keys) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        `key_filter` keeps all rows for a subset of keys. It is applied before the join that removes superseded
        rows, so looking up a batch's keys never shuffles the rest of the table.
        """
        return self._resolve(self._committed(), key_filter)

    def read_with_replaced(self) -> DataFrame:
        """Read the table without the join that removes superseded rows, for queries those rows cannot affect."""
        snapshot = self._committed()
        return self._scan(snapshot.parts, snapshot.columns)

    def stage(
        self,
        rows: DataFrame,
        audit: Audit | None = None,
        folders: Mapping[str, Column] | None = None,
    ) -> Part:
        """Write rows to a new part without committing it.

        `audit` receives the written rows and can reject them by raising. `folders` partitions the files
        into `name=value` directories, for readers that need only some partitions.
        """
        part = Part(f"{_RELATIVE_PARTS_PREFIX}{uuid4().hex}", column_types(rows.schema))
        writer = (
            rows.withColumns(dict(folders)).write.partitionBy(*folders)
            if folders
            else rows.write
        )
        writer.parquet(self._located(part.path))
        if audit:
            audit(self.read_part(part))
        return part

    def stage_bucketed(self, rows: DataFrame, buckets: Buckets | None) -> Part:
        """Stage rows, bucketed if `buckets` is given. To be used as the upsert key, the bucket column must be non-null.

        Reads use this bucket spec until the table is compacted or gains a part that does not share it.
        """
        if not buckets or not supports_bucketing(self.path):
            return self.stage(rows)
        part = Part(
            f"{_RELATIVE_PARTS_PREFIX}{uuid4().hex}", column_types(rows.schema), buckets
        )
        buckets.write(rows, self._located(part.path))
        return part

    def read_part(self, part: Part) -> DataFrame:
        """Read the rows of one part, committed or not."""
        return self._scan([part.path], part.columns)

    def replace(
        self,
        rows: DataFrame | Part,
        notes: Notes | None = None,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the stored result."""
        version = self.version()
        snapshot = _Contents(notes=notes or {}).including(self._staged(rows, audit))
        self._journal.add(asdict(snapshot), after=version)
        return self._resolve(snapshot)

    def append(self, rows: DataFrame | Part, notes: Notes | None = None) -> None:
        """Append rows to the table. A part may reference external Parquet files, and is never added twice."""
        version, stored = self._load()
        part = self._staged(rows)
        snapshot = self._keyed(stored, []).including(part)
        self._commit(
            replace(snapshot, parts=list(dict.fromkeys(snapshot.parts))),
            notes,
            version,
            stored,
        )

    def upsert(
        self,
        rows: DataFrame | Part,
        key: Sequence[str],
        notes: Notes | None = None,
        audit: Audit | None = None,
    ) -> None:
        """Replace all stored rows whose key appears in `rows`, and insert the rows with new keys.

        This is merge-on-read: only the batch is written, and readers drop superseded rows. Columns missing from
        the batch or the stored rows are read as null. An empty batch without new columns or metadata is a no-op.
        """
        version, stored = self._load()
        part = self._staged(rows, audit)
        if version and self.read_part(part).isEmpty():
            snapshot = replace(
                stored.including(part), parts=stored.parts, buckets=stored.buckets
            )
        else:
            snapshot = self._keyed(stored, key).including(part)
            snapshot = (
                self._folded(snapshot)
                if len(snapshot.parts) > UPSERTS_PER_FOLD
                else snapshot
            )
        self._commit(snapshot, notes, version, stored)

    def annotate(self, notes: Notes) -> None:
        """Commit metadata without changing any rows."""
        version, stored = self._load()
        self._commit(stored, notes, version, stored)

    def fold(self) -> None:
        """Compact the table into one part. An upserted table is sorted by its key, so that lookups can skip files."""
        version = self.version()
        stored = self._committed()
        self._commit(self._folded(stored), None, version, stored)

    def unused_parts(self) -> list[str]:
        """List the directories of superseded and uncommitted parts, for cleanup by a retention policy."""
        active_parts = set(self._load()[1].parts)
        names = Location(
            self.spark, f"{escape_glob(self.path)}/parts/*"
        ).matching_names()
        return [
            f"{self.path}/parts/{name}"
            for name in names
            if f"{_RELATIVE_PARTS_PREFIX}{name}" not in active_parts
        ]

    def _load(self) -> tuple[int, _Contents]:
        version, entry = self._journal.latest()
        buckets = entry.get("buckets") and Buckets(**entry["buckets"])
        return version, replace(_Contents(**entry), buckets=buckets)

    def _committed(self) -> _Contents:
        version, snapshot = self._load()
        if not version:
            raise FileNotFoundError(f"no table at {self.path}")
        return snapshot

    def _commit(
        self, snapshot: _Contents, notes: Notes | None, version: int, stored: _Contents
    ) -> None:
        """Commit a snapshot and its metadata on top of `version`, unless nothing has changed."""
        snapshot = replace(snapshot, notes=snapshot.notes | (notes or {}))
        if snapshot != stored:
            self._journal.add(asdict(snapshot), after=version)

    def _staged(self, rows: DataFrame | Part, audit: Audit | None = None) -> Part:
        return rows if isinstance(rows, Part) else self.stage(rows, audit)

    def _located(self, part: str) -> str:
        return self.path + part[1:] if part.startswith(_RELATIVE_PARTS_PREFIX) else part

    def _scan(
        self,
        parts: Sequence[str],
        columns: dict[str, str],
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Read internal parts in one scan, and each external part separately with its own partitioning."""
        schema = ", ".join(
            f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
        )
        if buckets and len(parts) == 1 and supports_bucketing(self.path):
            return buckets.read(self.spark, self._located(parts[0]), schema)
        internal_paths = [
            escape_glob(self._located(part))
            for part in parts
            if part.startswith(_RELATIVE_PARTS_PREFIX)
        ]
        scans = [
            self.spark.read.schema(schema).parquet(part)
            for part in parts
            if not part.startswith(_RELATIVE_PARTS_PREFIX)
        ]
        if internal_paths:
            scans.insert(
                0,
                self.spark.read.schema(schema).parquet(
                    *internal_paths, recursiveFileLookup=True
                ),
            )
        return reduce(DataFrame.unionByName, scans)

    def _resolve(
        self, snapshot: _Contents, key_filter: KeyFilter = all_keys
    ) -> DataFrame:
        """Read all parts, dropping rows whose key also appears in a later part.

        The upserted batches are merged with each other first, so the large base part is joined only once.
        """
        if not snapshot.key or len(snapshot.parts) == 1:
            return key_filter(
                self._scan(snapshot.parts, snapshot.columns, snapshot.buckets)
            )
        base_df, *batch_dfs = (
            self._scan([part], snapshot.columns, snapshot.buckets)
            for part in snapshot.parts
        )
        indexed_dfs = (
            batch_df.withColumn("_part", F.lit(index))
            for index, batch_df in enumerate(batch_dfs)
        )
        changes_df = key_filter(reduce(DataFrame.union, indexed_dfs))
        latest_df = changes_df.groupBy(snapshot.key).agg(F.max("_part").alias("_part"))
        upserts_df = (
            join_with_skew_split(changes_df, latest_df, latest_df.columns)
            if len(batch_dfs) > 1
            else changes_df
        )
        if snapshot.buckets and snapshot.key == [snapshot.buckets.column]:
            unchanged_df = sort_merge_join(
                key_filter(base_df), latest_df, snapshot.buckets.column, "left_anti"
            ).select(base_df["*"])
            return unchanged_df.unionByName(
                repartition_by_buckets(upserts_df.drop("_part"), snapshot.buckets)
            )
        return join_with_skew_split(
            key_filter(base_df), latest_df, snapshot.key, "left_anti"
        ).unionByName(upserts_df.drop("_part"))

    def _keyed(self, snapshot: _Contents, key: Sequence[str]) -> _Contents:
        """Set the upsert key (empty for appends). Changing the key requires compacting the existing parts first."""
        if len(snapshot.parts) > 1 and snapshot.key != list(key):
            snapshot = self._folded(snapshot)
        return replace(snapshot, key=list(key))

    def _folded(self, snapshot: _Contents) -> _Contents:
        rows = self._resolve(snapshot)
        part = self.stage(rows.orderBy(snapshot.key) if snapshot.key else rows)
        return replace(snapshot, parts=[part.path], buckets=None)
