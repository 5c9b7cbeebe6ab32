"""Incremental cross-document line deduplication, backed by an LSM-style index of line hashes."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagenpark.llm.documents import text_or_empty
from wagenpark.llm.words import WHITE_SPACE
from wagenpark.operators.joins import sort_merge_join
from wagenpark.storage.files import CommitLog, escape_glob
from wagenpark.storage.scratch import materialized, create_scratch_folder

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

_RUN_SCHEMA = "line_hash BINARY, doc_id BIGINT, common BOOLEAN"


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
) -> DataFrame:
    """Remove lines that occur in at least `min_documents` documents from all but the one with the largest id.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z; trimmed
    lines shorter than `min_length` code points are always kept. Documents are added to a new `LineIndex` in `batches`
    batches. The number of batches does not affect the result.

    Returns `doc_id`, the remaining `text`, `n_lines` (before removal) and `n_dropped` for each input row. A null or
    empty text counts as one empty line. Rows with the same id count as one document; rows with a null id are not
    counted and keep all their lines. Other columns are ignored, and empty input returns no rows.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    index = LineIndex(
        docs.sparkSession, create_scratch_folder(docs.sparkSession), min_documents
    )
    with materialized(line_hashes(docs, min_length)) as lines:
        batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
        removals = [
            index.add(str(batch), lines.filter(batch_id == batch))
            for batch in range(batches)
        ]
    return remove_lines(docs, reduce(DataFrame.union, removals))


def line_hashes(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return a 128-bit `line_hash` and the `doc_id` for each line long enough to be deduplicated."""
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.explode(F.transform(_split_lines(), _trim_line)).alias("line")
    )
    eligible_lines = lines.filter(F.length("line") >= min_length)
    return eligible_lines.select(
        _hash_line(F.col("line")).alias("line_hash"), F.col("doc_id").cast("long")
    )


def remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the lines listed in `removals` for each document id. See `remove_repeated_lines` for the output."""
    removals_by_doc = removals.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line_hash")).alias("lost")
    )
    retained_lines = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(
            _hash_line(_trim_line(line)), F.col("lost")
        ),
    )
    return (
        sort_merge_join(docs.select("doc_id", "text"), removals_by_doc, "doc_id")
        .withColumn("lines", _split_lines())
        .withColumn(
            "kept",
            F.when(F.col("lost").isNull(), F.col("lines")).otherwise(retained_lines),
        )
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )


class LineIndex:
    """Index of which documents still contain each line, persisted under `path` for incremental deduplication.

    A run is a Parquet table bucketed and sorted by line hash, so it can be joined to a batch without being shuffled.
    A line that is not yet `common` has one row per document, fewer than `min_documents` in total. A common line has at
    most one row per run, for the document that retains it, so runs have no hot keys. Each batch adds a run to level 0,
    and a level with `runs_per_level` runs is compacted into a single run at the next level. The bucket count is the
    session's shuffle partition count at the first batch. Cleanup of compacted runs is left to the directory's
    retention policy. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = MIN_DOCUMENTS,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._path = path
        self._runs_per_level = runs_per_level
        self._journal = CommitLog(spark, f"{path}/_journal")
        self._version, saved_state = self._journal.latest()
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = saved_state or {
            "min_documents": min_documents,
            "buckets": num_buckets,
            "levels": [[]],
            "losses": {},
        }
        if self._state["min_documents"] != min_documents:
            raise ValueError(
                f"the index at {path} was built with min_documents={self._state['min_documents']}"
            )

    @property
    def levels(self) -> list[list[str]]:
        """Return the relative paths of the active runs, grouped by level."""
        return [list(runs) for runs in self._state["levels"]]

    def add(self, batch: str, lines: DataFrame) -> DataFrame:
        """Index the `line_hashes` of new documents and return the `line_hash` and `doc_id` of each line to remove.

        The result includes lines from earlier batches when this batch makes them common or contains them under a
        larger document id, so the union of all removals is independent of batching. The operation is atomic and
        idempotent: adding the same batch name again only returns its stored removals.
        """
        if batch not in self._state["losses"]:
            levels = self.levels
            removals_path, run = self._merge(
                lines.distinct(), [run for runs in levels for run in runs]
            )
            levels[0].append(run)
            state = self._state | {
                "levels": self._compacted(levels),
                "losses": self._state["losses"] | {batch: removals_path},
            }
            self._journal.add(state, after=self._version)
            self._version, self._state = self._version + 1, state
        return self._spark.read.parquet(
            escape_glob(f"{self._path}/{self._state['losses'][batch]}")
        )

    def _merge(self, lines: DataFrame, runs: list[str]) -> tuple[str, str]:
        """Write a batch's removals and its new run, and return their relative paths."""
        with ExitStack() as stack:
            incoming = stack.enter_context(
                materialized(
                    lines.select("line_hash", "doc_id", F.lit(False).alias("common"))
                )
            )
            entries = incoming
            if runs:
                existing = reduce(
                    DataFrame.union,
                    [stack.enter_context(self._opened(run)) for run in runs],
                )
                hashes = (
                    incoming.select("line_hash")
                    .distinct()
                    .repartition(self._state["buckets"], "line_hash")
                )
                matched = _drop_superseded_rows(
                    sort_merge_join(existing, hashes, "line_hash", "left_semi")
                )
                entries = incoming.union(stack.enter_context(materialized(matched)))

            is_common = F.bool_or("common") | (
                F.count("*") >= self._state["min_documents"]
            )
            retained = entries.groupBy("line_hash").agg(
                F.max("doc_id").alias("keeper"), is_common.alias("common")
            )
            retained = retained.filter("common").toDF(
                "kept_hash", "keeper", "is_common"
            )
            retained = stack.enter_context(materialized(retained))
            is_duplicate = F.expr("line_hash = kept_hash AND doc_id != keeper")
            removals_path = f"losses/{uuid4().hex}"
            sort_merge_join(entries, retained, is_duplicate, "left_semi").drop(
                "common"
            ).write.parquet(f"{self._path}/{removals_path}")
            below_threshold = sort_merge_join(
                incoming, retained, F.expr("line_hash = kept_hash"), "left_anti"
            )
            return removals_path, self._write_run(below_threshold.union(retained))

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        """Compact each full level into a single run at the next level."""
        if len(levels[0]) < self._runs_per_level:
            return levels
        with ExitStack() as stack:
            entries = reduce(
                DataFrame.union,
                [stack.enter_context(self._opened(run)) for run in levels[0]],
            )
            merged_run = self._write_run(_drop_superseded_rows(entries))
        next_level, *higher_levels = levels[1:] or [[]]
        return [[], *self._compacted([[*next_level, merged_run], *higher_levels])]

    def _write_run(self, entries: DataFrame) -> str:
        run = f"runs/{uuid4().hex}"
        num_buckets = self._state["buckets"]
        writer = (
            entries.repartition(num_buckets, "line_hash")
            .write.bucketBy(num_buckets, "line_hash")
            .sortBy("line_hash")
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=f"{self._path}/{run}")
        return run

    @contextmanager
    def _opened(self, run: str) -> Iterator[DataFrame]:
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS"
        location = f"{self._path}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            # This filter removes no rows. Without it, Spark 4.1 unions runs as columnar batches and loses the bucketing.
            yield self._spark.table(name).filter("doc_id IS NOT NULL")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a run's external table, dropped on exit. Spark only tracks bucketing in the catalog."""
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _drop_superseded_rows(entries: DataFrame) -> DataFrame:
    """Drop stale rows across runs: for each common line, keep only the row of the document that now retains it."""
    window = Window.partitionBy("line_hash").orderBy(F.desc("common"), F.desc("doc_id"))
    is_current = ~F.first("common").over(window) | (F.row_number().over(window) == 1)
    return (
        entries.withColumn("is_current", is_current)
        .filter("is_current")
        .drop("is_current")
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, since a linear scan per line would be quadratic in the text's length."""
    bits = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))
    strides = F.transform(bits, lambda bit: F.pow(2, bit).cast("int"))

    def contains(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_array, index + stride) <= target, index + stride
            ).otherwise(index)

        return F.get(sorted_array, F.aggregate(strides, F.lit(0), advance)) == target

    # Bind the value to a lambda argument so it is evaluated once rather than at every search step.
    return F.exists(F.array(value), contains)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _hash_line(trimmed_line: Column) -> Column:
    return F.unhex(F.md5(F.translate(trimmed_line, ascii_uppercase, ascii_lowercase)))
