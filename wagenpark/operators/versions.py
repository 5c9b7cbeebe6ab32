"""SCD Type 2 history: versions of a key's state, each valid over `[valid_from, valid_to)`.

Any number of loads is applied in one pass. The input has at most one row per key and load, so the size of a
key's window partition is bounded by the number of loads.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagenpark.functions.times import first_after

TRANSITIONS = NEW, RETURNED, CHANGED, UNCHANGED = (
    "new",
    "returned",
    "changed",
    "unchanged",
)


@dataclass(frozen=True)
class Versioning:
    """An SCD Type 2 definition: the business key and the tracked columns whose changes open a new version.

    An observation is a key's state at `seen_at`. Untracked columns take their values from the observation that
    opens a version. A full load contains every existing key, so it closes the versions of keys missing from it.
    """

    key: str
    tracked: tuple[str, ...]

    def transitions(
        self, observations_df: DataFrame, full_load_times: Sequence[datetime] = ()
    ) -> DataFrame:
        """Classify each observation as one of the `TRANSITIONS`.

        `absent_since` is the time of the full load that removed a returning key. `left_at`, identical on all
        rows of a key, is the time of the full load that removed it after its last observation.
        """
        key_window = self._timeline("seen_at")
        state = F.struct(*self.tracked)
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            "_previous_at": F.lag("seen_at").over(key_window),
            "_as_before": F.lag(state).over(key_window).eqNullSafe(state),
            "_last_at": F.max("seen_at").over(unbounded_window),
        }
        next_full_load = first_after(F.col("_previous_at"), full_load_times)
        was_removed = next_full_load < F.col("seen_at")
        transition = (
            F.when(F.isnull("_previous_at"), NEW)
            .when(was_removed, RETURNED)
            .when(F.col("_as_before"), UNCHANGED)
            .otherwise(CHANGED)
        )
        return observations_df.withColumns(window_cols).select(
            *observations_df.columns,
            transition.alias("transition"),
            F.when(was_removed, next_full_load).alias("absent_since"),
            first_after(F.col("_last_at"), full_load_times).alias("left_at"),
        )

    def versions(
        self, observations_df: DataFrame, full_load_times: Sequence[datetime] = ()
    ) -> DataFrame:
        """Build the version history from the observations; `valid_to` is null while a version is open."""
        next_change_at = F.lead(F.coalesce("absent_since", "seen_at")).over(
            self._timeline("seen_at")
        )
        return (
            self.transitions(observations_df, full_load_times)
            .filter(F.col("transition") != UNCHANGED)
            .withColumns(
                {
                    "valid_from": F.col("seen_at"),
                    "valid_to": F.coalesce(next_change_at, "left_at"),
                }
            )
            .drop("seen_at", "transition", "absent_since", "left_at")
        )

    def advance(
        self,
        history_df: DataFrame,
        observations_df: DataFrame,
        full_load_times: Sequence[datetime] = (),
    ) -> DataFrame:
        """Return only the versions opened or closed by later loads. The rest of `history_df` is unaffected."""
        open_df = history_df.filter("valid_to IS NULL").withColumnRenamed(
            "valid_from", "seen_at"
        )
        stored_df = open_df.select(
            *observations_df.columns, F.lit(True).alias("_stored")
        )
        combined_df = stored_df.union(
            observations_df.withColumn("_stored", F.lit(False))
        )
        return (
            self.versions(combined_df, full_load_times)
            .filter("NOT _stored OR valid_to IS NOT NULL")
            .drop("_stored")
        )

    def change_log(self, history_df: DataFrame) -> DataFrame:
        """Return the old and new value, as strings, of each tracked column that differs between contiguous versions."""
        previous_version = F.col("_earlier")
        key_window = self._timeline("valid_from")
        change_structs = (
            F.struct(
                F.lit(name).alias("column_name"),
                previous_version[name].cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
            )
            for name in self.tracked
        )
        return (
            history_df.withColumn(
                "_earlier", F.lag(F.struct("valid_to", *self.tracked)).over(key_window)
            )
            .filter("_earlier.valid_to = valid_from")
            .select(
                self.key,
                F.col("valid_from").alias("changed_at"),
                F.inline(F.array(*change_structs)),
            )
            .filter("old_value IS DISTINCT FROM new_value")
        )

    def interval_audit(self, history_df: DataFrame) -> DataFrame:
        """Count the contiguous pairs, gaps and overlaps between consecutive versions of each key.

        A key is `sound` if no versions overlap, at most one is open and each closed one ends after it starts.
        """
        valid_to = F.col("valid_to")
        next_valid_from = F.col("_next_from")
        open_count = F.count_if(valid_to.isNull())
        overlap_count = F.count(next_valid_from) - F.count_if(
            valid_to <= next_valid_from
        )
        inverted_count = F.count_if(valid_to <= F.col("valid_from"))
        return (
            history_df.withColumn(
                "_next_from", F.lead("valid_from").over(self._timeline("valid_from"))
            )
            .groupBy(self.key)
            .agg(
                F.count("*").alias("versions"),
                open_count.alias("open_versions"),
                F.count_if(valid_to == next_valid_from).alias("seamless_pairs"),
                F.count_if(valid_to < next_valid_from).alias("gap_pairs"),
                overlap_count.alias("overlap_pairs"),
                (
                    (overlap_count == 0) & (open_count <= 1) & (inverted_count == 0)
                ).alias("sound"),
            )
        )

    def _timeline(self, time_col: str) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(time_col)


def versions_valid_at(
    history_df: DataFrame, timestamps: Iterable[datetime], as_of_col: str = "as_of"
) -> DataFrame:
    """Return the versions valid at each of a few timestamps, with the timestamp prepended as `as_of_col`."""
    exploded_timestamps = F.explode(
        F.lit(list(timestamps)).cast("array<timestamp_ltz>")
    )
    as_of = F.col(as_of_col)
    valid_to = F.col("valid_to")
    is_valid = (F.col("valid_from") <= as_of) & (valid_to.isNull() | (as_of < valid_to))
    return history_df.select(exploded_timestamps.alias(as_of_col), "*").filter(is_valid)


def rewind_history(history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the history as it was immediately before `cutoff`."""
    valid_to = F.col("valid_to")
    return history_df.filter(F.col("valid_from") < cutoff).withColumn(
        "valid_to", F.when(valid_to < cutoff, valid_to)
    )
