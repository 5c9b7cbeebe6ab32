"""Source mixing with sampling weights that vary over the course of training.

A schedule defines a source's weight at evenly spaced knots from the start of training to the end, with linear
interpolation between them. Its integral is the source's cumulative demand for words: the total sets the source's share
of the budget, and a document is positioned where the cumulative demand reaches its word offset within the source.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.llm.documents import word_count
from wagenpark.llm.prefix_sums import with_prefix_sums
from wagenpark.operators.joins import sort_merge_join
from wagenpark.storage.scratch import materialize


def build_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and its positions in the training order.

    `schedules` has a `source` and its `weights`, an array of one or more numbers. A total of `budget` times the corpus
    word count is allocated to the sources by mean weight. Each source is capped at `max_epochs` times its own word
    count, and the excess is redistributed until no source exceeds its cap. A source's documents are shuffled by `seed`
    and repeated once per epoch, and whole documents are sampled while their midpoint is within the target. The sampled
    word count therefore differs from the target by at most half the source's longest document.

    Returns one row per document with `doc_id`, `source`, `size` (word count), `source_size`, `target` (per source),
    `taken` (words sampled, including repeats), `positions` (one from 0 to 1 per copy) and `lot` (sampling hash). Rows
    are deduplicated by id, source and text. Null sources and ids are treated as ordinary values. A null or blank text
    has size 0 and is never sampled. Null or negative weights count as 0, a source without a schedule is not sampled,
    and a source with several schedules uses the maximum. Other columns are ignored, and empty input returns no rows.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    doc_sizes = docs.select(
        "doc_id", "source", word_count().alias("size"), _sampling_hash(seed)
    ).distinct()
    doc_offsets = with_prefix_sums(
        doc_sizes, ["lot", "doc_id"], ["source"]
    ).withColumnRenamed("total_size", "source_size")
    sources = doc_offsets.select("source", "source_size").distinct()
    targets = materialize(
        _allocate_source_targets(
            _with_cumulative_demand(sources, schedules), budget, max_epochs
        )
    )
    targets = targets.select(
        F.col("source").alias("scheduled"), "target", "weights", "demand"
    )

    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(ceil(max_epochs) - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("size_before")
        + F.col("size") / 2,
    )
    within_target = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target"))
    )
    positions = F.transform(
        within_target,
        lambda midpoint: _inverse_cumulative_demand(midpoint / F.col("target")),
    )
    return doc_offsets.join(
        targets, F.col("source").eqNullSafe(F.col("scheduled"))
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.size(within_target) * F.col("size")).alias("taken"),
        positions.alias("positions"),
        "lot",
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return one unchanged row of `docs` per copy sampled in `plan`, from `build_curriculum` with the same seed.

    Rows are range-sorted by position, so output files are in training order. Ties are broken by the sampling hash.
    """
    keyed_docs = docs.select(
        F.struct("doc_id", _sampling_hash(seed)).alias("key"),
        F.struct("*").alias("row"),
    )
    copies = plan.select(
        F.struct("doc_id", "lot").alias("key"), F.explode("positions").alias("position")
    )
    sampled = sort_merge_join(
        keyed_docs.dropDuplicates(["key"]), copies, "key", "inner"
    )
    return sampled.orderBy("position", "key.lot").select("row.*")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed), "doc_id", F.isnull("source"), "source", "text"
    ).alias("lot")


def _with_cumulative_demand(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add `weights` (at least two knots) and `demand`, their integral up to each knot with unit knot spacing."""
    deduped = schedules.groupBy(F.col("source").alias("scheduled")).agg(
        F.max("weights").cast("array<double>").alias("w")
    )
    clamped = F.transform(
        "w", lambda weight: F.greatest(F.nanvl(weight, F.lit(0.0)), F.lit(0.0))
    )
    weights = F.when(F.size(clamped) > 1, clamped).otherwise(
        F.array_repeat(F.coalesce(F.get(clamped, 0), F.lit(0.0)), 2)
    )

    def integrate_to_knot(weight: Column, knot: Column) -> Column:
        total = F.aggregate(
            F.slice("weights", 1, knot + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return total - (F.col("weights")[0] + weight) / 2

    return (
        sources.join(deduped, F.col("source").eqNullSafe(F.col("scheduled")), "left")
        .select("source", "source_size", weights.alias("weights"))
        .withColumn("demand", F.transform("weights", integrate_to_knot))
    )


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` word count using water-filling. Expects one row per source.

    Sources reach their cap in order of cap per unit of weight. Assuming that exactly the preceding sources are capped
    gives a candidate level (words per unit of weight) for the rest. The true level is the maximum of these candidates.
    """
    weight = F.element_at("demand", -1) / (F.size("demand") - 1)
    cap = max_epochs * F.col("source_size")
    fill_order = Window.partitionBy(F.lit(0)).orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = budget * F.sum("source_size").over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn(
        "level", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    )
    allocation = F.coalesce(weight * F.max("level").over(full_window), F.lit(0.0))
    return levels.withColumn("target", F.least(allocation, cap.cast("double")))


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the training position, from 0 to 1, at which cumulative demand reaches `fraction` of its total."""
    target = fraction * F.element_at("demand", -1)
    num_steps = F.size("demand") - 1
    step = (
        F.least(F.size(F.filter("demand", lambda demand: demand <= target)), num_steps)
        - 1
    )
    residual = target - F.get("demand", step)
    w0 = F.get("weights", step)
    w1 = F.get("weights", step + 1)
    weight_at_target = F.sqrt(
        F.greatest(w0 * w0 + 2 * (w1 - w0) * residual, F.lit(0.0))
    )
    return (
        step + F.coalesce(F.try_divide(2 * residual, w0 + weight_at_target), F.lit(0.0))
    ) / num_steps
