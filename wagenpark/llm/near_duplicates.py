"""An exact n-gram Jaccard self-join that groups near duplicates without enumerating the pairs within a group.

1. Exact duplicates are collapsed, and shingles are counted across the corpus. A shingle unique to one text cannot
   contribute to an overlap, so a text with too many unique shingles has no matches. This prunes most of a corpus.
2. Prefix signatures are computed for the remaining texts (see `signatures`). Matching texts always share one.
3. Each text is verified against a single leader, the text with the highest typicality that shares a signature with it.
   This puts most of a near-duplicate group, however large, into one cluster with one comparison per text.
4. Each text is verified against all blocks of texts outside its cluster that share a signature with it. This finds
   the matches that step 3 missed, so the groups are identical to those of an all-pairs comparison.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.arrays import lengths_to_offsets
from wagenpark.llm.corpus_counts import BUNDLE_BYTES, Bundle, Ngrams, join_corpus_counts
from wagenpark.llm.documents import text_digest, exclude_doc_ids
from wagenpark.llm.overlaps import verified_links
from wagenpark.llm.signatures import MIN_THRESHOLD, FrequencyClasses, prefix_signatures
from wagenpark.operators.components import connected_components
from wagenpark.operators.joins import sort_merge_join, join_with_skew_split
from wagenpark.storage.scratch import materialize

SHINGLES_PER_BLOCK = 200_000

_SHINGLE_SET_SCHEMA = """digest binary, doc_id long, size long,
    typicality double, shared binary, signatures array<long>, reaches array<int>"""


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    classes: FrequencyClasses = FrequencyClasses(),
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text's shingle set is its distinct n-grams of
    `shingle_words` words, or its whole word sequence if that is shorter. Shingles are compared by 64-bit hash.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest id in the group) for every input row, including
    duplicates. A null or blank text has an empty set and forms its own group. A row with a null id matches nothing and
    has a null group. An id is assumed to identify one text, so texts with the same smallest id are in one group. Other
    columns are ignored, and empty input returns no rows.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if shingle_words < 1 or not MIN_THRESHOLD <= ratio <= 1:
        raise ValueError(
            f"shingle_words must be at least 1, and threshold from {float(MIN_THRESHOLD)} to 1"
        )
    explode = partial(_distinct_shingles, shingle_words)
    reduce = partial(_build_set_signatures, shingle_words, ratio, classes)
    sets = materialize(
        join_corpus_counts(
            docs, explode, reduce, _SHINGLE_SET_SCHEMA, bundle_bytes=bundle_bytes
        )
    )
    groups = _assign_duplicate_groups(
        sets.filter("shared IS NOT NULL AND doc_id IS NOT NULL"), ratio
    )
    texts = sort_merge_join(sets, groups, "doc_id").select(
        "digest", "size", F.coalesce("group", "doc_id").alias("group")
    )
    is_matchable = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    return sort_merge_join(
        docs.select("doc_id", text_digest()), texts, "digest"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(is_matchable, F.col("group"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`, preserving all columns.

    Rows with a null id and duplicate rows of a retained id are also kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    return exclude_doc_ids(docs, groups.filter("doc_id != component_id"))


def _distinct_shingles(shingle_words: int, bundle: Bundle) -> list[Ngrams]:
    shingles = np.concatenate(bundle.words.shingle_sets(shingle_words))
    return [Ngrams(shingles, np.ones(len(shingles), np.int64))]


def _build_set_signatures(
    shingle_words: int,
    threshold: Fraction,
    classes: FrequencyClasses,
    bundle: Bundle,
    counts: list[np.ndarray],
) -> pa.Table:
    """Compute each text's shingle statistics and signatures, or only its size if it shares too few shingles to match."""
    sets = bundle.words.shingle_sets(shingle_words)
    rows = []
    for shingles, frequencies in zip(
        sets,
        np.split(counts[0], lengths_to_offsets(list(map(len, sets)))[1:-1]),
        strict=True,
    ):
        is_shared, size = frequencies > 1, len(shingles)
        rows.append({"size": size})
        if size and np.count_nonzero(is_shared) >= threshold * size:
            reach_by_signature = prefix_signatures(
                shingles[is_shared], frequencies[is_shared], size, threshold, classes
            )
            rows[-1] |= {
                "typicality": np.log(frequencies).mean(),
                "shared": shingles[is_shared].astype("<u8").tobytes(),
                "signatures": np.fromiter(reach_by_signature.keys(), np.int64),
                "reaches": np.fromiter(reach_by_signature.values(), np.int32),
            }
    types = {"size": pa.int64(), "typicality": pa.float64(), "shared": pa.binary()}
    types |= {"signatures": pa.list_(pa.int64()), "reaches": pa.list_(pa.int32())}
    columns = {
        name: pa.array([row.get(name) for row in rows], dtype)
        for name, dtype in types.items()
    }
    return pa.table(
        {"digest": bundle.texts["digest"], "doc_id": bundle.texts["doc_id"]} | columns
    )


def _assign_duplicate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each text's `group`, the smallest id in its connected component."""
    prefixes = sets.select(
        "doc_id", "size", "typicality", F.inline(F.arrays_zip("signatures", "reaches"))
    )
    prefixes = prefixes.withColumnsRenamed(
        {"signatures": "signature", "reaches": "reach"}
    )
    leaders = materialize(_select_leaders(prefixes, threshold))
    build_side = leaders.select(
        *(F.col("leader").alias(name) for name in ("block", "doc_id", "label"))
    ).distinct()
    probe_side = leaders.select(
        F.col("leader").alias("block"), "doc_id", F.col("doc_id").alias("label")
    )
    leader_edges = materialize(verified_links(sets, build_side, probe_side, threshold))

    members = materialize(_assign_clusters_and_blocks(sets, leaders, leader_edges))
    candidates = materialize(
        _find_candidate_blocks(
            sort_merge_join(prefixes, members, "doc_id", "inner"), threshold
        )
    )
    cluster_edges = verified_links(
        sets, members.select("block", "doc_id", "label"), candidates, threshold
    )

    representatives = members.join(
        members.select(F.col("label").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    components = connected_components(
        cluster_edges.union(representatives.select("doc_id", "label"))
    )
    assignments = join_with_skew_split(
        members, components.toDF("label", "component"), ["label"], "left"
    )
    assignments = materialize(
        assignments.select(
            "doc_id", F.coalesce("component", "label").alias("component")
        )
    )
    min_ids = assignments.groupBy("component").agg(F.min("doc_id").alias("group"))
    return join_with_skew_split(assignments, min_ids, ["component"]).select(
        "doc_id", "group"
    )


def _max_candidate_size(threshold: Fraction) -> Column:
    """Return the maximum size of a set that can match through a signature with the row's `reach`."""
    return F.expr(
        f"reach * {threshold.numerator + threshold.denominator}L DIV {threshold.numerator}"
    ) - F.col("size")


def _select_leaders(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each text's leader: the highest-typicality text sharing a signature with it. Self-matches are dropped."""
    candidate = F.struct(
        "typicality",
        "doc_id",
        "size",
        _max_candidate_size(threshold).alias("largest_partner"),
    )
    best_per_signature = prefixes.groupBy("signature").agg(
        F.max(candidate).alias("best")
    )
    return (
        join_with_skew_split(prefixes, best_per_signature, ["signature"])
        .filter(
            (F.col("best.size") <= _max_candidate_size(threshold))
            & (F.col("size") <= F.col("best.largest_partner"))
        )
        .groupBy("doc_id")
        .agg(F.max("best")["doc_id"].alias("leader"))
        .filter("leader != doc_id")
    )


def _assign_clusters_and_blocks(
    sets: DataFrame, leaders: DataFrame, leader_edges: DataFrame
) -> DataFrame:
    """Assign each text a `label` (an id in its component), a cluster (`family`) and a size-bounded `block` within it.

    Texts that match their leader inherit its label, and texts with the same label form a cluster. Texts that failed to
    match the same leader are clustered together, as they are most likely to match each other. Only the first kind of
    cluster is marked `connected`.
    """
    members = sets.groupBy("doc_id").agg(F.sum("size").alias("size"))
    for lookup in (
        leaders,
        leader_edges.toDF("doc_id", "parent"),
        leader_edges.toDF("parent", "grandparent"),
    ):
        members = sort_merge_join(members, lookup, lookup.columns[0])
    label = F.coalesce("grandparent", "parent", "doc_id")
    is_connected = F.col("leader").eqNullSafe(F.col("parent"))
    cluster = F.struct(
        is_connected.alias("connected"),
        F.when(is_connected, label).otherwise(F.col("leader")).alias("head"),
    )
    members = materialize(
        members.select("doc_id", "size", label.alias("label"), cluster.alias("family"))
    )
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum("size") / SHINGLES_PER_BLOCK).alias("blocks")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return join_with_skew_split(members, block_counts, ["family"]).select(
        "doc_id", "label", "family", block.alias("block")
    )


def _find_candidate_blocks(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """For each text, find the blocks that may contain a match of equal or smaller size not yet connected to it.

    Only the smaller set of a pair is indexed, which allows a shorter prefix. Candidates are joined to clusters before
    blocks, so the members of a very large cluster are not each compared against all of its blocks.
    """
    prefixes = prefixes.withColumn("largest_partner", _max_candidate_size(threshold))
    indexed = prefixes.filter("largest_partner >= size").withColumnRenamed(
        "family", "host"
    )
    bounds = F.min("size").alias("host_size"), F.max("largest_partner").alias(
        "host_partner"
    )
    size_filter = F.expr(
        "host_size <= least(size, largest_partner) AND size <= host_partner"
    )
    matches = (
        sort_merge_join(
            prefixes,
            indexed.groupBy("signature", "host").agg(*bounds),
            "signature",
            "inner",
        )
        .filter(
            size_filter
            & ((F.col("host") != F.col("family")) | ~F.col("family.connected"))
        )
        .select("signature", "host", "doc_id", "label")
    )
    blocks = indexed.select("signature", "host", "block").distinct()
    return (
        sort_merge_join(matches, blocks, ["signature", "host"], "inner")
        .select("block", "doc_id", "label")
        .distinct()
    )
