"""Exact Jaccard verification of shingle sets against blocks of other sets."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.arrays import lengths_to_offsets
from wagenpark.operators.joins import sort_merge_join, join_with_skew_split

VISITORS_PER_LANE = 256

_EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_EDGES_PER_BATCH = 10_000


class _ShingleSet(NamedTuple):
    block: int
    lane: int
    visits: bool
    label: int
    size: int
    shared: np.ndarray


def verified_links(
    sets: DataFrame, build_side: DataFrame, probe_side: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each probe row with all build rows in its block, and return edges from its label `a` to matched labels `b`.

    `sets` has `doc_id`, `size` and the `shared` shingles. `build_side` and `probe_side` have `block`, `doc_id` and
    `label`, where texts with the same label are known to be connected. An edge is omitted only if other edges already
    connect its labels, so n near duplicates produce about n edges. The caller must bound the build rows per block.
    Probe rows are salted into buckets (`lane`) and streamed one at a time; build rows are replicated to every bucket.
    """
    salt_counts = probe_side.groupBy("block").agg(
        F.ceil(F.count("*") / VISITORS_PER_LANE).alias("lanes")
    )
    build_cols = {
        "lane": F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)),
        "visits": F.lit(False),
    }
    probe_cols = {"lane": F.pmod(F.xxhash64("doc_id"), "lanes"), "visits": F.lit(True)}
    salted = join_with_skew_split(build_side, salt_counts, ["block"]).withColumns(
        build_cols
    )
    salted = salted.unionByName(
        join_with_skew_split(probe_side, salt_counts, ["block"]).withColumns(probe_cols)
    )
    return (
        sort_merge_join(salted, sets, "doc_id", "inner")
        .select(*_ShingleSet._fields)
        .repartition("block", "lane")
        .sortWithinPartitions("block", "lane", "visits", "label", "size", "shared")
        .mapInArrow(partial(_iter_edge_batches, threshold), "a long, b long")
    )


def _iter_edge_batches(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buckets = groupby(_iter_shingle_sets(batches), attrgetter("block", "lane"))
    edges = (
        edge
        for _, bucket in buckets
        for edge in _find_partition_edges(threshold, bucket)
    )
    for edge_batch in batched(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(list(zip(*edge_batch, strict=True)), schema=_EDGE_SCHEMA)


def _iter_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShingleSet]:
    for batch in batches:
        shared = (np.frombuffer(cell.as_py(), "<u8") for cell in batch["shared"])
        yield from map(
            _ShingleSet,
            *(batch[name].to_pylist() for name in _ShingleSet._fields[:-1]),
            shared,
        )


def _find_partition_edges(
    threshold: Fraction, lane: Iterator[_ShingleSet]
) -> Iterator[tuple[int, int]]:
    sides = groupby(lane, attrgetter("visits"))
    build_rows = list(next(sides)[1])
    shingles, inverse_indices = np.unique(
        np.concatenate([row.shared for row in build_rows]), return_inverse=True
    )
    offsets = lengths_to_offsets([len(row.shared) for row in build_rows])[:-1]
    sizes = np.array([row.size for row in build_rows])
    labels = np.array([row.label for row in build_rows])
    for probe in next(sides)[1]:
        indices = np.searchsorted(shingles, probe.shared) % len(shingles)
        in_probe = np.zeros(len(shingles), bool)
        in_probe[indices[shingles[indices] == probe.shared]] = True
        overlaps = np.add.reduceat(in_probe[inverse_indices], offsets, dtype=np.int64)
        is_match = (
            overlaps * threshold.denominator
            >= (sizes + probe.size - overlaps) * threshold.numerator
        )
        matched_labels = np.unique(labels[is_match])
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
        yield from (
            (probe.label, label)
            for label in matched_labels.tolist()
            if label != probe.label
        )
