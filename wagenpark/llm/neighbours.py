"""Approximate nearest neighbours by cosine, in a hash-prefix forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree gives a vector a long string of random-hyperplane bits and is a sorted array of these strings. A query
descends in every tree to its longest matching prefix, and then all trees ascend together, a bit at a time, taking
in the vectors under the shorter prefix. As in PUFFINN (Aumüller et al., ESA 2019) the ascent ends when a vector as
near as the k-th found would have been met with probability `recall`. So recall holds for any data and size, and
only the work depends on how far the nearest vectors stand out from the rest.

The vectors are dealt by id into shards of bounded size, so copies of one vector make no task hot, and blocks of
queries visit every shard. A first visit only descends. Its k-th best over all shards then tells the second how far
to ascend, which lets the shards that hold nothing near a query stop early.
"""

from collections.abc import Iterator
from math import acos, ceil, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.llm.arrays import concat_ranges
from wagenpark.storage.scratch import materialize

VALUES_PER_SHARD = 1 << 21

_HASH_BITS = 48
_NEIGHBOUR_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


class ForestSettings(NamedTuple):
    """More `trees` take more memory and leave fewer candidates. `recall` is the least chance to find a neighbour."""

    trees: int = 64
    recall: float = 0.95
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Give each query's `k` nearest vectors found, as `query_id`, `rank` from 1, `vec_id` and the exact cosine `score`.

    Both tables have `vec_id` and `embedding`; other columns are ignored. Every vector is indexed. A query never finds
    the vector with its own id, nor one of another length, and with fewer than `k` candidates it gets them all. Ties
    go to the smaller id. Rows take no part if their id or vector is null, or the vector is zero or has a null or
    non-finite component. Of several vectors under one id the greatest counts. An empty table gives no rows.
    """
    if (
        k < 1
        or not 0 < settings.recall < 1
        or not 0 < settings.trees < 1 << 63 - _HASH_BITS
    ):
        raise ValueError(f"cannot search for {k} neighbours with {settings}")
    vectors, queries = _prepare_vectors(vectors), _prepare_vectors(queries)
    shards, blocks = (
        _partition_count(rows, settings.trees, values_per_shard)
        for rows in (vectors, queries)
    )

    def visit(asking: DataFrame, recall: float) -> DataFrame:
        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return _NEIGHBOUR_SCHEMA.empty_table()
            return _LSHForest(shard, settings).search(block, k, recall)

        indexed = vectors.select(
            "*",
            _hash_partition_id(shards).alias("shard"),
            _explode_partition_ids(blocks).alias("block"),
        )
        visiting = asking.select(
            "*",
            _explode_partition_ids(shards).alias("shard"),
            _hash_partition_id(blocks).alias("block"),
        )
        cell = "shard", "block", "dimensions"
        both = indexed.groupBy(*cell).cogroup(visiting.groupBy(*cell))
        return both.applyInArrow(search, "query_id long, vec_id long, score double")

    def nearest(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )

    descended = materialize(
        nearest(visit(queries.withColumn("floor", F.lit(-1.0)), recall=0.0))
    )
    floors = (
        descended.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    ascended = visit(
        queries.join(floors, "vec_id", "left").fillna(-1.0, "floor"), settings.recall
    )
    return nearest(
        ascended.union(descended.drop("rank")).dropDuplicates(["query_id", "vec_id"])
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    usable = rows.filter(
        F.col("vec_id").isNotNull()
        & finite
        & F.exists(vector, lambda value: value != 0)
    )
    distinct = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return materialize(distinct.withColumn("dimensions", F.size("embedding")))


def _partition_count(rows: DataFrame, trees: int, values_per_piece: int) -> int:
    """Count the pieces that keep each within so many values, be they components or hash strings."""
    return max(
        1,
        ceil(
            (rows.agg(F.sum(F.col("dimensions") + trees)).first()[0] or 0)
            / values_per_piece
        ),
    )


def _hash_partition_id(pieces: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(pieces)).cast("int")


def _explode_partition_ids(pieces: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))


def _build_embedding_matrices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Give the vectors for exact scores, and their directions in single precision for hashing and screening.

    Scaling by powers of two is exact, and keeps the squares within range.
    """
    vectors = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )


class _LSHForest:
    """The trees over one shard. With a tree's number in front of its strings, they make up one sorted array."""

    def __init__(self, shard: pa.Table, settings: ForestSettings) -> None:
        self._ids = shard["vec_id"].to_numpy()
        self._trees = settings.trees
        self._vectors, self._units = _build_embedding_matrices(shard)
        shape = settings.trees, self._units.shape[1], _HASH_BITS
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        strings = self._hash_strings(self._units).ravel()
        order = np.argsort(strings)
        self._strings = strings[order]
        self._rows = order // settings.trees

    def search(self, block: pa.Table, k: int, recall: float) -> pa.Table:
        """Give up to `k` neighbours of each query, whose `floor` is a score that `k` vectors are known to reach."""
        vectors, units = _build_embedding_matrices(block)
        queries = (
            block["vec_id"].to_pylist(),
            block["floor"].to_pylist(),
            vectors,
            units,
            self._hash_strings(units),
        )
        rounding = (units.shape[1] + 2) * float(np.finfo(np.float32).eps)
        found = []
        for query_id, floor, vector, unit, strings in zip(*queries, strict=True):
            best, met = [], self._ids == query_id
            for depth, rows in self._ascent(strings):
                rows = rows[~met[rows]]
                met[rows] = True
                near = rows[self._units.take(rows, axis=0) @ unit >= floor - rounding]
                if len(near):
                    best = sorted([*best, *self._best_of(np.unique(near), vector, k)])[
                        :k
                    ]
                    floor = max(floor, -best[-1][0]) if len(best) == k else floor
                if floor > -1 and self._chance_to_meet(floor, depth) >= recall:
                    break
            found += [(query_id, vec_id, -distance) for distance, vec_id in best]
        return (
            pa.table(list(zip(*found, strict=True)), schema=_NEIGHBOUR_SCHEMA)
            if found
            else _NEIGHBOUR_SCHEMA.empty_table()
        )

    def _best_of(
        self, rows: np.ndarray, vector: np.ndarray, k: int
    ) -> Iterator[tuple[float, int]]:
        """Give the negated exact cosine and the id of the `k` nearest of some rows."""
        others = self._vectors[rows]
        lengths = np.sqrt((others * others).sum(axis=1)) * np.sqrt(
            (vector * vector).sum()
        )
        distances = -(others * vector).sum(axis=1) / lengths
        ids = self._ids[rows]
        top = np.lexsort((ids, distances))[:k]
        return zip(distances[top].tolist(), ids[top].tolist(), strict=True)

    def _hash_strings(self, units: np.ndarray) -> np.ndarray:
        strings = np.zeros((len(units), self._trees, 8), np.uint8)
        for tree, planes in enumerate(self._planes):
            strings[:, tree, : _HASH_BITS // 8] = np.packbits(
                units @ planes > 0
            ).reshape(len(units), -1)
        return strings.view("<i8")[:, :, 0] | np.arange(self._trees) << _HASH_BITS

    def _ascent(self, strings: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Climb from the longest prefix that any tree matches to the roots, skipping the depths that add nothing.

        Each step gives the least depth that is now covered in all trees, and the rows that it has added.
        """

        def bits_to_next_string() -> int:
            outside = self._strings.take([starts - 1, ends], mode="clip")
            return min(int((outside ^ strings).min()).bit_length(), _HASH_BITS + 1)

        starts = ends = np.searchsorted(self._strings, strings)
        free_bits = bits_to_next_string()
        while free_bits <= _HASH_BITS:
            lowest = strings >> free_bits << free_bits
            wider_starts, wider_ends = np.searchsorted(
                self._strings, [lowest, lowest + (1 << free_bits)]
            )
            added = concat_ranges(
                np.append(wider_starts, ends),
                np.append(starts - wider_starts, wider_ends - ends),
            )
            starts, ends = wider_starts, wider_ends
            free_bits = max(free_bits + 1, bits_to_next_string())
            yield _HASH_BITS + 1 - free_bits, self._rows[added]

    def _chance_to_meet(self, cosine: float, depth: int) -> float:
        same_bit = 1 - acos(min(cosine, 1.0)) / pi
        return 1 - (1 - same_bit**depth) ** self._trees
