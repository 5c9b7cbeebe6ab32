"""Tests for LSH forest nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from tests.llm.corpus import sort_rows, read_sample_rows, table, with_clashing_columns
from wagenpark.llm.neighbours import find_nearest_neighbours
from wagenpark.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, rows, every, k=5):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id, query_vector in zip(
        ids[ids % every == 0], unit_vectors[ids % every == 0], strict=True
    ):
        cosines = {
            vec_id: cosine
            for vec_id, cosine in zip(ids, unit_vectors @ query_vector, strict=True)
            if vec_id != query_id
        }
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == sorted(
            (row.score for row in neighbours), reverse=True
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [cosines[row.vec_id] for row in neighbours], abs=1e-12
        )
        hits += [
            row.score >= sorted(cosines.values())[-k] - 1e-12 for row in neighbours
        ]
    return np.mean(hits)


def test_meets_recall_target_on_sample_embeddings(spark, data_dir):
    rows = read_sample_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(embedding_neighbours(spark, data_dir).collect(), rows, every=50)
        >= 0.9
    )


def test_meets_recall_target_across_shards_for_clustered_and_random_vectors(spark):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(20, 32))[
        rng.integers(20, size=1500)
    ] + 0.3 * rng.normal(size=(1500, 32))
    rows = list(enumerate(np.vstack([clustered, rng.normal(size=(2500, 32))]).tolist()))
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 8 = 0"), 5, values_per_shard=40_000
    ).collect()
    assert compute_recall(neighbours, rows, every=8) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = table(
        spark,
        [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(300, 0, -1)],
        VECTORS_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (2, 200)"), 3, values_per_shard=5000
    ).drop("score")
    assert sort_rows(neighbours_df.collect()) == [
        (2, 1, 1),
        (2, 2, 3),
        (2, 3, 4),
        (200, 1, 1),
        (200, 2, 2),
        (200, 3, 3),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e-300, 0.0]),
        (2, [0.0, 1e300]),
        (2, [0.0, 1e300]),
        (3, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = with_clashing_columns(
        table(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)"), 5
    )
    assert sort_rows(neighbours_df.collect()) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df, 5).count()
        == find_nearest_neighbours(single_row_df, empty_df, 5).count()
        == 0
    )
