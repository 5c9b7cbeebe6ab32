"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.operators.joins import join_with_skew_split
from wagenpark.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked by the edges `(a, b)` with its `component`, identified by a representative node.

    Each iteration merges every node into its lowest-hash neighbour, unless its own hash is lowest.
    Rehashing each iteration removes a constant fraction of the nodes on average, so even a long chain converges
    in a logarithmic number of iterations. The hashes are seeded, so the labels are deterministic.
    """
    contractions = []
    for seed in count():
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        active_edges = materialize(edges.filter("a != b").select(*endpoints).distinct())
        if active_edges.isEmpty():
            break
        contractions.append(_find_min_neighbours(active_edges, seed))
        for endpoint in ("a", "b"):
            active_edges = join_with_skew_split(
                active_edges,
                contractions[-1].toDF(endpoint, f"merged_{endpoint}"),
                [endpoint],
            )
        edges = active_edges.select("merged_a", "merged_b").toDF("a", "b")

    labels = active_edges.toDF("node", "component")
    for contraction in reversed(contractions):
        joined = join_with_skew_split(
            contraction, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_nodes).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("target"))
    )
