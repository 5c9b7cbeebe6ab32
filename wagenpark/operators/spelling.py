"""Cluster words at edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagenpark.operators.components import connected_components


def with_spelling_cluster(
    words_df: DataFrame, word_col: str, min_length: int
) -> DataFrame:
    """Add `cluster`, an ID shared by distinct words that are connected by a chain of single edits.

    An edit inserts, deletes or replaces one character; words shorter than `min_length` are never linked.
    Each word is expanded into single-wildcard patterns, with the wildcard replacing a character or inserted
    between two. Words share a pattern if and only if they are one edit apart, and a pattern matches at most
    one word per possible character. Linking each match to the first yields the same connected components as
    linking every pair. Words and patterns are shuffled as hashes, so shuffle size is linear rather than
    quadratic in word length.
    """
    word = F.col(word_col)
    position = F.col("place")
    replaced_length = F.col("replaced")
    pattern = F.concat_ws(
        ":",
        position,
        F.concat(
            F.left(word, position), F.substr(word, position + replaced_length + 1)
        ),
    )
    nodes_df = words_df.withColumn("node", _digest(word))
    edges_df = (
        nodes_df.filter(F.length(word) >= min_length)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length(word))))
        .withColumn("replaced", F.explode(F.lit([0, 1])))
        .filter(position + replaced_length <= F.length(word))
        .select(
            F.col("node").alias("a"),
            F.min("node").over(Window.partitionBy(_digest(pattern))).alias("b"),
        )
    )
    clustered_df = nodes_df.join(connected_components(edges_df), "node", "left")
    return clustered_df.select(
        *words_df.columns, F.coalesce("component", "node").alias("cluster")
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
