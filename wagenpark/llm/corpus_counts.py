"""Join the n-grams of each text to their corpus-wide counts.

The plan is relational: explode texts into hashed n-grams, partition by hash, count within each partition, join the
counts back, and reduce per text. One Spark row per n-gram would shuffle many times the size of the corpus, so texts
are hash-bucketed into bundles, and each row holds all of one bundle's n-grams for one partition.

Each bundle pre-aggregates its counts, so even an n-gram that occurs in every text causes no partition skew. There
are as many partitions as bundles, so each task processes about `bundle_bytes` of text regardless of corpus size,
and needs roughly fifty times that in memory. Larger bundles shuffle less, so make them as large as executor memory
allows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.arrays import encode_varints, find_run_starts, decode_varints
from wagenpark.llm.documents import text_bytes, text_digest
from wagenpark.llm.words import TokenizedTexts, split_words

BUNDLE_BYTES = 4 << 20

# Hash bits that identify an n-gram within a partition. About one in ten million collides and shares its count.
FINGERPRINT_BITS = 44

_TEXTS_SCHEMA = "digest binary, doc_id long, copies long, text binary"
_NGRAMS_SCHEMA = "part long, bundle long, keys binary, counts binary"
_EXTERNAL_COUNTS_SCHEMA = "part long, bundle long, elsewhere binary"


class Bundle(NamedTuple):
    """A bucket of deduplicated texts: their `digest`, minimum `doc_id`, number of `copies` and tokenized words."""

    texts: pa.Table
    words: TokenizedTexts


class Ngrams(NamedTuple):
    """N-gram hashes and the weight each occurrence adds to its count."""

    keys: np.ndarray
    weights: np.ndarray


def join_corpus_counts(
    docs: DataFrame,
    explode_fn: Callable[[Bundle], list[Ngrams]],
    reduce_fn: Callable[[Bundle, list[np.ndarray]], pa.Table],
    schema: str,
    corpus: DataFrame | None = None,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Apply `reduce_fn` to each bundle of deduplicated texts and its n-gram counts, and return the resulting rows.

    `explode_fn` returns a bundle's n-grams in one or more groups, such as one per order, and `reduce_fn` receives an
    array of counts for each group. Counts are computed over `corpus`, or over `docs` if no corpus is given.
    """
    bundles, parts = _assign_bundles(docs, bundle_bytes)
    is_self_join = corpus is None
    if is_self_join:
        ngrams = _explode_bundles(bundles, explode_fn, _KeySpace(parts), counted=True)
    else:
        corpus_bundles, corpus_parts = _assign_bundles(corpus, bundle_bytes)
        parts += corpus_parts
        corpus_ngrams = _explode_bundles(
            corpus_bundles, explode_fn, _KeySpace(parts), counted=True
        )
        query_ngrams = _explode_bundles(
            bundles, explode_fn, _KeySpace(parts), counted=False
        )
        ngrams = query_ngrams.union(corpus_ngrams.withColumn("bundle", F.lit(None)))
    key_space = _KeySpace(parts)

    def join_and_reduce(texts: pa.Table, count_rows: pa.Table) -> pa.Table:
        bundle = _opened(texts)
        _, local_counts, group_indices = key_space.tally(explode_fn(bundle))
        totals = decode_varints(count_rows.sort_by("part")["elsewhere"])[0].view(
            np.int64
        )
        if is_self_join:
            totals += local_counts
        return reduce_fn(bundle, [totals[indices] for indices in group_indices])

    external_counts = ngrams.groupBy("part").applyInArrow(
        _count_partition, _EXTERNAL_COUNTS_SCHEMA
    )
    cogrouped = (
        bundles.alias("texts")
        .groupBy("bundle")
        .cogroup(external_counts.groupBy("bundle"))
    )
    return cogrouped.applyInArrow(join_and_reduce, schema)


class _KeySpace:
    """The range of hashes truncated to the required bits, split into equal-width partitions."""

    def __init__(self, parts: int) -> None:
        self.spare_bits = max(1, 64 - FINGERPRINT_BITS - parts.bit_length())
        self.width = -(-(1 << 64 - self.spare_bits) // parts)

    def tally(
        self, groups: list[Ngrams]
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the sorted distinct keys, their counts, and for each group the index of every n-gram's key."""
        keys, inverse = _unique_with_inverse(
            np.concatenate([group.keys >> self.spare_bits for group in groups])
        )
        inverse = np.split(
            inverse, np.cumsum([len(group.keys) for group in groups[:-1]], dtype=int)
        )
        counts = np.zeros(len(keys), np.int64)
        for group, indices in zip(groups, inverse, strict=True):
            np.add.at(counts, indices, group.weights)
        return keys, counts, inverse


def _assign_bundles(docs: DataFrame, bundle_bytes: int) -> tuple[DataFrame, int]:
    """Deduplicate texts and assign them to bundles by digest, so the assignment is stable across task retries."""
    num_bundles = (
        1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bundle_bytes
    )
    rows = docs.select(text_digest(), F.col("doc_id").cast("long"), text_bytes())
    bundles = (
        rows.mapInArrow(_deduplicate_and_compress_texts, _TEXTS_SCHEMA)
        .withColumn("bundle", F.pmod(F.xxhash64("digest"), F.lit(num_bundles)))
        .repartition("bundle")
        .groupBy("bundle", "digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("copies").alias("copies"),
            F.first("text").alias("text"),
        )
    )
    return bundles, num_bundles


def _deduplicate_and_compress_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, and compress the texts further than Spark's own codec would."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        rows = pa.table(
            {
                "digest": batch["digest"],
                "doc_id": batch["doc_id"],
                "row": np.arange(len(batch)),
            }
        )
        by_digest = rows.group_by("digest", use_threads=False)
        deduped = by_digest.aggregate(
            [("doc_id", "min"), ("row", "min"), ("row", "count")]
        )
        texts = [
            compressor.compress(batch["text"][row].as_buffer())
            for row in deduped["row_min"].to_pylist()
        ]
        columns = [
            deduped["digest"],
            deduped["doc_id_min"],
            deduped["row_count"],
            pa.array(texts, pa.binary()),
        ]
        yield from pa.table(
            columns, names=["digest", "doc_id", "copies", "text"]
        ).to_batches()


def _opened(rows: pa.Table) -> Bundle:
    decompress = zstandard.ZstdDecompressor().decompress
    words = split_words([decompress(text) for text in rows["text"].to_pylist()])
    return Bundle(rows.select(["digest", "doc_id", "copies"]), words)


def _explode_bundles(
    bundles: DataFrame, explode_fn: Callable, key_space: _KeySpace, counted: bool
) -> DataFrame:
    """Return one row per bundle and partition, with the sorted, delta-encoded keys and their counts."""

    def encode_bundle(texts: pa.Table) -> pa.Table:
        keys, counts = key_space.tally(explode_fn(_opened(texts)))[:2]
        part_starts = find_run_starts(keys // key_space.width)
        deltas = np.diff(keys, prepend=keys[:1])
        part_ids, deltas[part_starts] = np.divmod(keys[part_starts], key_space.width)
        offsets = np.append(part_starts, len(keys))
        return pa.table(
            {
                "part": part_ids.astype(np.int64),
                "bundle": pa.repeat(texts["bundle"][0], len(part_ids)),
                "keys": encode_varints(deltas, offsets),
                "counts": encode_varints(counts * counted, offsets),
            }
        )

    return bundles.groupBy("bundle").applyInArrow(encode_bundle, _NGRAMS_SCHEMA)


def _count_partition(rows: pa.Table) -> pa.Table:
    """Sum one partition's counts, and return for each query bundle how often its keys occur in other bundles."""
    keys, offsets = decode_varints(rows["keys"])
    np.cumsum(keys, out=keys)
    keys[offsets[1] :] -= np.repeat(keys[offsets[1:-1] - 1], np.diff(offsets[1:]))
    keys, inverse = _unique_with_inverse(keys)
    counts = decode_varints(rows["counts"])[0]
    totals = np.zeros(len(keys), np.uint64)
    np.add.at(totals, inverse, counts)
    result = rows.select(["part", "bundle"]).append_column(
        "elsewhere", encode_varints(totals[inverse] - counts, offsets)
    )
    return result.filter(pc.is_valid(result["bundle"]))


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.unique(keys, return_inverse=True)` with half the memory. Sorts `keys` in place."""
    order = np.argsort(keys)
    keys.sort()
    is_new = np.ones(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return keys[is_new], inverse
