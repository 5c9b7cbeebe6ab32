"""Detect benchmark contamination at any position in documents of any length."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from math import log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.documents import slice_batches, valid_text, exclude_doc_ids
from wagenpark.llm.prefix_sums import with_prefix_sums
from wagenpark.llm.simhash import HammingIndex, window_fingerprints
from wagenpark.llm.words import SPLIT_AT_PUNCTUATION, TokenizedTexts, split_words
from wagenpark.sources.tables import create_small_dataframe
from wagenpark.storage.scratch import materialize

WORDS_PER_PASS = 500_000

_TEXT_BYTES_PER_BATCH = 1 << 20
_WINDOWS_PER_BATCH = 1 << 14

# Non-ASCII spaces, quotation marks, dashes and other punctuation.
_OTHER_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"

# Lowercase letters that do not round-trip through uppercase.
_CASE_FOLDS = {"ß": "ss", "ς": "σ"}

_PASSAGES_SCHEMA = (
    "doc_id long, item_id long, first_word long, n_words long, similarity double"
)


class MatchConfig(NamedTuple):
    """Match criteria: candidates lie within Hamming distance `radius`, and must reach `threshold` shingle similarity."""

    radius: int = 7
    shingle_words: int = 5
    threshold: float = 0.8


def find_leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    words_per_pass: int = WORDS_PER_PASS,
) -> DataFrame:
    """Return each document's best-matching passage for each item of `benchmark` (`item_id`, `text`) it contains.

    Text is case-folded and split into words at whitespace or punctuation. A window of about each item's length slides
    over the whole text, one word at a time, and every window whose SimHash is within the radius of the item's is a
    candidate. A candidate matches if the IDF-weighted cosine similarity between its shingles and the item's reaches
    the threshold. A verbatim copy is always found; an edited copy only if it stays within the radius.

    The documents are never shuffled. The index is sent to every task, so its size is capped: a benchmark of more than
    `words_per_pass` words is searched in several passes, with the same result.

    The output columns are `doc_id`, `item_id`, `first_word` (zero-based), `n_words` and `similarity`. Ties go to the
    earliest passage. Texts and items that are null or have no words match nothing, and an item shorter than a shingle
    must match in full. Null ids are passed through, and duplicate rows in either input produce duplicate passages.
    Other columns are ignored. If either input is empty, so is the result.
    """
    if config.radius < 0 or config.shingle_words < 1 or not 0 < config.threshold <= 1:
        raise ValueError(f"nothing can be matched by {config}")
    items = _assign_items_to_passes(benchmark, config.shingle_words, words_per_pass)
    item_count, pass_ids = items.agg(F.count("*"), F.collect_set("pass")).first()
    shingles = items.select("pass", F.explode("shingles").alias("shingle"))
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    texts = docs.select(F.col("doc_id").cast("long"), valid_text())

    results = [create_small_dataframe(docs.sparkSession, _PASSAGES_SCHEMA)]
    for pass_id in pass_ids:
        in_pass = F.col("pass") == pass_id
        shingle_counts = shared_shingles.join(
            shingles.filter(in_pass), "shingle", "left_semi"
        )
        index = _ItemIndex(
            items.filter(in_pass).toArrow(),
            shingle_counts.toArrow(),
            item_count,
            config,
        )
        results.append(
            materialize(
                texts.mapInArrow(partial(_search_batches, index), _PASSAGES_SCHEMA)
            )
        )
    return reduce(DataFrame.union, results)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each input row's `doc_id`, `contaminated` flag, `n_items` and best match from `find_leaked_passages`.

    The match columns are null for clean documents, and ties go to the smallest item id. Rows with the same id share
    their passages, and a row with a null id has none.
    """
    best_match = F.min(
        F.struct(-F.col("similarity"), "item_id", "first_word", "n_words", "similarity")
    ).alias("best")
    passages = find_leaked_passages(docs, benchmark, config)
    matches_by_doc = passages.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n"), best_match
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            *(
                f"best.{name}"
                for name in ("item_id", "first_word", "n_words", "similarity")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose id has a match in `find_leaked_passages`. All columns and rows with a null id are kept."""
    return exclude_doc_ids(docs, find_leaked_passages(docs, benchmark, config))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    for letter, folded in _CASE_FOLDS.items():
        normalized = pc.replace_substring_regex(normalized, letter, folded)
    return split_words(
        normalized.cast(pa.large_binary()).to_pylist(), SPLIT_AT_PUNCTUATION
    )


def _assign_items_to_passes(
    benchmark: DataFrame, shingle_words: int, words_per_pass: int
) -> DataFrame:
    """Return the hashed `words` and `shingles` of each non-empty item, and the search `pass` it is assigned to."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            words = _tokenize(batch["text"])
            hashes = {
                "words": np.split(words.hashes, words.bounds[1:-1]),
                "shingles": words.shingle_sets(shingle_words),
            }
            signed_hashes = {
                name: pa.array([row.view(np.int64) for row in rows])
                for name, rows in hashes.items()
            }
            yield pa.record_batch({"item_id": batch["item_id"]} | signed_hashes)

    texts = benchmark.select(F.col("item_id").cast("long"), valid_text())
    items = texts.mapInArrow(
        hash_items, "item_id long, words array<long>, shingles array<long>"
    )
    with_offsets = with_prefix_sums(
        items.withColumn("size", F.size("words")).filter("size > 0"),
        ["item_id", "words"],
    )
    return materialize(
        with_offsets.withColumn("pass", F.expr(f"size_before DIV {words_per_pass}"))
    )


class _ItemIndex:
    """SimHash index of benchmark items by window size, with the shingles and weights needed to verify candidates."""

    def __init__(
        self,
        items: pa.Table,
        shared_shingles: pa.Table,
        item_count: int,
        config: MatchConfig,
    ) -> None:
        self.ids = items["item_id"].to_pylist()
        self._matching = config
        self._words, self._shingles = (
            [row.values.to_numpy().view(np.uint64) for row in items[name]]
            for name in ("words", "shingles")
        )
        self._rare_weight = log1p(item_count) ** 2
        weights = np.log1p(item_count / shared_shingles["count"].to_numpy()) ** 2
        shingles = shared_shingles["shingle"].to_numpy().view(np.uint64)
        self._weights = dict(zip(shingles.tolist(), weights.tolist(), strict=True))

        windows_by_size = defaultdict(list)
        for item_idx, words in enumerate(self._words):
            size, simhashes = next(
                window_fingerprints(words, [_window_size(len(words))])
            )
            windows_by_size[size].append(
                (
                    simhashes,
                    np.full(len(simhashes), item_idx),
                    np.arange(len(simhashes)),
                )
            )
        self._by_size = {}
        for size, windows in windows_by_size.items():
            simhashes, item_indices, offsets = map(
                np.concatenate, zip(*windows, strict=True)
            )
            self._by_size[size] = (
                HammingIndex(simhashes, config.radius),
                item_indices,
                offsets,
            )

    def passages(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text index, item index, first word, length, similarity) for the best passage per text and item."""
        best_matches = {}
        ngrams = words.ngrams(self._matching.shingle_words)
        for text_idx, item_idx, item_start in self._candidates(words):
            start = max(item_start, words.bounds[text_idx])
            end = min(
                item_start + len(self._words[item_idx]), words.bounds[text_idx + 1]
            )
            shingles = ngrams[start + self._matching.shingle_words - 1 : end]
            if not len(shingles):
                [shingles] = TokenizedTexts(
                    words.hashes[start:end], np.array([0, end - start])
                ).shingle_sets(end - start)
            passage = (
                self._similarity(
                    set(shingles.tolist()), set(self._shingles[item_idx].tolist())
                ),
                -start,
                end,
            )
            if passage[0] >= self._matching.threshold:
                best_matches[text_idx, item_idx] = max(
                    passage, best_matches.get((text_idx, item_idx), passage)
                )
        for (text_idx, item_idx), (similarity, neg_start, end) in best_matches.items():
            yield text_idx, item_idx, -neg_start - words.bounds[
                text_idx
            ], end + neg_start, similarity

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word offset where the item would start) for windows within the radius."""
        for chunk_start in range(0, len(words.hashes), _WINDOWS_PER_BATCH):
            chunk = words.hashes[
                chunk_start : chunk_start + _WINDOWS_PER_BATCH + max(self._by_size) - 1
            ]
            hits = set()
            for size, simhashes in window_fingerprints(chunk, self._by_size):
                index, item_indices, offsets = self._by_size[size]
                windows, entries = index.search(simhashes[:_WINDOWS_PER_BATCH])
                starts = chunk_start + windows
                text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
                candidates = np.column_stack(
                    [text_indices, item_indices[entries], starts - offsets[entries]]
                )
                hits.update(
                    map(
                        tuple,
                        candidates[
                            starts + size <= words.bounds[text_indices + 1]
                        ].tolist(),
                    )
                )
            yield from sorted(hits)

    def _similarity(self, left: set[int], right: set[int]) -> float:
        def squared_norm(shingles: set[int]) -> float:
            return sum(
                self._weights.get(shingle, self._rare_weight) for shingle in shingles
            )

        dot_product = squared_norm(left & right)
        return (
            round(dot_product / (squared_norm(left) * squared_norm(right)) ** 0.5, 12)
            if dot_product
            else 0.0
        )


def _window_size(item_words: int) -> int:
    """Round a length down to three significant bits (by under 20%), so that a few window sizes cover all items.

    Each item is indexed by all of its windows of that size, so exact copies still have windows at distance 0.
    """
    dropped_bits = max(0, item_words.bit_length() - 3)
    return item_words >> dropped_bits << dropped_bits


def _search_batches(
    index: _ItemIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        if passages := list(index.passages(_tokenize(batch["text"]))):
            text_indices, item_indices, first_words, lengths, similarities = zip(
                *passages, strict=True
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(list(text_indices)),
                    "item_id": pa.array(
                        [index.ids[item_idx] for item_idx in item_indices], pa.int64()
                    ),
                    "first_word": pa.array(first_words, pa.int64()),
                    "n_words": pa.array(lengths, pa.int64()),
                    "similarity": pa.array(similarities, pa.float64()),
                }
            )
