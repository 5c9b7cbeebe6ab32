"""Score documents with a stupid-backoff language model (Brants et al., EMNLP 2007)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.arrays import GOLDEN_RATIO
from wagenpark.llm.corpus_counts import BUNDLE_BYTES, Bundle, Ngrams, join_corpus_counts
from wagenpark.llm.documents import text_digest
from wagenpark.operators.joins import sort_merge_join

_SCORES_SCHEMA = (
    "digest binary, n_words long, n_backoffs long, n_unseen long, log10_score double"
)


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Score the full text of each document using n-gram counts over all of `corpus`.

    A word's score is count(context, word) / count(context) for the longest context, of up to `order - 1` preceding
    words, that it follows in the corpus, multiplied by `discount` for each backoff to a shorter context. The unigram
    score is smoothed to (count + 1) / (words in the corpus + 1), so unseen words also get a score. Text is split at
    ASCII whitespace, and A to Z are lowercased.

    If `corpus` is omitted, each text is scored leave-one-out against the other texts in `docs`. Its own n-grams and
    those of its exact duplicates are excluded, because otherwise no n-gram would ever be unseen.

    Returns one row per input row, including duplicates and null ids, with `doc_id`, `n_words`, `n_backoffs` (backoff
    steps), `n_unseen` (out-of-vocabulary words), `log10_score` (summed over the words) and `perplexity`. A null or
    blank text has no words, score 0 and null perplexity. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")
    explode_fn = partial(_extract_ngrams, order)
    reduce_fn = partial(_aggregate_scores, discount, corpus is None)
    scores = join_corpus_counts(
        docs, explode_fn, reduce_fn, _SCORES_SCHEMA, corpus, bundle_bytes
    )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    scored_docs = sort_merge_join(
        docs.select("doc_id", text_digest()), scores, "digest"
    )
    return scored_docs.drop("digest").withColumn("perplexity", perplexity)


def _extract_ngrams(order: int, bundle: Bundle) -> list[Ngrams]:
    """Return the n-grams grouped by size. The 0-gram occurs at every word, so its count is the corpus word count."""
    copies = bundle.texts["copies"].to_numpy()[bundle.words.owners()]
    positions = bundle.words.places()
    ngrams = [Ngrams(np.zeros(1, np.uint64), copies.sum(keepdims=True))]
    for size in range(1, order + 1):
        is_complete = positions >= size - 1
        ngrams.append(
            Ngrams(bundle.words.ngrams(size)[is_complete], copies[is_complete])
        )
    return ngrams


def _aggregate_scores(
    discount: float, leave_own_out: bool, bundle: Bundle, counts: list[np.ndarray]
) -> pa.Table:
    text_indices = bundle.words.owners()
    positions = bundle.words.places()
    lengths = np.diff(bundle.words.bounds)
    excluded_copies = bundle.texts["copies"].to_numpy() * leave_own_out

    def get_adjusted_counts(size: int) -> np.ndarray:
        raw_counts = np.zeros(len(positions))
        raw_counts[positions >= size - 1] = counts[size]
        # Most n-grams occur once, in their own text only. Count within-text repeats just for the rest.
        recurring = np.flatnonzero(raw_counts > excluded_copies[text_indices])
        recurring_texts = text_indices[recurring]
        adjusted_counts = np.zeros(len(positions))
        text_ngram_keys = (
            bundle.words.ngrams(size)[recurring]
            + recurring_texts.astype(np.uint64) * GOLDEN_RATIO
        )
        _, inverse, repeats = np.unique(
            text_ngram_keys, return_inverse=True, return_counts=True
        )
        adjusted_counts[recurring] = (
            raw_counts[recurring] - repeats[inverse] * excluded_copies[recurring_texts]
        )
        return adjusted_counts

    ngram_counts = get_adjusted_counts(1)
    is_unseen = ngram_counts == 0
    backoffs = np.zeros(len(positions), np.int32)
    scores = (ngram_counts + 1) / (counts[0] - lengths * excluded_copies + 1)[
        text_indices
    ]
    for size in range(2, len(counts)):
        context_counts = np.roll(ngram_counts, 1)
        ngram_counts = get_adjusted_counts(size)
        in_corpus = (ngram_counts > 0) & (context_counts > 0)
        np.divide(ngram_counts, context_counts, out=scores, where=in_corpus)
        backoffs = np.where(in_corpus, 0, backoffs + (positions >= size - 1))

    def sum_per_text(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(text_indices, values, len(lengths)).astype(dtype)

    return pa.table(
        {
            "digest": bundle.texts["digest"],
            "n_words": lengths,
            "n_backoffs": sum_per_text(backoffs, np.int64),
            "n_unseen": sum_per_text(is_unseen, np.int64),
            "log10_score": sum_per_text(
                np.log10(scores) + backoffs * np.log10(discount), np.float64
            ),
        }
    )
