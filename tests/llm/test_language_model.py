"""Tests for Stupid Backoff scoring against a pure-Python reference implementation."""

import random
from collections import Counter
from math import log10

import pytest

from tests.llm.corpus import (
    sort_rows,
    prose,
    read_sample_rows,
    table,
    with_clashing_columns,
    words_of,
)
from wagenpark.llm.language_model import compute_backoff_scores
from wagenpark.llm.queries import language_model_scores


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(n)), strict=False))
    return counts


def reference_scores(rows, corpus=None, order=3):
    texts = [text for _, text in rows]
    counts = ngram_counts(texts if corpus is None else corpus, order)
    text_counts = Counter(texts)
    for doc_id, text in rows:
        held_out = ngram_counts([text] * text_counts[text] * (corpus is None), order)
        words = words_of(text)
        log10_score = n_backoffs = n_unseen = 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            while len(ngram) > 1 and counts[ngram] == held_out[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            smoothing = len(ngram) == 1
            log10_score += log10(
                (counts[ngram] - held_out[ngram] + smoothing)
                / (counts[ngram[:-1]] - held_out[ngram[:-1]] + smoothing)
            )
            n_unseen += counts[ngram] == held_out[ngram]
        log10_score += n_backoffs * log10(0.4)
        yield doc_id, len(words), n_backoffs, n_unseen, log10_score, (
            10 ** (-log10_score / len(words)) if words else None
        )


def assert_scores(scored_df, expected):
    assert sort_rows(scored_df.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_applies_discount_once_per_backoff(spark):
    corpus = table(spark, [(1, "a b c"), (2, "a b d"), (3, "c d")])
    [row] = compute_backoff_scores(table(spark, [(9, "A b c d x")]), corpus).collect()
    assert (row.n_words, row.n_backoffs, row.n_unseen) == (5, 3, 1)
    assert row.log10_score == pytest.approx(
        log10(3 / 9 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2) * (0.4 * 0.4 * 1 / 9))
    )


def test_sample_scores_match_reference(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert_scores(language_model_scores(spark, small_dir), reference_scores(rows))


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_reference_with_small_bundles(spark, order):
    rng = random.Random(order)
    rows = [
        (doc_id, " ".join(rng.choices("abcDÉé", k=rng.randint(1, 30))))
        for doc_id in range(80)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, " \n\t"),
        (None, "a b c"),
        (103, prose(1, 30_000)),
        rows[0],
        rows[0],
    ]
    scored_df = compute_backoff_scores(
        with_clashing_columns(table(spark, rows)), order=order, bundle_bytes=10_000
    )
    assert_scores(scored_df, reference_scores(rows, order=order))


def test_handles_empty_tables(spark):
    empty_df = table(spark, [])
    rows = [(1, "a b"), (2, None)]
    assert compute_backoff_scores(empty_df).count() == 0
    assert_scores(
        compute_backoff_scores(table(spark, rows), empty_df),
        reference_scores(rows, corpus=[]),
    )
