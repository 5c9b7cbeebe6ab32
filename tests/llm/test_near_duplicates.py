"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    replace_random_words,
    sort_rows,
    prose,
    read_sample_rows,
    table,
    with_clashing_columns,
    words_of,
)
from wagenpark.llm import near_duplicates, overlaps, queries
from wagenpark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wagenpark.llm.signatures import FrequencyClasses, prefix_signatures


def brute_force_groups(rows, shingle_size=5, threshold_pct=80):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(
        (doc_id for doc_id in shingles if shingles[doc_id] and doc_id is not None), 2
    ):
        overlap = len(shingles[a] & shingles[b])
        if groups[a] is not groups[b] and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id, _ in rows
    )


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 90),
    st.sampled_from([50, 67, 80, 100]),
    st.randoms(use_true_random=True),
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    overlap, threshold_pct, rng
):
    num_unshared = overlap * 100 // threshold_pct - overlap
    shingles = np.array(
        [rng.getrandbits(64) for _ in range(overlap + num_unshared)], np.uint64
    )
    min_freq = rng.choice([2, 5, 9])
    frequencies = np.array(
        [
            rng.randint(min_freq, max_freq)
            for max_freq in [12] * overlap + [min_freq + 1] * num_unshared
        ]
    )
    split = overlap + rng.randint(0, num_unshared)
    left, right = (
        prefix_signatures(
            shingles[indices],
            frequencies[indices],
            len(indices),
            Fraction(threshold_pct, 100),
            FrequencyClasses(5, 9),
        )
        for indices in (
            [*range(split)],
            [*range(overlap), *range(split, overlap + num_unshared)],
        )
    )
    assert any(
        min(left[signature], right[signature]) >= overlap
        for signature in left.keys() & right.keys()
    )


def test_frequent_shingles_produce_only_composite_signatures():
    shingles = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    single_shingle_signatures = set((shingles >> 1).tolist())
    classes = FrequencyClasses()
    rare, frequent = (
        prefix_signatures(shingles, np.full(100, freq), 100, Fraction(4, 5), classes)
        for freq in (2, 99)
    )
    assert len(rare) == 21 and rare.keys() <= single_shingle_signatures
    assert frequent and single_shingle_signatures.isdisjoint(frequent)


def test_sample_groups_match_brute_force(spark, data_dir):
    expected = brute_force_groups(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    assert sort_rows(queries.near_duplicates(spark, data_dir).collect()) == expected


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (1, 60)])
def test_transitive_groups_and_edge_cases_match_brute_force(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 600)
    monkeypatch.setattr(overlaps, "VISITORS_PER_LANE", 7)
    rng = random.Random(size)
    vocabulary = prose(0, 40).split()
    texts = [
        replace_random_words(prose(1, 120), seed, seed % 5 + 1) for seed in range(150)
    ]
    texts += [
        " ".join(prose(2, 600).split()[start : start + 100])
        for start in range(0, 500, 9)
    ]
    texts += [
        " ".join(prose(3, 200).split()[:length])
        for length in (1, 2, 4, 5, 8, 9, 11, 30, 36, 60, 74, 92, 200)
    ]
    texts += [" ".join(rng.sample(vocabulary, rng.randint(1, 22))) for _ in range(200)]
    texts += [None, None, "", " \n", "Two Words", "two\twords", "É", "é"]
    texts += [prose(4, 30_000), replace_random_words(prose(4, 30_000), 1, 300)]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), (-5, texts[0]), (None, prose(1, 120))]
    docs = with_clashing_columns(table(spark, rows))
    groups_df = near_duplicate_groups(
        docs, size, percent / 100, FrequencyClasses(4, 40), bundle_bytes=50_000
    )
    assert sort_rows(groups_df.collect()) == brute_force_groups(rows, size, percent)


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    probe_counts = []

    def verified_links_spy(shingle_sets, index_df, probe_df, threshold):
        probe_counts.append(probe_df.count())
        return overlaps.verified_links(shingle_sets, index_df, probe_df, threshold)

    monkeypatch.setattr(near_duplicates, "verified_links", verified_links_spy)
    rows = [
        (seed, replace_random_words(prose(1, 150), seed, seed % 4))
        for seed in range(2000)
    ] + [(5000, prose(2, 150))]
    deduplicated_df = drop_near_duplicates(with_clashing_columns(table(spark, rows)))
    assert sort_rows(deduplicated_df.select("doc_id", "size").collect()) == [
        (0, "extra"),
        (5000, "extra"),
    ]
    assert sum(probe_counts) < 2000


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_rejects_unsupported_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(table(spark, []), threshold=0.3)
