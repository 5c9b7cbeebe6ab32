"""Tests for sliding-window SimHash, the Hamming index and benchmark contamination detection."""

import numpy as np
import pytest

from tests.llm.corpus import (
    replace_random_words,
    sort_rows,
    prose,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from wagenpark.llm.decontamination import (
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_leaked_passages,
)
from wagenpark.llm.queries import benchmark_leaks
from wagenpark.llm.simhash import HammingIndex, window_fingerprints

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("sizes", [(1, 14, 255), (7, 320, 999)])
def test_window_fingerprint_is_bitwise_majority_of_word_hashes(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, 700, np.uint64) | np.uint64(
        0xFF00
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    for size, fingerprints in window_fingerprints(hashes, sizes):
        majorities = [
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(len(hashes) - size + 1)
        ]
        assert fingerprints.tolist() == [
            np.packbits(majority).view(np.uint64)[0] for majority in majorities
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(0, 2**64, 100, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 12, replace=False))
        for i in range(3000)
    ]
    probes = rng.choice(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    np.testing.assert_array_equal(
        HammingIndex(fingerprints, radius).search(probes), expected
    )


def test_flags_exactly_the_contaminated_sample_documents(spark, data_dir):
    items = [text for (text,) in read_sample_rows(data_dir, "benchmark", "text")]
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    assert sort_rows(
        benchmark_leaks(spark, data_dir).select("doc_id", "contaminated").collect()
    ) == sort_rows(expected)


def test_finds_items_of_any_length_and_offset_in_one_or_more_passes(spark):
    items = [(length, prose(length, length)) for length in (3, 9, 23, 59, 300)] + [
        (1, None),
        (2, " ?! "),
    ]
    rows = [
        (1, prose(3, 3)),
        (2, f"{prose(9, 9)} {prose(100, 50)} {prose(9, 9)}"),
        (
            3,
            f"{prose(101, 16_370)} {prose(59, 59)} {prose(102, 20_000)} {prose(300, 300)}",
        ),
        (4, "“" + prose(23, 23).upper().replace(" ", "!!\n") + "”"),
        (5, " ".join(prose(59, 59).split()[:30])),
        (6, " ".join(prose(59, 59).split()[30:])),
        (7, " ".join(reversed(prose(59, 59).split()))),
        (8, None),
        (9, ""),
        (None, prose(9, 9)),
    ]
    docs = with_clashing_columns(table(spark, rows))
    benchmark = with_clashing_columns(table(spark, items, BENCHMARK_SCHEMA))
    expected = [
        (1, 3, 0, 3),
        (2, 9, 0, 9),
        (3, 59, 16_370, 59),
        (3, 300, 36_429, 300),
        (4, 23, 0, 23),
        (None, 9, 0, 9),
    ]
    for words_per_pass in (10_000, 30):
        matches_df = find_leaked_passages(
            docs, benchmark, words_per_pass=words_per_pass
        )
        assert sort_rows(matches_df.collect()) == [
            (*passage, 1.0) for passage in expected
        ]


def test_finds_every_sample_item_when_uppercased(spark, data_dir):
    items = [
        *read_sample_rows(data_dir, "benchmark", "item_id", "text"),
        (-1, "ο δρόμος προς τη große Straße"),
    ]
    docs = table(
        spark,
        [(item_id, f"{prose(1, 9)} {text.upper()} end") for item_id, text in items],
    )
    matches_df = find_leaked_passages(
        docs, table(spark, items, BENCHMARK_SCHEMA)
    ).select("doc_id", "item_id", "similarity")
    assert sort_rows(matches_df.collect()) == sort_rows(
        (item_id, item_id, 1.0) for item_id, _ in items
    )


def test_finds_most_items_with_one_word_replaced(spark):
    items = [(item_id, prose(item_id, 45)) for item_id in range(100)]
    rows = [
        (
            item_id,
            f"{prose(-item_id - 1000, 40)} {replace_random_words(text, item_id, 1)} end",
        )
        for item_id, text in items
    ]
    matches = find_leaked_passages(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert len(matches) >= 90
    assert all(
        row.doc_id == row.item_id and 0.8 <= row.similarity < 1 for row in matches
    )


def test_shared_preamble_alone_does_not_match(spark):
    preamble = prose(0, 50)
    items = [(item_id, f"{preamble} {prose(item_id, 6)}") for item_id in range(1, 40)]
    docs = table(
        spark, [(1, f"{preamble} {prose(99, 6)}"), (2, items[4][1]), (2, items[4][1])]
    )
    report_df = contamination_report(
        docs, table(spark, items, BENCHMARK_SCHEMA), MatchConfig(radius=11)
    )
    assert sort_rows(report_df.collect()) == [
        (1, False, 0, None, None, None, None),
        *[(2, True, 1, 5, 0, 56, 1.0)] * 2,
    ]


def test_preserves_clean_rows_and_handles_empty_tables(spark):
    docs = with_clashing_columns(
        table(spark, [(1, prose(1, 20)), (2, prose(2, 20)), (3, None)])
    )
    benchmark = table(spark, [(7, prose(1, 20))], BENCHMARK_SCHEMA)
    assert sort_rows(drop_contaminated(docs, benchmark).collect()) == sort_rows(
        docs.filter("doc_id > 1").collect()
    )
    assert drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA)).count() == 3
    assert contamination_report(table(spark, []), benchmark).count() == 0
