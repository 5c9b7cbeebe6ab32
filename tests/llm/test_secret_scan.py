"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, read_sample_rows, table, with_clashing_columns
from wagenpark.llm.queries import secret_spans
from wagenpark.llm.secret_scan import find_secrets, redacted_text, window_entropies

RANDOM_TOKEN = "q7Zp3LmX9vKc2RtB8nWd5YhJ4gFs6AeU"
HEX = "9f86d081884c7d659a2feaa0c55ad015"

CASES = {
    None: [],
    "": [],
    '😀 PassWD\' : "hunter22"': [("assign", "hunter22")],
    "token=short api_key=abcdef apikey:\tabcdef": [("assign", "abcdef")],
    "token: token: swallowed": [],
    "toKen=abcdef ſecret=abcdef": [],
    f'token = "{HEX}"': [("assign", HEX), ("hex", HEX), ("entropy_hex", HEX)],
    f"{'AKIA' + 'A' * 16} {'AKIA' + 'A' * 15}": [("access", "AKIA" + "A" * 16)],
    f"{'a' * 23} {'a' * 24}": [("hex", "a" * 24)],
    f"see {HEX.upper()}.": [("entropy_hex", HEX.upper())],
    f"{'Z' * 200}{RANDOM_TOKEN}": [("entropy_base64", "Z" * 200 + RANDOM_TOKEN)],
    f"{prose(1, 30_000)} {RANDOM_TOKEN}": [("entropy_base64", RANDOM_TOKEN)],
    f"commit {HEX}": [("hex", HEX)],
    f"data:image/png;base64,{RANDOM_TOKEN} {RANDOM_TOKEN}EXAMPLE sha384-{RANDOM_TOKEN}": [],
    "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a QuickBrownFoxJumpsOverLazyDog /usr/lib64/jvm/Build-2024/quick_fox": [],
}


@settings(deadline=None)
@given(st.text("abcdeé", max_size=60), st.integers(1, 24))
def test_incremental_entropies_match_full_recomputation(text, window_size):
    window_counts = [
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(
            count / window_size * log2(count / window_size) for count in counts.values()
        )
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-8
    )


def test_applies_pattern_entropy_and_allowlist_rules(spark):
    scanned_rows = find_secrets(
        with_clashing_columns(table(spark, [(None, text) for text in CASES] * 2))
    ).collect()
    assert len(scanned_rows) == 2 * len(CASES)
    for row in scanned_rows:
        assert [
            (kind, row.text[start:end]) for kind, start, end in row.secrets
        ] == CASES[row.text]


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(0)
    alphabets = (
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    )
    keys = [
        (0, "".join(rng.choices(alphabet, k=40)))
        for alphabet in alphabets
        for _ in range(200)
    ]
    assert find_secrets(table(spark, keys)).filter(
        "size(secrets) > 0"
    ).count() >= 0.98 * len(keys)


def test_redacts_overlapping_spans_once(spark):
    docs_df = table(
        spark,
        [
            (1, f"😀 token={HEX}x and {RANDOM_TOKEN} end"),
            (2, "clean"),
            (3, None),
            (4, HEX),
        ],
    )
    redacted_rows = (
        find_secrets(docs_df).orderBy("doc_id").select(redacted_text("*")).collect()
    )
    assert [text for (text,) in redacted_rows] == [
        "😀 token=* and * end",
        "clean",
        None,
        "*",
    ]


def test_redacts_document_with_many_secrets(spark):
    # These credentials are fake.
    docs_df = table(
        spark, [(1, "".join(f"é token=madeup{number}\n" for number in range(100_000)))]
    )
    assert (
        find_secrets(docs_df).select(redacted_text("*")).first()[0]
        == "é token=*\n" * 100_000
    )


def test_secret_spans_match_reference_regexes_on_sample_documents(spark, data_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows_by_doc_id = {
        row.doc_id: row for row in secret_spans(spark, data_dir).collect()
    }
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in patterns
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        expected_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        counts, row = Counter(kind for kind, _, _ in spans), rows_by_doc_id.pop(doc_id)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            expected_spans
        ) == bool(row.spans)
    assert not rows_by_doc_id


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    texts = ['😀 PassWD\' : "hunter22"', "password=short", f"token={'a' * 24}"]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:21", "", "assign:0:30,hex:6:30"]
    assert [row.spans for row in rows] == expected
    assert [row.base_sha256 for row in rows] == [
        sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(table(spark, [])).collect() == []
