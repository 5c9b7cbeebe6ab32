"""Tests for repeated line removal against a Python reference, and for the line index lifecycle."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    sort_rows,
    prose,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from wagenpark.llm.queries import repeated_lines
from wagenpark.llm.repeated_lines import (
    LineIndex,
    line_hashes,
    remove_repeated_lines,
    remove_lines,
)

NOTICE = "All rights are reserved here."


def reference_remove_repeated_lines(rows, min_documents=3):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 20 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    removals = {
        line: ids - {max(ids)}
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_id not in removals.get(normalize(line), ())
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def add_notice(spark, index, batch_id, *doc_ids):
    hashes_df = line_hashes(
        table(spark, [(doc_id, f"{NOTICE}\n{prose(doc_id, 9)}") for doc_id in doc_ids])
    )
    return sorted(row.doc_id for row in index.add(batch_id, hashes_df).collect())


def test_repeated_lines_matches_reference_on_sample_documents(spark, data_dir):
    cleaned_rows = reference_remove_repeated_lines(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, num_lines, num_removed, sha256(text.encode()).hexdigest())
        for doc_id, text, num_lines, num_removed in cleaned_rows
    ]
    assert sort_rows(repeated_lines(spark, data_dir).collect()) == sort_rows(expected)


@pytest.mark.parametrize(("min_documents", "batches"), [(3, 1), (4, 4)])
def test_edge_cases_match_reference_regardless_of_batch_count(
    spark, min_documents, batches
):
    rng = random.Random(batches)
    lines = [prose(seed, 6) for seed in range(40)]
    lines += [
        "",
        "😀" * 19,
        "😀" * 20,
        f" {'x' * 19}\r",
        NOTICE,
        f"\t{NOTICE.upper()}\r",
        "É" * 20,
        "é" * 20,
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 7))))
        for doc_id in range(-5, 50)
    ]
    rows += [
        (60, None),
        (61, ""),
        (None, "\n".join(lines)),
        (-9, "\n".join(lines * 500)),
        rows[0],
        rows[0],
    ]
    cleaned_df = remove_repeated_lines(
        with_clashing_columns(table(spark, rows)), 20, min_documents, batches
    )
    assert sort_rows(cleaned_df.collect()) == sort_rows(
        reference_remove_repeated_lines(rows, min_documents)
    )


def test_removes_many_lines_from_large_document(spark):
    lines = [f"line number {number} of a very long text" for number in range(150_000)]
    removals_df = line_hashes(table(spark, [(1, "\n".join(lines[1::3] + lines[2::3]))]))
    cleaned_df = remove_lines(table(spark, [(1, "\n".join(lines))]), removals_df)
    assert cleaned_df.collect() == [(1, "\n".join(lines[::3]), 150_000, 100_000)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, []), batches=2).count() == 0


def test_index_deduplicates_across_batches_and_recovers_from_interrupted_commit(
    spark, tmp_path, stop_at_commit
):
    def open_index():
        return LineIndex(spark, str(tmp_path), runs_per_level=2)

    assert add_notice(spark, open_index(), "first", 5, 7) == []
    stop_at_commit(tmp_path.name)
    with pytest.raises(InterruptedError):
        add_notice(spark, open_index(), "second", 6)
    assert add_notice(spark, open_index(), "second", 6) == [5, 6]
    assert add_notice(spark, open_index(), "second", 6) == [5, 6]
    assert add_notice(spark, open_index(), "third", 9) == [7]
    assert add_notice(spark, open_index(), "fourth", 1) == [1]

    assert [len(runs) for runs in open_index().levels] == [0, 0, 1]
    buckets = [
        pq.read_table(file).to_pydict()
        for file in (tmp_path / open_index().levels[2][0]).glob("*.parquet")
    ]
    assert all(bucket["line_hash"] == sorted(bucket["line_hash"]) for bucket in buckets)
    assert sorted(doc_id for bucket in buckets for doc_id in bucket["doc_id"]) == [
        1,
        5,
        6,
        7,
        9,
        9,
    ]
    with pytest.raises(ValueError, match="min_documents"):
        LineIndex(spark, str(tmp_path), min_documents=2)
