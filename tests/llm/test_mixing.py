"""Tests for the curriculum's per-source targets, sampled word counts and training positions."""

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    sort_rows,
    prose,
    read_sample_rows,
    table,
    with_clashing_columns,
    words_of,
)
from wagenpark.llm.mixing import build_curriculum, apply_curriculum
from wagenpark.llm.queries import source_mix
from wagenpark.llm.recipe import assign_source_schedules

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def redistribute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_valid_mixture(curriculum, rows):
    by_source = defaultdict(list)
    for row in curriculum:
        by_source[row.source].append(row)
    assert sort_rows((row.doc_id, row.size) for row in curriculum) == sort_rows(
        (doc_id, len(words_of(text))) for doc_id, text, _ in set(rows)
    )
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in redistribute_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_sample_mixture_approximates_targets_regardless_of_partitioning(
    spark, many_partitions, data_dir
):
    curriculum = source_mix(spark, data_dir).collect()
    assert_valid_mixture(
        curriculum, read_sample_rows(data_dir, "documents", "doc_id", "text", "source")
    )
    assert source_mix(many_partitions, data_dir).collect() == curriculum


def test_handles_edge_case_rows(spark):
    sources = ["b", "B", "é", "", None, "😀", "￿"]
    rows = [
        (doc_id, prose(doc_id, doc_id % 40), sources[doc_id % 11 % 7])
        for doc_id in range(300)
    ]
    rows += [
        (400, None, "blank"),
        (401, " \n", "blank"),
        (None, "a\xa0b c", "b"),
        (402, prose(1, 20_000), ""),
        rows[5],
    ]
    docs = with_clashing_columns(table(spark, rows, DOCS_SCHEMA))
    assert_valid_mixture(
        build_curriculum(docs, assign_source_schedules(docs)).collect(), rows
    )


def test_training_order_follows_cumulative_schedule_weights(many_partitions):
    rows = [
        (doc_id, "one two", ("early", "late", "steady", "unscheduled")[doc_id % 4])
        for doc_id in range(1600)
    ]
    docs = with_clashing_columns(table(many_partitions, [*rows, rows[0]], DOCS_SCHEMA))
    schedules = [
        ("early", [2.0, 0.0]),
        ("late", [None, -1.0, 4.0]),
        ("steady", [1.0]),
        ("absent", [9.0]),
    ]
    curriculum_df = build_curriculum(
        docs, table(many_partitions, schedules, SCHEDULES_SCHEMA), budget=1.125
    )
    samples = sorted(
        (position, row.source, row.doc_id)
        for row in curriculum_df.collect()
        for position in row.positions
    )
    for progress in (0.1, 0.3, 0.5, 0.75, 1.0):
        expected_fractions = {
            "early": 1 - (1 - progress) ** 2,
            "late": max(0, 2 * progress - 1) ** 2,
            "steady": progress,
        }
        for source, fraction in (*expected_fractions.items(), ("unscheduled", 0)):
            assert sum(
                position <= progress and doc_source == source
                for position, doc_source, _ in samples
            ) == pytest.approx(600 * fraction, abs=1)

    ordered_df = apply_curriculum(docs, curriculum_df)
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        doc_id for _, _, doc_id in samples
    ]


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert (
        apply_curriculum(
            docs, build_curriculum(docs, assign_source_schedules(docs))
        ).count()
        == 0
    )
