"""Tests for the compression classifier's held-out accuracy. The low-quality text generated here is test-only data."""

from zlib import crc32

import numpy as np
import pytest

from tests.conftest import sample_folder
from tests.llm.corpus import prose, read_sample_rows, table, with_clashing_columns
from wagenpark.llm.quality import (
    QUALITY_THRESHOLD,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from wagenpark.llm.queries import quality_scores
from wagenpark.llm.recipe import read_corpus_table, read_training_labels

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, (junk, prose)[doc_id % 2](doc_id, 150)) for doc_id in range(200)
    ] + [(200, None), (None, "no id")]
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    docs, labels_df = (
        with_clashing_columns(df)
        for df in (table(spark, rows), table(spark, labels, LABELS_SCHEMA))
    )
    return fit_quality_model(docs, labels_df, sample_documents=150, sample_pieces=100)


def test_scores_all_sample_documents_and_is_calibrated_on_holdout(spark, data_dir):
    scored_by_id = {
        row.doc_id: row for row in quality_scores(spark, data_dir).collect()
    }
    assert scored_by_id.keys() == {
        doc_id for (doc_id,) in read_sample_rows(data_dir, "documents", "doc_id")
    }
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_by_id.values()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_by_id.values())
    assert not any(
        scored_by_id[row.doc_id].held_out
        for row in read_training_labels(spark, data_dir).collect()
    )

    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                (scored_by_id[doc_id].score - label) ** 2
                for doc_id, label in labels
                if scored_by_id[doc_id].held_out
            ]
        )
        < 0.03
    )


def test_small_training_set_meets_per_class_recall_on_unseen_text(spark, data_dir):
    # Evaluate on a larger sample: the training sample holds out only a dozen low-quality texts, too few to estimate recall.
    train_df = read_corpus_table(spark, data_dir, "documents")
    docs, labels_df = (
        read_corpus_table(spark, sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    test_df = docs.join(labels_df, "doc_id").join(train_df, "text", "left_anti")
    scored_df = score_quality(
        test_df, fit_quality_model(train_df, read_training_labels(spark, data_dir))
    )
    scores, labels = np.array(scored_df.select("score", "quality").collect()).T
    assert (
        np.mean(scores[labels == 0] < QUALITY_THRESHOLD) >= 0.85
        and np.mean(scores[labels == 1] >= QUALITY_THRESHOLD) >= 0.99
    )


def test_score_uses_full_text_and_ignores_other_columns(spark, model):
    texts = [
        prose(-1, 80),
        junk(-2, 80),
        f"{prose(-3, 500)} {junk(-4, 30_000)}",
        None,
        "",
        prose(-1, 80),
    ]
    docs = with_clashing_columns(
        table(spark, [*enumerate(texts[:-1]), (None, texts[-1])])
    )
    scores = {row.doc_id: row.score for row in score_quality(docs, model).collect()}
    assert scores[0] == scores[None] > 0.9
    assert max(scores[1], scores[2]) < 0.1
    assert 0 <= scores[3] == scores[4] <= 1
    assert (
        drop_low_quality(docs.filter("doc_id < 3"), model).collect()
        == docs.filter("doc_id = 0").collect()
    )
    assert score_quality(table(spark, []), model).collect() == []


def test_compression_udf_runs_once_when_score_is_reused(spark, model, capsys):
    score_quality(table(spark, [(1, "a")]), model).selectExpr(
        "score", "score > 0.3"
    ).explain()
    assert capsys.readouterr().out.count("compressed_shares(") == 1


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 0)], 0.25)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs = table(spark, [(1, prose(1, 50)), (2, junk(2, 50)), (3, None)])
    scored_df = score_quality(
        docs, fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [expected] * 3, abs=1e-4
    )
