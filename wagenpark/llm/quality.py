"""A quality classifier that compares how well a text compresses with dictionaries trained on good and on bad text."""

from collections.abc import Iterator
from math import tanh
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.documents import text_bytes
from wagenpark.storage.scratch import materialized

SAMPLE_DOCUMENTS = 10_000
SAMPLE_CHUNKS = 4_000
DICTIONARY_BYTES = 1 << 16
QUALITY_THRESHOLD = 0.3

# Compress in chunks; otherwise back-references within a long text would take the place of the dictionary.
CHUNK_BYTES = 1 << 10

_SAVING_SCALE = 0.1
_HALF_CONFIDENCE_BYTES = 256
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_MIN_TRAINING_BYTES = 1 << 14
_NEWTON_STEPS = 100
_COMPRESSION_RATIOS_TYPE = pa.struct([("saved", pa.float64()), ("left", pa.float64())])


class QualityModel(NamedTuple):
    """Two zstandard dictionaries and a logistic model that scores the fraction of bytes saved by the good one.

    The model corrects for two effects that weaken this signal. Repetitive text compresses well with either dictionary,
    so the fraction of bytes left after compression is also a feature. Short texts provide little evidence, so both
    features are weighted by text length, and the shortest texts fall back to `prior`.
    """

    good: bytes
    bad: bytes
    per_saved: float
    per_left: float
    intercept: float
    prior: float

    def score(self) -> Column:
        """Return the probability that the whole `text` is good. Null or empty text is scored by the prior alone."""
        ratios = _compression_ratios(self.good, self.bad)
        evidence = (
            self.per_saved * ratios["saved"]
            + self.per_left * ratios["left"]
            + self.intercept
        )
        return 1 / (1 + F.exp(-(self.prior + _length_confidence() * evidence)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_pieces: int = SAMPLE_CHUNKS,
) -> QualityModel:
    """Fit a model to the documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    Training uses a hash-based sample of at most `sample_documents` labels. Each dictionary is trained on at most
    `sample_pieces` chunks of these texts, and no other text is collected to the driver. The logistic model is fitted
    on out-of-fold compression ratios, so a text is never measured with dictionaries trained on it or its duplicates.

    Labels that are null, invalid or match no document are ignored, as are other columns. Duplicate rows count once,
    and a document with both labels counts in both classes. If either class has no examples, every text is scored as
    the smoothed fraction of good labels, which is 0.5 when there are no labels at all.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality"
    ).limit(sample_documents)
    examples = (
        docs.select("doc_id", text_bytes())
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    with materialized(
        examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
    ) as sample:
        good, bad = (
            _sample_chunks(sample.filter(F.col("quality") == label), sample_pieces)
            for label in (1, 0)
        )

        def fit_dictionaries(held_out_fold: int | None = None) -> tuple[bytes, bytes]:
            return _train_dictionaries(
                *(
                    [chunk for fold, chunk in chunks if fold != held_out_fold]
                    for chunks in (good, bad)
                )
            )

        out_of_fold_rows = []
        for fold in range(_NUM_FOLDS):
            ratios = _compression_ratios(*fit_dictionaries(fold))
            held_out = sample.filter(F.col("fold") == fold)
            out_of_fold_rows += held_out.select(
                ratios["saved"], ratios["left"], _length_confidence(), "quality"
            ).collect()
    saved_ratio, compressed_ratio, confidence, is_good = (
        np.array(sorted(out_of_fold_rows), float).reshape(-1, 4).T
    )
    weight = confidence * bool(good and bad)
    features = np.column_stack(
        [
            weight * saved_ratio,
            weight * compressed_ratio,
            weight,
            np.ones(len(out_of_fold_rows)),
        ]
    )
    return QualityModel(*fit_dictionaries(), *_fit_platt_scaling(features, is_good))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability that the document is good, computed from `text` alone.

    All rows and columns are preserved, except that an existing `score` column is replaced. Rows are scored
    independently without a shuffle, so null ids, duplicate rows and empty input need no special handling.
    """
    return docs.withColumn("score", model.score())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`, leaving their columns unchanged."""
    return docs.filter(model.score() >= threshold)


def _compression_ratios(good_dict: bytes, bad_dict: bytes) -> Column:
    """Return the fractions of bytes `saved` by the good dictionary relative to the bad one, and `left` after using it.

    `saved` is squashed to [-1, 1] with tanh; otherwise low-quality outliers would flatten the curve for all other texts.
    """

    @F.arrow_udf("saved double, left double")
    def compression_ratios_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dict_data),
                write_dict_id=False,
            )
            for dict_data in (good_dict, bad_dict)
        ]

        def compute_ratios(text: bytes) -> tuple[float, float]:
            chunks = [
                text[start : start + CHUNK_BYTES]
                for start in range(0, len(text), CHUNK_BYTES)
            ]
            good_size, bad_size = (
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            )
            length = max(len(text), 1)
            return (
                tanh((bad_size - good_size) / length / _SAVING_SCALE),
                good_size / length,
            )

        for texts in batches:
            yield pa.array(
                [compute_ratios(text.as_py()) for text in texts],
                _COMPRESSION_RATIOS_TYPE,
            )

    return compression_ratios_udf(text_bytes())


def _length_confidence() -> Column:
    length = F.length(text_bytes()).cast("long")
    return length / (length + _HALF_CONFIDENCE_BYTES)


def _sample_chunks(sample: DataFrame, limit: int) -> list[tuple[int, bytes]]:
    """Sample up to `limit` distinct (fold, chunk) pairs from across the texts."""
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(CHUNK_BYTES))
    chunks = F.explode(
        F.transform(starts, lambda start: F.substring("text", start, CHUNK_BYTES))
    ).alias("piece")
    distinct_chunks = (
        sample.filter(F.length("text") > 0).select("fold", chunks).distinct()
    )
    sampled_chunks = (
        distinct_chunks.orderBy(F.xxhash64("piece"), "fold").limit(limit).toArrow()
    )
    return list(
        zip(
            sampled_chunks["fold"].to_pylist(),
            sampled_chunks["piece"].to_pylist(),
            strict=True,
        )
    )


def _train_dictionaries(good: list[bytes], bad: list[bytes]) -> tuple[bytes, bytes]:
    """Train two dictionaries of equal size to avoid bias. Use the raw bytes if there is too little text to train on."""
    available_bytes = min(sum(map(len, good)), sum(map(len, bad)))
    if available_bytes < _MIN_TRAINING_BYTES:
        return b"".join(good)[:available_bytes], b"".join(bad)[:available_bytes]
    size = min(DICTIONARY_BYTES, available_bytes // 4)
    # Segments of a few words, rather than the usual hundreds of bytes, let a dictionary cover more varied text.
    good_dict, bad_dict = (
        zstandard.train_dictionary(size, chunks, k=32, d=6, level=_COMPRESSION_LEVEL)
        for chunks in (good, bad)
    )
    return good_dict.as_bytes(), bad_dict.as_bytes()


def _fit_platt_scaling(features: np.ndarray, is_good: np.ndarray) -> list[float]:
    """Fit Platt scaling coefficients with Newton's method. Smoothed targets keep the coefficients finite."""
    n_good, n_bad = is_good.sum(), (1 - is_good).sum()
    targets = np.where(is_good == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    coefs = np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        step = (
            np.linalg.pinv(features.T * (probs * (1 - probs)) @ features)
            @ features.T
            @ (targets - probs)
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-10:
            return coefs.tolist()
        coefs += step
    raise ArithmeticError("the calibration did not converge")
