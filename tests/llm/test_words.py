"""Tests for the array kernels against Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from wagenpark.llm.arrays import lengths_to_offsets, encode_varints, decode_varints
from wagenpark.llm.words import split_words

TEXTS = st.lists(st.text(" \t\n\v\f\r\x00\x1c\xa0aAbéÉ😀", max_size=60), max_size=6)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes, strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    words = split_words([text.encode() for text in texts])
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one(
        [word for text in texts for word in words_of(text)], words.hashes.tolist()
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngrams_do_not_cross_document_boundaries(texts, size):
    ngrams = [
        tuple(words[: end + 1][-size:])
        for words in map(words_of, texts)
        for end in range(len(words))
    ]
    assert_one_to_one(
        ngrams, split_words([text.encode() for text in texts]).ngrams(size).tolist()
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = [b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)]
    words += [b"12345678abcdefgh", b"abcdefgh12345678"]
    assert len(set(split_words(words).hashes.tolist())) == len(words)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=5), max_size=5))
def test_varints_round_trip_through_sliced_array(rows):
    encoded = encode_varints(
        np.array([value for row in rows for value in row], np.uint64),
        lengths_to_offsets(list(map(len, rows))),
    )
    values, offsets = decode_varints(pa.chunked_array([encoded[1:]]))
    assert [
        values[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == rows[1:]
