"""Vectorized tokenization of texts into words and word n-grams, stored as flat arrays of 64-bit hashes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wagenpark.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, concat_ranges, mix64

WHITE_SPACE = " \t\n\v\f\r"

# Translation tables that normalize each byte. Bytes mapped to a space act as word delimiters.
SPLIT_AT_WHITE_SPACE = bytes(
    32 if chr(byte) in WHITE_SPACE else byte for byte in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Word hashes for a batch of texts, in order. Text `i` spans `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.hashes)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words ending at each word, truncated at the start of its text."""
        text_starts = self.bounds[:-1][np.diff(self.bounds) > 0]
        ngram_hashes = np.zeros_like(self.hashes)
        for _ in range(size):
            ngram_hashes = np.roll(ngram_hashes, 1)
            ngram_hashes[text_starts] = 0
            ngram_hashes *= GOLDEN_RATIO
            ngram_hashes += self.hashes
        return mix64(ngram_hashes)

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct `size`-word shingles. A shorter text has one; an empty text has none."""
        ngram_hashes, sets = self.ngrams(size), []
        for start, end in zip(
            self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True
        ):
            shingles = np.sort(
                ngram_hashes[max(start, min(start + size, end) - 1) : end]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets


def split_words(
    texts: Sequence[bytes], translation_table: bytes = SPLIT_AT_WHITE_SPACE
) -> TokenizedTexts:
    """Split UTF-8 texts into words and hash them in 8-byte chunks, without a per-word Python loop."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    chunk_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining_bytes = (word_ends - chunk_starts).view(np.uint64)
        chunks = chunk_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return mix64(chunks + remaining_bytes * GOLDEN_RATIO)

    hashes = hash_chunks(starts, ends)
    long_word_idx = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx]
            + 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks),
            ends[word_idx],
        ),
    )
    return TokenizedTexts(
        hashes,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )
