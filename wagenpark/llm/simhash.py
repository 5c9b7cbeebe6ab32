"""SimHash fingerprints of sliding windows (Charikar, STOC 2002) and Hamming distance search."""

from collections.abc import Collection, Iterator
from functools import cached_property
from itertools import combinations

import numpy as np

from wagenpark.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_BLOCKS = 4
_BLOCK_BITS = 16


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size (in words) with the fingerprints of all windows of that size, indexed by start position.

    A bit is set if it is set in a majority of the window's word hashes. Votes are differences of prefix sums, with
    several counters packed into each 64-bit integer. Carries between counters cancel out, because a window's vote
    count always fits in one counter.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes))
    bits = np.zeros((len(hashes) + 1, 64), counter_dtype)
    bits[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.cumsum(bits.view(np.uint64), axis=0)
    for size in window_sizes:
        votes = (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype)
        yield size, np.packbits(votes > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012): finds every fingerprint within a Hamming radius.

    Fingerprints are split into four blocks. Two fingerprints within the radius differ by at most `radius // 4` bits in
    at least one block, so each block's table indexes a fingerprint under all values within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all distinct pairs within the radius."""
        pairs = []
        for (is_occupied, offsets, postings), block in zip(
            self._tables, _split_into_blocks(queries), strict=True
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            values = block[hits].astype(np.intp)
            counts = offsets[values + 1] - offsets[values]
            query_idx = np.repeat(hits, counts)
            candidate_idx = postings[concat_ranges(offsets[values], counts)]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidate_idx])
                <= self._radius
            )
            pairs.append(
                query_idx[within_radius] * len(self._fingerprints)
                + candidate_idx[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))

    @cached_property
    def _tables(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Build the per-block lookup tables lazily on first search, since the fingerprints are far smaller to serialize."""
        distances = range(self._radius // _NUM_BLOCKS + 1)
        bit_combinations = (
            bits
            for distance in distances
            for bits in combinations(range(_BLOCK_BITS), distance)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint16
        )
        tables = []
        for block in _split_into_blocks(self._fingerprints):
            values = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(values, minlength=1 << _BLOCK_BITS)
            postings = np.argsort(values) // len(flip_masks)
            tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    postings.astype(np.int32),
                )
            )
        return tables


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
