"""Prefix-filter signatures from single shingles and shingle combinations, based on Wang et al. (SIGMOD 2016).

All sets sort their shingles in the same global order, rarest first, and shingles are classified by document
frequency. A rare shingle is a signature on its own. Frequent shingles would generate too many candidates, so they
are combined into pairs, and the most frequent into triples. To limit the number of combinations, each frequent class
is hash-partitioned into groups (more for larger sets), and shingles are combined only within a group.

Consider the first signature that two sets share. Before its last shingle, they share at most k - 1 shingles in each
group of k-combinations, so any additional shingles there are absent from the other set. Subtracting those from the
set's size gives the signature's upper bound on the overlap, `max_overlap`. The prefix is extended while this bound
still allows a match. Matching sets share more shingles than the groups can hold without producing a common
combination, so they always share a signature.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np

# With at least this many shingles per group, at most 3/8 of a set can overlap without producing a shared signature.
_SHINGLES_PER_GROUP = 8
MIN_THRESHOLD = Fraction(1, 2)


class FrequencyClasses(NamedTuple):
    """Minimum document frequencies for combining shingles into pairs and triples. They affect speed, not results."""

    pairs_from: int = 16
    triples_from: int = 1024


def prefix_signatures(
    shared_shingles: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    threshold: Fraction,
    classes: FrequencyClasses,
) -> dict[int, int]:
    """Map each signature of a set of `set_size` shingles to its upper bound on the overlap.

    `shared_shingles` are those that also occur in other texts. The group count depends on the smaller set of a pair,
    so signatures are generated for every group count that a matching set may use.
    """
    order = np.lexsort((shared_shingles, frequencies))
    combination_sizes = 1 + np.searchsorted(classes, frequencies[order], side="right")
    shingles = list(
        zip(shared_shingles[order].tolist(), combination_sizes.tolist(), strict=True)
    )
    min_overlap = ceil(threshold * set_size)
    return {
        signature: max_overlap
        for num_groups in sorted({_group_count(min_overlap), _group_count(set_size)})
        for signature, max_overlap in _iter_prefix_signatures(
            shingles, num_groups, min_overlap
        )
    }


def _group_count(set_size: int) -> int:
    """Return the group count, rounded down to a power of two. Sets too small for a group get 0 and use single shingles."""
    return 1 << (set_size // _SHINGLES_PER_GROUP).bit_length() >> 1


def _iter_prefix_signatures(
    shingles: list[tuple[int, int]], num_groups: int, min_overlap: int
) -> Iterator[tuple[int, int]]:
    max_overlap = len(shingles)
    seen_by_group = defaultdict(list)
    for shingle, combination_size in shingles:
        if max_overlap < min_overlap:
            return
        if combination_size == 1 or not num_groups:
            yield shingle >> 1, max_overlap
            max_overlap -= 1
            continue
        group = seen_by_group[combination_size, shingle % num_groups]
        for other_shingles in combinations(group, combination_size - 1):
            yield (num_groups + shingle + sum(other_shingles)) % 2**63, max_overlap
        group.append(shingle)
        max_overlap -= len(group) >= combination_size
