"""Find pairs of 64-bit codes within a small Hamming distance, in memory within a single task.

This implements the hierarchical index of Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (2015). Adjacent codes in Gray order share most of their bits, so a tree over that order can
factor the shared bits into its upper nodes. The distance between two nodes is a lower bound for every pair of
codes below them. The bound tightens with depth, and a node pair is pruned once it exceeds the maximum distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_PER_STEP = 1 << 14


class _Level(NamedTuple):
    """One tree level. Each node has a mask of the bits its codes share, those bits' values, and its bucket range."""

    mask: np.ndarray
    pattern: np.ndarray
    first_bucket: np.ndarray
    last_bucket: np.ndarray

    def parents(self) -> "_Level":
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        shared_mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return _Level(
            shared_mask,
            self.pattern[left] & shared_mask,
            self.first_bucket[left],
            self.last_bucket[right],
        )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A Hamming distance index over unsigned 64-bit codes. Only codes in the same bucket are compared."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        self._order = np.lexsort((gray_rank(codes), buckets))
        codes = codes[self._order]
        buckets = buckets[self._order]
        self._levels = [_Level(~np.zeros_like(codes), codes, buckets, buckets)]
        while len(self._levels[-1].mask) > 1:
            self._levels.append(self._levels[-1].parents())

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield each pair within ``max_distance`` bits once, in bounded-size (2, n) arrays of input indices."""
        root = np.zeros(1, np.intp)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                yield self._order[np.stack([left, right])[:, left < right]]
                continue
            left, right = _find_close_child_pairs(
                self._levels[height - 1], left, right, max_distance
            )
            for start in range(0, len(left), _PAIRS_PER_STEP):
                chunk = slice(start, start + _PAIRS_PER_STEP)
                stack.append((height - 1, left[chunk], right[chunk]))


def _find_close_child_pairs(
    children: _Level, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, ...]:
    left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
    right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
    is_valid = (left <= right) & (right < len(children.mask))
    left, right = left[is_valid], right[is_valid]
    distances = np.bitwise_count(
        (children.pattern[left] ^ children.pattern[right])
        & children.mask[left]
        & children.mask[right]
    )
    is_close = (distances <= max_distance) & (
        children.last_bucket[left] >= children.first_bucket[right]
    )
    return left[is_close], right[is_close]
