"""Signature trees and dual-tree traversal for comparing blocks of token sets within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quorate.llm.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)

SIGNATURE_BITS = 2048
FAN_OUT = 4
PAIR_BATCH_SIZE = 4096


class TokenSets:
    """Integer sets stored as a flat array with offsets, supporting exact intersection counts."""

    def __init__(self, offsets: np.ndarray, tokens: np.ndarray):
        self.offsets = offsets
        self.counts = np.diff(offsets)
        self.tokens = tokens
        unique_tokens, self._numbers = np.unique(tokens, return_inverse=True)
        self._marked = np.zeros(len(unique_tokens), bool)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets. Expects pairs sorted by ``left``."""
        overlaps = np.zeros(len(left), np.int64)
        for start, n in zip(*find_runs(left)):
            if len(
                left_tokens := self._numbers[
                    self.offsets[left[start]] : self.offsets[left[start] + 1]
                ]
            ):
                right_ids = right[start : start + n]
                self._marked[left_tokens] = True
                hits = self._marked[
                    self._numbers[
                        concat_ranges(self.offsets[right_ids], self.counts[right_ids])
                    ]
                ]
                overlaps[start : start + n] = np.diff(
                    counts_to_offsets(hits)[counts_to_offsets(self.counts[right_ids])]
                )
                self._marked[left_tokens] = False
        return overlaps


class _TreeLevel(NamedTuple):
    """The nodes at one tree level, each with aggregate statistics for the sets in its subtree."""

    bitmaps: np.ndarray
    # Maximum number of hash collisions (token count minus set bits) for any set in the subtree.
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


class SignatureForest:
    """Equal-height signature trees that are searched together, one per contiguous group of ``tree_sizes`` sets.

    ``sizes`` holds the original set sizes, since tokens unique to one set may have been removed from ``sets``.
    """

    def __init__(self, sets: TokenSets, sizes: np.ndarray, tree_sizes: np.ndarray):
        bits = np.zeros((len(sizes), SIGNATURE_BITS), bool)
        bits[
            counts_to_group_ids(sets.counts),
            (sets.tokens >> np.uint64(32)) % SIGNATURE_BITS,
        ] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        empty = np.zeros(0, np.int64)
        self.levels = [
            _TreeLevel(
                bitmaps, sets.counts - _bit_counts(bitmaps), sizes, sizes, empty, empty
            )
        ]
        while tree_sizes.max() > 1:
            child_level = self.levels[-1]
            first_child = np.flatnonzero(concat_ranges(0, tree_sizes) % FAN_OUT == 0)
            level = _TreeLevel(
                np.bitwise_or.reduceat(child_level.bitmaps, first_child),
                np.maximum.reduceat(child_level.hidden, first_child),
                np.minimum.reduceat(child_level.smallest, first_child),
                np.maximum.reduceat(child_level.largest, first_child),
                first_child,
                np.diff(first_child, append=len(child_level.hidden)),
            )
            self.levels.append(level)
            tree_sizes = -(-tree_sizes // FAN_OUT)

    def candidates(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse tree pairs (``left <= right``), yielding leaf pairs that may reach ``percent`` similarity."""
        stack = [(len(self.levels) - 1, left, right)]
        while stack:
            height, left, right = stack.pop()
            level = self.levels[height]
            is_candidate = _may_meet_threshold(level, left, right, percent)
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield left[left < right], right[left < right]
            elif len(left):
                if len(left) > PAIR_BATCH_SIZE:
                    stack.append(
                        (height, left[PAIR_BATCH_SIZE:], right[PAIR_BATCH_SIZE:])
                    )
                stack.append(
                    (
                        height - 1,
                        *_expand_child_pairs(
                            level, left[:PAIR_BATCH_SIZE], right[:PAIR_BATCH_SIZE]
                        ),
                    )
                )


def _may_meet_threshold(
    level: _TreeLevel, left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the node pairs whose upper bound on Jaccard similarity is at least ``percent``."""
    common_bits = _bit_counts(level.bitmaps[left] & level.bitmaps[right])
    overlap = common_bits + np.minimum(level.hidden[left], level.hidden[right])
    overlap = np.minimum(overlap, np.minimum(level.largest[left], level.largest[right]))
    union = (
        np.maximum(level.smallest[left], overlap)
        + np.maximum(level.smallest[right], overlap)
        - overlap
    )
    return 100 * overlap >= percent * union


def _expand_child_pairs(
    level: _TreeLevel, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_right_children = level.n_children[right]
    counts = level.n_children[left] * n_right_children
    i, j = np.divmod(concat_ranges(0, counts), np.repeat(n_right_children, counts))
    left = np.repeat(level.first_child[left], counts) + i
    right = np.repeat(level.first_child[right], counts) + j
    return left[left <= right], right[left <= right]
