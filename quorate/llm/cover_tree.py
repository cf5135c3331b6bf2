"""Cover trees over unit vectors, with dual-tree traversal for comparing blocks within a task.

A tree is encoded as an ordering of its points plus the level at which each first becomes a centre. At every level, a
node is a contiguous range of points starting at its centre, so levels nest and a tree can be stored as ordinary rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quorate.llm.arrays import concat_ranges

CENTRE_BATCH_SIZE = 128
LEVELS_BELOW_THRESHOLD = 3
# Bounds within this tolerance of the distance threshold, in squared distance, are treated as inconclusive.
ROUNDING_TOLERANCE = 1e-9


def cosine_to_distance(threshold: float) -> float:
    """Return the Euclidean distance between unit vectors whose cosine similarity is ``threshold``."""
    return math.sqrt(2 - 2 * threshold)


def compute_level_radii(threshold: float) -> list[float]:
    """Return the radii of the levels between root and leaves. They halve per level and include the distance threshold."""
    max_distance = max(cosine_to_distance(threshold), 0.01)
    return [
        max_distance * 2.0**power
        for power in range(
            math.floor(math.log2(2 / max_distance)), -LEVELS_BELOW_THRESHOLD - 1, -1
        )
    ]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, which is exact, so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_centres(
    points: np.ndarray, parents: np.ndarray, radius: float
) -> np.ndarray:
    """Assign each point to the first centre within ``radius`` under the same parent, or make it a new centre."""
    centres = np.full(len(points), -1)
    for start in range(0, len(points), CENTRE_BATCH_SIZE):
        if len(
            uncovered := start
            + np.flatnonzero(centres[start : start + CENTRE_BATCH_SIZE] < 0)
        ):
            siblings = slice(
                start, np.searchsorted(parents, parents[uncovered[-1]], side="right")
            )
            covers = points[uncovered] @ points[siblings].T >= 1 - radius**2 / 2
            covers &= parents[uncovered, None] == parents[siblings]
            for point, covered in zip(uncovered, covers):
                if centres[point] < 0:
                    covered = start + np.flatnonzero(covered)
                    centres[covered[centres[covered] < 0]] = point
    return centres


def build_tree_layout(
    points: np.ndarray, radii: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in tree order and, in that order, the level at which each first becomes a centre."""
    order = np.arange(len(points))
    parents = np.zeros(len(points), np.int64)
    entry_levels = np.where(order == 0, 0, len(radii) + 1)
    for level, radius in enumerate(radii, start=1):
        centres = _assign_centres(points[order], parents, radius)
        entry_levels[centres] = np.minimum(entry_levels[centres], level)
        by_centre = np.argsort(centres, kind="stable")
        order = order[by_centre]
        parents = centres[by_centre]
        entry_levels = entry_levels[by_centre]
    return order, entry_levels


class Nodes(NamedTuple):
    """Tree nodes as contiguous point ranges. Each radius is the maximum distance from the range's first point."""

    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray

    def at(self, indices: np.ndarray) -> Nodes:
        return Nodes(self.starts[indices], self.ends[indices], self.radii[indices])


class CoverTree:
    def __init__(self, vectors: np.ndarray, entry_levels: np.ndarray, n_levels: int):
        self.vectors = rescale_vectors(vectors)
        self.points = l2_normalize(vectors)
        self.levels = [
            self._nodes(np.flatnonzero(entry_levels <= level))
            for level in range(n_levels)
        ]

    def _nodes(self, starts: np.ndarray) -> Nodes:
        ends = np.append(starts[1:], len(self.points))
        deltas = self.points - self.points[np.repeat(starts, ends - starts)]
        return Nodes(
            starts,
            ends,
            np.sqrt(np.maximum.reduceat(np.einsum("ij,ij->i", deltas, deltas), starts)),
        )

    def children(
        self, level: int, parents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child indices of the given nodes at ``level``, and each child's parent position in ``parents``."""
        parent_nodes = self.levels[level].at(parents)
        next_level = self.levels[level + 1]
        first_child = np.searchsorted(next_level.starts, parent_nodes.starts)
        counts = np.searchsorted(next_level.starts, parent_nodes.ends) - first_child
        return concat_ranges(first_child, counts), np.repeat(
            np.arange(len(parents)), counts
        )


def _pairwise_margins(
    left: np.ndarray, left_radii: np.ndarray, right: np.ndarray, right_radii: np.ndarray
) -> np.ndarray:
    """Compute ``(left_radii + right_radii)**2 - distance**2`` for all pairs of centres in one matrix product."""
    augmented_left = np.column_stack(
        [2 * left, 2 * left_radii, left_radii**2 - 2, np.ones(len(left))]
    )
    return (
        augmented_left
        @ np.column_stack([right, right_radii, np.ones(len(right)), right_radii**2]).T
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[Nodes, Nodes]]:
    """Yield node pairs in which every pair of points has a cosine similarity of at least ``threshold``.

    Each matching pair of points is covered exactly once. A node pair is pruned if its distance lower bound exceeds
    the distance threshold, and emitted without descending if its upper bound is within it. In a self-join, each pair
    is emitted in one order only and every point matches itself.
    """
    max_distance = cosine_to_distance(threshold)

    def traverse(
        level: int, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[Nodes, Nodes]]:
        if level == len(left.levels) - 1:
            is_match = (
                _cosine_similarities(left.vectors[a], right.vectors[b]) >= threshold
            ) | ((left is right) & (a == b))
            yield left.levels[level].at(a[is_match]), right.levels[level].at(
                b[is_match]
            )
            return
        left_parents, left_inverse = np.unique(a, return_inverse=True)
        all_rows, all_row_parents = left.children(level, left_parents)
        for start in range(0, len(all_rows), CENTRE_BATCH_SIZE):
            rows, row_parents = (
                array[start : start + CENTRE_BATCH_SIZE]
                for array in (all_rows, all_row_parents)
            )
            pairs = slice(
                *np.searchsorted(left_inverse, [row_parents[0], row_parents[-1] + 1])
            )
            right_parents, right_inverse = np.unique(b[pairs], return_inverse=True)
            are_paired = np.zeros((CENTRE_BATCH_SIZE, len(right_parents)), bool)
            are_paired[left_inverse[pairs] - row_parents[0], right_inverse] = True
            columns, column_parents = right.children(level, right_parents)
            left_nodes = left.levels[level + 1].at(rows)
            right_nodes = right.levels[level + 1].at(columns)
            margins = _pairwise_margins(
                left.points[left_nodes.starts],
                left_nodes.radii + max_distance,
                right.points[right_nodes.starts],
                right_nodes.radii,
            )
            i, j = np.divmod(
                np.flatnonzero(margins >= -ROUNDING_TOLERANCE), len(columns)
            )
            is_candidate = are_paired[
                row_parents[i] - row_parents[0], column_parents[j]
            ]
            is_candidate &= (left is not right) | (rows[i] <= columns[j])
            i, j = i[is_candidate], j[is_candidate]
            radii = left_nodes.radii[i] + right_nodes.radii[j]
            # The margin exceeds 4 * max_distance * radii exactly when distance + radii < max_distance.
            is_full_match = (radii < max_distance) & (
                margins[i, j] >= 4 * max_distance * radii + ROUNDING_TOLERANCE
            )
            yield left_nodes.at(i[is_full_match]), right_nodes.at(j[is_full_match])
            if not is_full_match.all():
                yield from traverse(
                    level + 1, rows[i[~is_full_match]], columns[j[~is_full_match]]
                )

    return traverse(0, np.zeros(1, np.int64), np.zeros(1, np.int64))
