"""Voronoi partitioning for a metric-space similarity join, run locally within one task.

Jaccard distance obeys the triangle inequality. So if ``x`` is nearest to pivot ``p``, ``y`` is
nearest to pivot ``q`` and the two are within ``r`` of each other, then ``d(x, q) - d(x, p) <= 2r``:
``x`` lies in its cell's boundary *window* for ``q``, and ``y`` in the window for ``p``. Self-joining
every cell and joining every pair of opposite windows therefore finds each close pair exactly once.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

from payloom.arrays import RaggedArray, find, mix64, find_runs

# Split a region only if at most this fraction of its candidate pairs remains to be compared.
MAX_SPLIT_COST_RATIO = 0.75

_MAX_LEAF_PAIRS = 256
_ELEMENTS_PER_MATMUL = 2**22
_EPSILON = 1e-9


class Region(NamedTuple):
    """Row indices to join: ``left`` with ``right``, or a self-join if ``right`` is None."""

    left: np.ndarray
    right: np.ndarray | None = None

    @property
    def pairs(self) -> int:
        """The number of candidate pairs in the region."""
        if self.right is None:
            return len(self.left) * (len(self.left) - 1) // 2
        return len(self.left) * len(self.right)


class SimilarPairs(NamedTuple):
    """Pairs of row indices with their Jaccard similarity."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each left set with each right set."""
    distinct = [
        (values := np.sort(side.values))[find_runs(values)[0]] for side in (left, right)
    ]
    common_values = np.intersect1d(*distinct, assume_unique=True)
    entries = [(side, *find(common_values, side.values)) for side in (left, right)]
    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(_ELEMENTS_PER_MATMUL // max(len(left), len(right), 1), 1)
    for start in range(0, len(common_values), chunk_size):
        incidence_matrices = []
        for side, values, columns in entries:
            incidence = np.zeros(
                (len(side), min(chunk_size, len(common_values) - start)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            incidence[side.owners[values[in_chunk]], columns[in_chunk] - start] = 1
            incidence_matrices.append(incidence)
        sizes += (incidence_matrices[0] @ incidence_matrices[1].T).astype(np.int64)
    return sizes


def compute_jaccard_distances(sets: RaggedArray, pivots: RaggedArray) -> np.ndarray:
    """Return the Jaccard distance from each set to each pivot."""
    intersection = compute_intersection_sizes(sets, pivots)
    return 1 - intersection / (sets.lengths[:, None] + pivots.lengths - intersection)


def place(distances: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot and a mask of cells that may hold matches, its own included."""
    max_distance = (
        distances.min(axis=1, keepdims=True) + 2 * float(1 - threshold) + _EPSILON
    )
    return distances.argmin(axis=1), distances <= max_distance


def assign_cells_with_cores(
    distances: np.ndarray, threshold: Fraction, eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign cells like ``place``, adding one *core* cell per pivot, numbered after the others.

    An eligible set is assigned to the core of the first pivot within ``r / 2``. Any two sets in a
    core are then within ``r``, and only sets within ``3r / 2`` of the pivot can match one of them.
    """
    (cell_ids, candidate_mask), radius = place(distances, threshold), float(
        1 - threshold
    )
    in_core = (distances <= radius / 2 - _EPSILON) & eligible[:, None]
    cell_ids = np.where(
        in_core.any(axis=1), candidate_mask.shape[1] + in_core.argmax(axis=1), cell_ids
    )
    return cell_ids, np.hstack([candidate_mask, distances <= 1.5 * radius + _EPSILON])


def join_region(
    sets: RaggedArray, region: Region, threshold: Fraction, pivots: int
) -> SimilarPairs:
    """Return each pair in the region whose similarity is at least the threshold, exactly once."""
    if region.pairs > _MAX_LEAF_PAIRS:
        parts = [part for part in _split(sets, region, threshold, pivots) if part.pairs]
        if (
            parts
            and sum(part.pairs for part in parts) <= MAX_SPLIT_COST_RATIO * region.pairs
        ):
            results = [join_region(sets, part, threshold, pivots) for part in parts]
            return SimilarPairs(*map(np.concatenate, zip(*results)))
    return _compare(sets, region, threshold)


def _split(
    sets: RaggedArray, region: Region, threshold: Fraction, pivots: int
) -> Iterator[Region]:
    left, right = region
    rows = left if right is None else np.concatenate(region)
    pivot_sets = sets.take(rows[np.argsort(mix64(rows + len(rows)))[:pivots]])
    cells = range(len(pivot_sets))
    cell_ids, candidate_mask = place(
        compute_jaccard_distances(sets.take(rows), pivot_sets), threshold
    )

    def get_window(side: slice, cell: int, target_cell: int) -> np.ndarray:
        return rows[side][(cell_ids[side] == cell) & candidate_mask[side, target_cell]]

    left_slice = slice(len(left))
    right_slice = slice(len(left), None)
    if right is None:
        yield from (Region(get_window(left_slice, cell, cell)) for cell in cells)
        right_slice = left_slice
        cell_pairs = combinations(cells, 2)
    else:
        cell_pairs = product(cells, cells)
    for cell_a, cell_b in cell_pairs:
        yield Region(
            get_window(left_slice, cell_a, cell_b),
            get_window(right_slice, cell_b, cell_a),
        )


def _compare(sets: RaggedArray, region: Region, threshold: Fraction) -> SimilarPairs:
    left = region.left
    right = region.left if region.right is None else region.right
    intersection = compute_intersection_sizes(sets.take(left), sets.take(right))
    union = sets.lengths[left, None] + sets.lengths[right] - intersection
    is_match = intersection * threshold.denominator >= union * threshold.numerator
    pairs = np.nonzero(np.triu(is_match, 1) if region.right is None else is_match)
    return SimilarPairs(
        left[pairs[0]], right[pairs[1]], intersection[pairs] / union[pairs]
    )
