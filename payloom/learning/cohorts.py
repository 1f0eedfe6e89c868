"""Labelled rows grouped into *cohorts* with identical features, which no tree can separate.

All rows in a cohort share one prediction and one path through a tree. Rows are still sampled
individually, but the remaining work scales with the number of distinct feature vectors, not rows.
"""

from copy import copy
from typing import NamedTuple, Self

import numpy as np

from payloom.arrays import RaggedArray, mix64, concat_ranges, find_runs, build_sort_keys
from payloom.learning.routing import RowRouter
from payloom.learning.trees import TreeSettings

# Row counts are packed into the low bits of the label sums, so oversized cohorts must be split.
_COUNT_BITS = 12
_MAX_COHORT_SIZE = 2 ** (_COUNT_BITS - 1)
# Small enough for a block to stay in the CPU cache between array operations.
_ROWS_PER_BLOCK = 8 * _MAX_COHORT_SIZE
# Cohorts are padded up to the next of these sizes so that many can be summed as one matrix.
_BLOCK_HEIGHTS = np.unique(
    np.ceil(_MAX_COHORT_SIZE ** np.linspace(0, 1, 34)).astype(int)
)


class _CohortBlock(NamedTuple):
    """Padded row matrices with one column per cohort. ``padding`` indexes the unused entries."""

    cohorts: slice
    keys: np.ndarray
    labels: np.ndarray
    counted_labels: np.ndarray
    padding: np.ndarray


class Cohorts:
    """One task's rows grouped into cohorts, with each cohort's running prediction in ``predicted``.

    ``codes`` has one column per list of ``ids`` and ``labels``. Sums are fixed-point integers,
    expressed in multiples of ``unit``.
    """

    def __init__(
        self, codes: np.ndarray, ids: RaggedArray, labels: np.ndarray, unit: float
    ) -> None:
        keys = build_sort_keys(codes)
        order, num_rows = np.argsort(keys), len(labels)
        lengths = ids.lengths[order]
        rows = concat_ranges(ids.bounds[order], lengths)
        offsets = np.cumsum(lengths) - lengths
        starts = np.union1d(
            offsets[find_runs(keys[order])[0]], np.arange(0, num_rows, _MAX_COHORT_SIZE)
        )
        sizes = np.diff(starts, append=num_rows)
        heights = _BLOCK_HEIGHTS[np.searchsorted(_BLOCK_HEIGHTS, sizes)]
        by_height = np.argsort(heights, kind="stable")
        starts, sizes, heights = starts[by_height], sizes[by_height], heights[by_height]
        self.codes = codes.take(
            order[np.searchsorted(offsets, starts, "right") - 1], axis=1
        )
        self.router = RowRouter(self.codes)
        self.predicted = np.zeros(len(starts))
        self._weights = np.zeros(len(starts), complex)
        self._unit = unit
        self._last_draw: dict[tuple[int, float, int], tuple[np.ndarray, np.ndarray]] = (
            {}
        )

        def build_block(cohorts: slice, height: int) -> _CohortBlock:
            row_offsets = np.arange(height)[:, None]
            indices = rows.take(starts[cohorts] + row_offsets, mode="clip")
            # Array operations are fastest along the contiguous axis, so make that the longer one.
            layout = "F" if height > indices.shape[1] else "C"
            row_ids, row_labels = (
                np.asarray(arr[indices], order=layout) for arr in (ids.values, labels)
            )
            packed = (np.rint(row_labels / unit).astype(np.int64) << _COUNT_BITS) + 1
            is_padding = row_offsets >= sizes[cohorts]
            packed[is_padding] = 0
            padding = np.flatnonzero(is_padding.ravel(layout))
            return _CohortBlock(
                cohorts, mix64(row_ids), row_labels / unit, packed, padding
            )

        self._blocks = []
        for first, count in zip(*find_runs(heights)):
            width = _ROWS_PER_BLOCK // heights[first]
            end = first + count
            for start in range(first, end, width):
                self._blocks.append(
                    build_block(slice(start, min(start + width, end)), heights[first])
                )

    def fork(self) -> Self:
        """Return a copy for another fit, with its own predictions but shared rows and samples."""
        forked = copy(self)
        forked.router, forked.predicted = self.router.fork(), self.predicted.copy()
        forked._weights = np.empty_like(self._weights)
        return forked

    def label_sum(self) -> float:
        """Return the sum of all labels."""
        return float(
            sum((block.counted_labels >> _COUNT_BITS).sum() for block in self._blocks)
        )

    def error_sum(self) -> float:
        """Return the sum of absolute errors over all rows."""
        total = 0.0
        for block in self._blocks:
            errors = np.empty_like(block.labels)
            np.subtract(
                block.labels, self.predicted[block.cohorts] / self._unit, out=errors
            )
            errors = errors.ravel("K")
            errors[block.padding] = 0
            total += np.rint(np.abs(errors, out=errors), out=errors).sum()
        return total

    def drawn(self, settings: TreeSettings, tree_index: int) -> np.ndarray:
        """Return each cohort's weight, as defined in ``tally``, over a tree's sampled rows."""
        label_sums, counts = self._drawn_sums(settings, tree_index)
        for start in range(0, len(label_sums), _ROWS_PER_BLOCK):
            block = slice(start, start + _ROWS_PER_BLOCK)
            weights = self._weights[block]
            expected = np.rint(self.predicted[block] / self._unit)
            expected *= counts[block]
            weights.real, weights.imag = label_sums[block] - expected, counts[block]
        return self._weights

    def _drawn_sums(
        self, settings: TreeSettings, tree_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label sum and count of each cohort's sampled rows."""
        cache_key = settings.seed, settings.row_share, tree_index
        if cache_key not in self._last_draw:
            is_sampled = settings.row_filter(tree_index)
            sums = np.empty(len(self.predicted), np.int64)
            for block in self._blocks:
                sampled = is_sampled(block.keys).astype(np.int64)
                sampled *= block.counted_labels
                np.add.reduce(sampled, axis=0, out=sums[block.cohorts])
            label_sums = sums >> _COUNT_BITS
            counts = sums & (2**_COUNT_BITS - 1)
            self._last_draw.clear()
            self._last_draw[cache_key] = label_sums.astype(float), counts.astype(float)
        return self._last_draw[cache_key]
