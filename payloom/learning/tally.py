"""Histogram aggregation by node and bin, which dominates the cost of growing a tree.

A row's *weight* is a complex number, so a single pass accumulates both its residual sum (the real
part) and its count (the imaginary part). Both are integers, so their sums are exact.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from payloom.arrays import find, ranked, find_runs

# Maximum bin combinations per bundle. Smaller limits suit levels with more nodes.
_BUNDLE_LIMITS = (32768, 4096, 256, 48, 8, 0)
_ROWS_PER_BLOCK = 2**14
_SMALL_TABLE_THRESHOLD = 2**20


class _FeatureBundles(NamedTuple):
    """Bundles of columns that are aggregated by bin combination first, then rolled up by bin.

    Each node has ``size`` slots: one per bin, followed by one per combination in each bundle. A row
    contributes to one slot per bundle or unbundled column. ``cells`` lists the bundled bins, and
    ``holders`` lists the slots that sum to each of them, beginning at its offset in ``starts``.
    """

    slots: np.ndarray
    bundles: int
    size: int
    cells: np.ndarray
    holders: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, row_bins: np.ndarray, width: int, limit: int) -> Self:
        """Build bundles of at most ``limit`` combinations, given ``width`` bins in total."""
        slots = []
        size = width
        bins = [np.empty(0, int)]
        source_slots = [np.empty(0, int)]
        for columns, combinations, count in _bundle_features(row_bins, limit):
            if len(columns) == 1:
                slots.append(row_bins[columns[0]])
                continue
            example_rows = np.zeros(count, np.intp)
            example_rows[combinations] = np.arange(len(combinations))
            bins.append(row_bins.take(example_rows, axis=1)[columns].reshape(-1))
            source_slots.append(np.tile(size + np.arange(count), len(columns)))
            slots.append(combinations.astype(np.min_scalar_type(size + count)) + size)
            size += count
        bundled_bins = np.concatenate(bins)
        order = np.argsort(bundled_bins)
        starts, _ = find_runs(bundled_bins[order])
        # Gathering rows is several times faster when the row length is a power of two.
        padding = slots[:1] * ((1 << (len(slots) - 1).bit_length()) - len(slots))
        by_row = np.stack(slots + padding, axis=1)
        by_bin = np.concatenate(source_slots)[order]
        return cls(
            by_row, len(slots), size, bundled_bins[order[starts]], by_bin, starts
        )

    def cost(self, num_rows: int, num_nodes: int) -> int:
        """Return the number of additions needed to aggregate ``num_rows`` over ``num_nodes``."""
        return num_rows * self.bundles + num_nodes * len(self.holders)


def _bundle_features(
    row_bins: np.ndarray, limit: int
) -> Iterator[tuple[list[int], np.ndarray, int]]:
    """Greedily bundle columns, starting with those that span the fewest bins.

    Yields each bundle's columns, each row's combination index and the number of combinations.
    """
    nonempty_bins = row_bins if row_bins.size else np.zeros((len(row_bins), 1), int)
    min_bins = nonempty_bins.min(axis=1)
    widths = np.ptp(nonempty_bins, axis=1).astype(np.intp) + 1
    pending = np.argsort(widths).tolist()
    while pending:
        columns = []
        combinations = np.zeros(row_bins.shape[1], np.uint16)
        count = 1
        while pending and row_bins.size and count * widths[pending[0]] <= limit:
            columns.append(column := pending.pop(0))
            pairs = combinations * widths[column] + (
                row_bins[column] - min_bins[column]
            )
            ranks = np.cumsum(np.bincount(pairs) > 0)
            combinations = (ranks - 1).astype(np.uint16).take(pairs)
            count = int(ranks[-1])
        yield columns or [pending.pop(0)], combinations, count


class HistogramBuilder:
    """Builds histograms over rows that fall into one of ``width`` bins in each column."""

    def __init__(self, row_bins: np.ndarray, width: int) -> None:
        self._cells = row_bins.astype(np.min_scalar_type(width))
        self._width = width
        self._bundlings = [
            _FeatureBundles.of(self._cells, width, limit) for limit in _BUNDLE_LIMITS
        ]

    def of_all(self, weights: np.ndarray) -> np.ndarray:
        """Return the count and residual sum of every bin over all rows."""
        return _unpack_complex_sums(
            self._table(weights, None, None, 1)[0, : self._width]
        )

    def of_nodes(
        self,
        weights: np.ndarray,
        rows: np.ndarray,
        row_nodes: np.ndarray,
        keys: np.ndarray,
        num_nodes: int,
    ) -> np.ndarray:
        """Return the count and residual sum over ``rows`` for each key ``node * width + bin``.

        ``row_nodes`` gives the node index of each of those rows.
        """
        if num_nodes * self._width <= max(
            4 * len(rows) * len(self._cells), _SMALL_TABLE_THRESHOLD
        ):
            table = self._table(weights, rows, row_nodes, num_nodes)
            indices = keys + keys // self._width * (table.shape[1] - self._width)
            return _unpack_complex_sums(table.take(indices, mode="wrap"))
        unique_keys, indices = ranked(
            (self._cells.take(rows, axis=1) + row_nodes * self._width).reshape(-1)
        )
        sums = np.zeros(len(unique_keys), complex)
        result = np.zeros(len(keys), complex)
        np.add.at(sums, indices, np.tile(weights.take(rows), len(self._cells)))
        found, indices = find(unique_keys, keys)
        result[found] = sums[indices]
        return _unpack_complex_sums(result)

    def _table(
        self,
        weights: np.ndarray,
        rows: np.ndarray | None,
        row_nodes: np.ndarray | None,
        num_nodes: int,
    ) -> np.ndarray:
        num_rows = len(weights if rows is None else rows)
        bundling = min(
            self._bundlings, key=lambda candidate: candidate.cost(num_rows, num_nodes)
        )
        table = np.zeros((num_nodes, bundling.size), complex)
        index_dtype = np.min_scalar_type(table.size)
        for start in range(0, num_rows, _ROWS_PER_BLOCK):
            block = slice(start, start + _ROWS_PER_BLOCK)
            if rows is None:
                slots = bundling.slots[block]
                block_weights = weights[block]
                offsets = None
            else:
                slots = bundling.slots.take(rows[block], axis=0, mode="wrap")
                block_weights = weights.take(rows[block], mode="wrap")
                offsets = row_nodes[block].astype(index_dtype) * bundling.size
            for column in slots.T[: bundling.bundles]:
                np.add.at(
                    table.reshape(-1),
                    column if offsets is None else column + offsets,
                    block_weights,
                )
        if len(bundling.cells):
            combination_sums = table.take(bundling.holders, axis=1, mode="wrap")
            table[:, bundling.cells] = np.add.reduceat(
                combination_sums, bundling.starts, axis=1
            )
        return table


def _unpack_complex_sums(sums: np.ndarray) -> np.ndarray:
    return np.array([sums.imag, sums.real], np.int64)
