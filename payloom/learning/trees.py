"""A regression tree, grown level by level from histograms aggregated across all tasks.

Trees read *codes*, one integer per input, derived from the value alone: a hash for text, and for a
number its sign, exponent and first ten mantissa bits. Binning therefore needs no sampling or prior
fit, every category in the training rows is a 0/1 indicator that can be split on, and the cost per
row depends on the number of columns, not their cardinality. Residuals are summed in fixed point,
as integer multiples of a small unit, so the tree does not depend on how rows are partitioned.
"""

import math
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from payloom.arrays import mix64, is_hash_below, find_runs
from payloom.learning.routing import RowRouter, get_smaller_child_indices
from payloom.learning.tally import HistogramBuilder

NULL_CODE = np.iinfo(np.int64).min

# Nodes are stored in level order. `number` is 1 for the root and 2k, 2k + 1 for the children of k.
# A row goes to the node at `left`, or to `left + 1` if its code in `column` is among the `span`
# codes starting at `low`, with wraparound. A leaf has a zero span and its `left` points to itself.
NODE_DTYPE = np.dtype(
    [
        ("number", "<i4"),
        ("left", "<i4"),
        ("column", "<i4"),
        ("low", "<i8"),
        ("span", "<i8"),
        ("n", "<i8"),
        ("residual_sum", "<f8"),
        ("gain", "<f8"),
        ("value", "<f8"),
    ],
    align=True,
)

_DROPPED_BITS = 42
_MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters.

    Each tree samples ``row_share`` of the rows and ``colsample`` of the encoded features. With
    ``T`` the residual sum of a node's ``n`` rows, soft-thresholded by ``reg_alpha``, its score is
    ``T * T / (n + reg_lambda)`` and its leaf value is ``learning_rate * T / (n + reg_lambda)``.
    A split needs a gain of at least ``gamma`` and at least ``min_child_weight`` rows per child.
    """

    trees: int = 1000
    max_depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 0.7
    colsample: float = 1.0
    gamma: float = 0.0
    min_child_weight: int = 1
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(
                f"Need at least one tree and a depth from 1 to {_MAX_DEPTH}: {self}"
            )

    def draws(self, keys: np.ndarray, tree_index: int) -> np.ndarray:
        """Return a pseudorandom number in [0, 1) for each hashed key, salted per tree."""
        return (mix64(keys, self._salt(tree_index)) >> np.uint64(11)) / 2**53

    def row_filter(self, tree_index: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predicate selecting the hashed keys whose ``draws`` are below ``row_share``."""
        salt = self._salt(tree_index)
        threshold = math.ceil(self.row_share * 2**53) << 11
        return lambda keys: is_hash_below(keys, salt, threshold)

    def mean_pull(
        self, count: np.ndarray, total: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``T / (n + reg_lambda)`` and ``T`` given node row counts and residual sums."""
        shrunk = (
            total - total.clip(-self.reg_alpha, self.reg_alpha)
            if self.reg_alpha
            else total
        )
        return shrunk / (np.maximum(count, 1) + self.reg_lambda), shrunk

    def _salt(self, tree_index: int) -> int:
        return int(mix64(mix64(np.array([self.seed])), int(tree_index))[0])


def number_codes(numbers: np.ndarray) -> np.ndarray:
    """Quantize numbers to order-preserving codes, mapping non-finite values to ``NULL_CODE``."""
    magnitudes = np.abs(numbers).view(np.int64)
    codes = np.where(numbers < 0, -magnitudes, magnitudes) >> _DROPPED_BITS
    return np.where(np.isfinite(numbers), codes, NULL_CODE)


def get_bin_lower_bounds(codes: np.ndarray) -> np.ndarray:
    """Return the smallest number that maps to each code."""
    return np.copysign(np.abs(codes << _DROPPED_BITS).view(np.float64), codes)


class FeatureBins(NamedTuple):
    """One bin per distinct column and code in the training rows, sorted by column and code.

    Numeric columns come first. Each is one encoded feature, as is each bin of a text column.
    """

    columns: np.ndarray
    codes: np.ndarray
    is_number: np.ndarray
    features: np.ndarray
    feature_keys: np.ndarray

    @classmethod
    def of(cls, column_codes: Sequence[np.ndarray], num_numeric: int) -> Self:
        """Build the bins from each column's sorted, distinct codes."""
        columns = np.repeat(np.arange(len(column_codes)), list(map(len, column_codes)))
        codes = np.concatenate(column_codes)
        is_number = columns < num_numeric
        keys = mix64(mix64(columns) + np.where(is_number, 0, codes).view(np.uint64))
        run_starts, run_lengths = find_runs(keys)
        features = np.repeat(np.arange(len(run_starts)), run_lengths)
        return cls(columns, codes, is_number, features, keys[run_starts])

    def offered(self, settings: TreeSettings, tree_index: int) -> np.ndarray:
        """Return a mask of the bins whose features are sampled for this tree."""
        sample_size = max(math.floor(settings.colsample * len(self.feature_keys)), 1)
        is_sampled = np.zeros(len(self.feature_keys), bool)
        is_sampled[
            np.argsort(settings.draws(self.feature_keys, tree_index))[:sample_size]
        ] = True
        return is_sampled[self.features]


class Histogram(NamedTuple):
    """Row counts and residual sums (``amounts``) for one level. A node's bins are contiguous."""

    nodes: np.ndarray
    cells: np.ndarray
    amounts: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Return the entries selected by a boolean mask."""
        indices = np.flatnonzero(mask)
        return type(self)(
            *(field.take(indices, axis=-1, mode="wrap") for field in self)
        )


class LevelSplits(NamedTuple):
    """A level's splits, plus the ``keys`` to aggregate for smaller children or the final tree."""

    level: np.ndarray
    smaller: np.ndarray
    keys: np.ndarray | None = None
    tree: np.ndarray | None = None


class BinnedRows(NamedTuple):
    """One task's rows, binned once and reused for all trees."""

    router: RowRouter
    tally: HistogramBuilder

    def take_step(self, step: LevelSplits, weights: np.ndarray) -> np.ndarray | None:
        """Route rows through a step's splits and return the requested histogram stats, if any."""
        if len(step.smaller):
            self.router.descend(step.level, step.smaller)
        if step.keys is None:
            return None
        rows, row_nodes = self.router.rows_at_smaller()
        return self.tally.of_nodes(
            weights, rows, row_nodes, step.keys, len(step.smaller)
        )


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees from one task's rows. ``over_all_tasks`` all-reduces the histogram stats."""

    settings: TreeSettings
    cells: FeatureBins
    unit: float
    over_all_tasks: Callable[[np.ndarray], np.ndarray]

    def grow(
        self, tree_index: int, rows: BinnedRows | np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Grow a tree and return its nodes, leaving each row routed to its leaf.

        Weights use the encoding defined in ``tally``. If ``rows`` is a plain array, it holds bin
        indices by column and ``weights`` holds the residuals as multiples of ``unit``.
        """
        num_bins = len(self.cells.codes)
        if not isinstance(rows, BinnedRows):
            rows = BinnedRows(
                RowRouter(self.cells.codes[rows]), HistogramBuilder(rows, num_bins)
            )
            weights = weights + 1j
        rows.router.restart()
        steps = self.steps(tree_index, self.over_all_tasks(rows.tally.of_all(weights)))
        step = next(steps)
        while (local_stats := rows.take_step(step, weights)) is not None:
            step = steps.send(self.over_all_tasks(local_stats))
        return step.tree

    def steps(
        self, tree_index: int, root_stats: np.ndarray
    ) -> Generator[LevelSplits, np.ndarray, None]:
        """Yield each level's splits, chosen from the root stats and those sent back at each step.

        Only the smaller child of each split is aggregated. Its sibling is derived by histogram
        subtraction from the parent.
        """
        num_bins = len(self.cells.codes)
        totals = root_stats[:, self.cells.columns == 0].sum(axis=1, keepdims=True)
        histogram = Histogram(
            np.zeros(num_bins, np.intp), np.arange(num_bins), root_stats
        )
        histogram = self._usable(
            histogram.where(self.cells.offered(self.settings, tree_index)), totals
        )
        levels = [self._leaves(np.ones(1, np.int32), totals, 0)]
        num_nodes = 1
        while True:
            level = levels[-1]
            split_nodes, totals = self._split(level, totals, histogram)
            smaller = get_smaller_child_indices(totals[0])
            if not len(split_nodes):
                break
            level["left"][split_nodes] = num_nodes + 2 * np.arange(len(split_nodes))
            numbers = (2 * level["number"][split_nodes, None] + np.arange(2)).reshape(
                -1
            )
            levels.append(self._leaves(numbers, totals, num_nodes))
            num_nodes += len(numbers)
            if len(levels) > self.settings.max_depth:
                break
            node_to_split = np.full(len(level), -1)
            node_to_split[split_nodes] = np.arange(len(split_nodes))
            parents = histogram._replace(nodes=node_to_split.take(histogram.nodes))
            if parents.nodes.min() < 0:
                parents = parents.where(parents.nodes >= 0)
            smaller_stats = yield LevelSplits(
                level, smaller, parents.nodes * num_bins + parents.cells
            )
            histogram = self._handed_down(parents, totals, smaller, smaller_stats)
        yield LevelSplits(level, smaller, tree=np.concatenate(levels, dtype=NODE_DTYPE))

    def _handed_down(
        self,
        parents: Histogram,
        totals: np.ndarray,
        smaller: np.ndarray,
        smaller_stats: np.ndarray,
    ) -> Histogram:
        """Build the children's histogram. Bins pruned from a parent stay pruned."""
        nodes = smaller.take(parents.nodes)
        children = (
            self._usable(Histogram(nodes, parents.cells, smaller_stats), totals),
            self._usable(
                Histogram(nodes ^ 1, parents.cells, parents.amounts - smaller_stats),
                totals,
            ),
        )
        return Histogram(*(np.concatenate(parts, axis=-1) for parts in zip(*children)))

    def _leaves(
        self, numbers: np.ndarray, totals: np.ndarray, offset: int
    ) -> np.ndarray:
        level = np.zeros(len(numbers), NODE_DTYPE)
        count = totals[0]
        total = totals[1] * self.unit
        level["number"], level["left"] = numbers, offset + np.arange(len(numbers))
        level["n"], level["residual_sum"] = count, total
        level["value"] = (
            self.settings.learning_rate * self.settings.mean_pull(count, total)[0]
        )
        return level

    def _usable(self, histogram: Histogram, totals: np.ndarray) -> Histogram:
        """Prune the bins on which neither their node nor any of its descendants can split."""
        min_rows = max(self.settings.min_child_weight, 1)
        bin_counts = histogram.amounts[0]
        node_counts = np.where(totals[0] >= 2 * min_rows, totals[0], 0).take(
            histogram.nodes
        )
        min_counts = np.where(self.cells.is_number, 1, min_rows).take(histogram.cells)
        return histogram.where(
            np.minimum(bin_counts, node_counts - bin_counts) >= min_counts
        )

    def _score(self, stats: np.ndarray) -> np.ndarray:
        return np.multiply(*self.settings.mean_pull(stats[0], stats[1] * self.unit))

    def _split(
        self, level: np.ndarray, totals: np.ndarray, histogram: Histogram
    ) -> tuple[np.ndarray, np.ndarray]:
        """Set each node's best split in place; return the split nodes and their child totals."""
        nodes, bins, right, nulls_right = self._candidates(histogram, totals)
        left = totals.take(nodes, axis=1) - right
        gains = self._score(left) + self._score(right) - self._score(totals).take(nodes)
        has_min_rows = np.minimum(left[0], right[0]) >= max(
            self.settings.min_child_weight, 1
        )
        gains *= has_min_rows & (gains >= self.settings.gamma)
        max_gains = np.zeros(len(level))
        np.maximum.at(max_gains, nodes, gains)
        top_candidates = np.flatnonzero((gains > 0) & (gains == max_gains.take(nodes)))
        split_nodes, first_indices = np.unique(nodes[top_candidates], return_index=True)
        best = top_candidates[first_indices]

        best_bins = bins[best]
        low_codes = self.cells.codes[best_bins]
        level["column"][split_nodes], level["low"][split_nodes] = (
            self.cells.columns[best_bins],
            low_codes,
        )
        numeric_spans = NULL_CODE - low_codes + nulls_right[best]
        level["span"][split_nodes] = np.where(
            self.cells.is_number[best_bins], numeric_spans, 1
        )
        level["gain"][split_nodes] = gains[best]
        return split_nodes, np.dstack([left[:, best], right[:, best]]).reshape(2, -1)

    def _candidates(
        self, histogram: Histogram, totals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the node, bin, right-child stats and null direction of every candidate split.

        A categorical split sends one category right; a numeric split sends a bin and all higher
        ones. If a node has nulls, both directions are tried. Otherwise, nulls seen at prediction
        time default to the larger child.
        """
        nodes, bins = histogram.nodes, histogram.cells
        numeric = np.flatnonzero(self.cells.is_number.take(bins))
        stats = histogram.amounts.take(numeric, axis=1)
        starts, lengths = find_runs(nodes[numeric], self.cells.columns[bins[numeric]])
        first = np.repeat(starts, lengths)
        last = np.repeat(starts + lengths - 1, lengths)
        prefix_sums = stats.cumsum(axis=1)
        suffix_sums = prefix_sums.take(last, axis=1) - prefix_sums + stats
        right = histogram.amounts.copy()
        right[:, numeric] = suffix_sums

        with_nulls = np.flatnonzero(self.cells.codes[bins[numeric[first]]] == NULL_CODE)
        duplicated = numeric[with_nulls]
        nulls_right = 2 * right[0] > totals[0].take(nodes)
        nulls_right[duplicated] = False
        return (
            np.concatenate([nodes, nodes[duplicated]]),
            np.concatenate([bins, bins[duplicated]]),
            np.hstack(
                [right, suffix_sums[:, with_nulls] + stats[:, first[with_nulls]]]
            ),
            np.concatenate([nulls_right, np.ones(len(duplicated), bool)]),
        )


def predict_tree(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the tree's prediction for each row. ``codes`` has shape ``(columns, rows)``."""
    router = RowRouter(codes)
    predictions = np.zeros(codes.shape[1])
    router.follow(tree)
    router.add_values(tree, predictions)
    return predictions
