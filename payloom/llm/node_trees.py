"""Gradient-boosted trees for binary classification, small enough to score millions of nodes."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from payloom.llm.factorization import sigmoid

_NUM_BINS = 32
_LEAF_L2_PENALTY = 2.0


@dataclass(frozen=True)
class NodeTrees:
    """Complete binary trees in heap order: node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float,
    ) -> Self:
        """Fit by Newton boosting on logistic loss, using histograms of quantile-binned features."""
        num_rows, num_features = rows.shape
        bin_edges = np.full((num_features, _NUM_BINS), np.inf, np.float32)
        if num_rows:
            bin_edges[:, :-1] = np.quantile(
                rows, np.linspace(0, 1, _NUM_BINS)[:-1], 0, method="lower"
            ).T
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T)], np.uint8
        )
        shape = (trees, 2**depth)
        model = cls(
            np.zeros(shape, np.intp), np.zeros(shape, np.float32), np.zeros(shape)
        )
        logits = np.zeros(num_rows)
        row_indices = np.arange(num_rows)
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probs = sigmoid(logits)
            grad_hess = np.array([labels - probs, probs * (1 - probs)])
            nodes = np.zeros(num_rows, np.intp)
            histograms = _build_histograms(bins, nodes, 1, grad_hess)
            for level_size in 2 ** np.arange(depth):
                if level_size > 1:
                    histograms = _build_child_histograms(
                        histograms, bins, nodes, grad_hess
                    )
                split_features, split_bins = _find_best_splits(histograms)
                features[level_size : 2 * level_size] = split_features
                thresholds[level_size : 2 * level_size] = bin_edges[
                    split_features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[split_features[nodes], row_indices] > split_bins[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, values, len(leaves)) for values in grad_hess
            )
            leaves[:] = learning_rate * grad_sum / (hess_sum + _LEAF_L2_PENALTY)
            logits += leaves[nodes]
        return model

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row."""
        flat_values = np.ascontiguousarray(rows).reshape(-1)
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        logits = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(len(leaves).bit_length() - 1):
                values = flat_values.take(row_offsets + features.take(nodes))
                nodes += nodes + (values > thresholds.take(nodes))
            logits += leaves.take(nodes - len(leaves))
        return logits


def _build_histograms(
    bins: np.ndarray, nodes: np.ndarray, num_nodes: int, grad_hess: np.ndarray
) -> np.ndarray:
    """Sum the negative gradients and the Hessians by node, feature and bin."""
    offsets, sums = nodes * _NUM_BINS, []
    for feature_bins in bins:
        flat_bins = offsets + feature_bins
        sums.append(
            [
                np.bincount(flat_bins, values, num_nodes * _NUM_BINS)
                for values in grad_hess
            ]
        )
    return (
        np.array(sums, float)
        .reshape(len(bins), 2, num_nodes, _NUM_BINS)
        .transpose(1, 2, 0, 3)
    )


def _build_child_histograms(
    parent_hists: np.ndarray, bins: np.ndarray, nodes: np.ndarray, grad_hess: np.ndarray
) -> np.ndarray:
    """Build the smaller child's histogram and subtract it from the parent's to get the sibling."""
    num_parents = parent_hists.shape[1]
    smaller_children = (
        np.bincount(nodes, minlength=2 * num_parents)
        .reshape(num_parents, 2)
        .argmin(axis=1)
    )
    smaller_children += 2 * np.arange(num_parents)
    rows = np.flatnonzero(smaller_children[nodes // 2] == nodes)
    smaller_hists = _build_histograms(
        bins.take(rows, 1), nodes[rows] // 2, num_parents, grad_hess.take(rows, 1)
    )
    child_hists = np.repeat(parent_hists - smaller_hists, 2, axis=1)
    child_hists[:, smaller_children] = smaller_hists
    return child_hists


def _find_best_splits(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    left = histograms.cumsum(axis=-1)
    sides = left, left[..., -1:] - left
    gains = sum(
        grad_sum * grad_sum / (hess_sum + _LEAF_L2_PENALTY)
        for grad_sum, hess_sum in sides
    )
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), _NUM_BINS)
