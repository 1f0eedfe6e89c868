"""Tests for permutation importance predictions against manually permuted features."""

import numpy as np
import pytest

from payloom.learning.boosting import TreeEnsemble, FeatureColumns
from tests.support import SMALL_TREE_SETTINGS


def test_predictions_are_recomputed_only_for_changed_inputs(monkeypatch):
    batch_sizes = []

    def fake_predict(ensemble, codes):
        batch_sizes.append(codes.shape[1])
        return codes.sum(axis=0)

    monkeypatch.setattr(TreeEnsemble, "values", fake_predict)
    ensemble = TreeEnsemble(
        FeatureColumns([], ["a", "b"]), SMALL_TREE_SETTINGS, 0.0, []
    )
    predictions = ensemble.swapped_values(
        np.array([[1, 2], [10, 20]]), np.array([[1, 3], [10, 20]])
    )
    assert predictions.tolist() == [[11, 22], [11, 23], [11, 22]] and batch_sizes == [3]
