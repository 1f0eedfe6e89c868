"""Tests that cohort aggregates match row-level sums when cohort sizes are heavily skewed."""

import numpy as np

from payloom.arrays import RaggedArray, lengths_to_offsets, mix64
from payloom.learning.cohorts import Cohorts
from payloom.learning.trees import TreeSettings


def test_cohort_sums_avoid_per_row_predictions_and_cumulative_sums(monkeypatch):
    sizes = np.array([*range(1, 120), *[1] * 17_000, 700, 5000])
    settings = TreeSettings()
    ids = RaggedArray(np.arange(sizes.sum()), lengths_to_offsets(sizes))
    labels = ids.values % 97 - 40.0
    cohorts = Cohorts(np.arange(len(sizes))[None], ids, labels, 0.5)
    cohorts.predicted[:] = cohorts.codes[0] % 13
    residuals = 2 * (labels - ids.owners % 13)
    expected, actual = np.zeros((2, len(sizes)), complex)
    is_sampled = settings.draws(mix64(ids.values), 3) < settings.row_share
    np.add.at(expected, ids.owners, (residuals + 1j) * is_sampled)

    with monkeypatch.context() as patch:
        patch.delattr(np, "repeat")
        patch.delattr(np, "cumsum")
        weights = cohorts.drawn(settings, 3)
        error_sum = cohorts.error_sum()
    np.add.at(actual, cohorts.codes[0], weights)
    assert np.array_equal(actual, expected)
    assert (error_sum, cohorts.label_sum()) == (
        np.abs(residuals).sum(),
        2 * labels.sum(),
    )
