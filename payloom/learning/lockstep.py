"""Train several fits on the same rows in lockstep, one tree level at a time, on a team of workers.

The fits share the prepared rows, each tree's row sample and every message. All workers build local
histograms for all fits, but each fit's splits are chosen by one worker and broadcast to the rest.
"""

from collections.abc import Sequence
from operator import or_
from typing import NamedTuple

import numpy as np

from payloom.learning.cohorts import Cohorts
from payloom.learning.tally import HistogramBuilder
from payloom.learning.trees import TreeGrower, BinnedRows
from payloom.team import Team

_PartialSums = dict[int, np.ndarray]


class WorkerFitState(NamedTuple):
    """One worker's state for a fit. ``errors`` is the held-out error history across all workers."""

    grower: TreeGrower
    fitted: Cohorts
    held_out: Cohorts
    errors: list[float]

    @property
    def state(self) -> tuple[np.ndarray, np.ndarray, list[float]]:
        """The mutable state carried from one tree to the next."""
        return self.fitted.predicted, self.held_out.predicted, self.errors

    def add(self, tree: np.ndarray) -> float:
        """Add a tree to the predictions and return the held-out error sum.

        The training rows must already be routed to the tree's leaves.
        """
        self.fitted.router.add_values(tree, self.fitted.predicted)
        self.held_out.router.follow(tree)
        self.held_out.router.add_values(tree, self.held_out.predicted)
        self.fitted.router.restart()
        self.held_out.router.restart()
        return self.held_out.error_sum()


def grow_in_step(
    fits: Sequence[WorkerFitState], tree: int, tally: HistogramBuilder, team: Team
) -> list[float]:
    """Grow the tree with index ``tree`` for each fit; return this worker's held-out error sums."""
    weights, histograms, errors = {}, {}, [0.0] * len(fits)
    for index, fit in enumerate(fits):
        weights[index] = fit.fitted.drawn(fit.grower.settings, tree)
        histograms[index] = tally.of_all(weights[index])
    histograms = team.combined(histograms, _merge_partial_sums)
    assigned = range(team.member, len(fits), team.size)
    generators = {
        index: fits[index].grower.steps(tree, histograms[index]) for index in assigned
    }
    steps = {index: next(generator) for index, generator in generators.items()}
    while True:
        histograms = {}
        for index, step in team.combined(steps, or_).items():
            histogram = BinnedRows(fits[index].fitted.router, tally).take_step(
                step, weights[index]
            )
            if histogram is None:
                errors[index] = fits[index].add(step.tree)
            else:
                histograms[index] = histogram
        if not histograms:
            return errors
        histograms = team.combined(histograms, _merge_partial_sums)
        steps = {
            index: generators[index].send(histograms[index])
            for index in assigned
            if index in histograms
        }


def _merge_partial_sums(ours: _PartialSums, theirs: _PartialSums) -> _PartialSums:
    return {index: histogram + theirs[index] for index, histogram in ours.items()}
