"""Tests that models trained in lockstep on one worker group match those trained separately."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from payloom import team
from payloom.learning import boosting
from payloom.learning.trees import FeatureBins, TreeGrower, TreeSettings, predict_tree

INPUTS = boosting.FeatureColumns(["years"], ["kind"])
PATIENCE = 4
CANDIDATES = {
    1: TreeSettings(trees=14, max_depth=2),
    2: TreeSettings(trees=40, max_depth=12, learning_rate=0.9, colsample=0.7),
    3: TreeSettings(trees=12, max_depth=9, min_child_weight=3, reg_alpha=40, seed=1),
    4: TreeSettings(trees=40, gamma=1e30),
}


def run_in_team(work_dir, num_workers, worker_fn):
    """Run ``worker_fn`` on each partition of synthetic data; return the first worker's result."""
    rng = np.random.default_rng(0)
    ids = np.arange(3000)
    years = rng.choice([np.nan, *range(20)], 3000)
    kinds = rng.integers(30, size=3000)
    salaries = np.nan_to_num(years) * 50 + kinds * 20 + rng.normal(0, 200, 3000)
    table = pa.table(
        dict(years=years, kind=kinds, id=ids, salary=salaries, _fitted=ids % 5 > 0)
    )

    def run_worker(rank):
        return worker_fn(
            table.take(ids[rank::num_workers]),
            team.Team(work_dir.as_uri(), rank, num_workers),
        )

    with ThreadPoolExecutor(num_workers) as pool:
        return list(pool.map(run_worker, range(num_workers)))[0]


def run_candidate_comparison(work_dir, num_workers, reports):
    with team.Team(work_dir.as_uri(), 0, num_workers).listening(reports.append):
        run_in_team(
            work_dir,
            num_workers,
            partial(
                boosting._evaluate_candidates_on_worker, INPUTS, CANDIDATES, PATIENCE
            ),
        )


@pytest.fixture
def errors_alone(tmp_path):
    def compute_validation_errors(key):
        def fit_candidate(*args):
            return boosting._fit_on_worker(INPUTS, CANDIDATES[key], PATIENCE, *args)

        return run_in_team(tmp_path / f"alone-{key}", 1, fit_candidate)[1].held_out

    return [(key, compute_validation_errors(key)) for key in CANDIDATES]


@pytest.mark.parametrize("size", [1, 2, 6])
def test_lockstep_validation_errors_match_separate_fits(tmp_path, errors_alone, size):
    run_candidate_comparison(tmp_path, size, reports := [])
    assert sorted((key, curves.held_out) for key, curves in reports) == errors_alone


def test_retry_keeps_completed_fits_and_resumes_unfinished_fits(
    tmp_path, errors_alone, monkeypatch
):
    original_grow = boosting.grow_in_step
    tree_numbers = []

    def flaky_grow(fits, tree_number, *args):
        tree_numbers.append(tree_number)
        if len(tree_numbers) == 12:
            raise ConnectionError
        return original_grow(fits, tree_number, *args)

    monkeypatch.setattr(boosting, "grow_in_step", flaky_grow)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 10)
    with pytest.raises(ConnectionError):
        run_candidate_comparison(tmp_path, 1, reports_before_failure := [])
    run_candidate_comparison(tmp_path, 1, reports := [])
    assert set(dict(reports_before_failure)) == {2, 4} and tree_numbers[12:] == [
        11,
        12,
        13,
        14,
    ]
    assert sorted((key, curves.held_out) for key, curves in reports) == errors_alone


def test_reports_are_delivered_while_workers_are_running(spark, tmp_path):
    def report_and_wait_for_ack(partition, group):
        group.report(0, "receipt")
        deadline = time.monotonic() + 30
        while not (tmp_path / "receipt").exists() and time.monotonic() < deadline:
            time.sleep(0.05)
        return (tmp_path / "receipt").exists()

    df = spark.range(1)
    assert team.run_worker_group(
        df, "id", 1, report_and_wait_for_ack, lambda name: (tmp_path / name).touch()
    )


def test_tree_with_many_leaves_and_features_fits_every_row_exactly():
    ids = np.arange(2**17)
    codes = np.array(
        [*[np.full_like(ids, 7)] * 56, *(ids >> bit & 1 for bit in range(17))]
    )
    bins = FeatureBins.of(list(map(np.unique, codes)), len(codes))
    row_bins = np.searchsorted(bins.columns, np.arange(len(codes)))[:, None] + codes % 7
    grower = TreeGrower(
        TreeSettings(max_depth=17, learning_rate=1),
        bins,
        1.0,
        lambda histogram: histogram,
    )
    assert np.array_equal(predict_tree(grower.grow(1, row_bins, ids * 1.0), codes), ids)
