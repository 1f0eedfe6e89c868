"""Test all-reduce across worker groups of any size, and deterministic hash-based sampling."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from payloom import team
from payloom.arrays import mix64, is_hash_below


@pytest.mark.parametrize("size", [1, 2, 3, 6, 12])
def test_all_reduce_returns_global_sum_to_every_worker(tmp_path, monkeypatch, size):
    monkeypatch.setattr(team, "_LONGEST_WAIT", 20)

    def run_worker(rank):
        worker_group = team.Team(tmp_path.as_uri(), rank, size)
        return [worker_group.combined(step << rank, np.add) for step in (1, 2)]

    with ThreadPoolExecutor(size) as pool:
        assert (
            list(pool.map(run_worker, range(size)))
            == [[2**size - 1, 2 * (2**size - 1)]] * size
        )


def test_worker_count_is_power_of_two_unless_input_is_large(spark):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set(team.WORKER_COUNT_SETTING, 3)
    assert [
        team.choose_worker_count(session, row_count) for row_count in (10**5, 10**7)
    ] == [
        min(2, parallelism),
        min(3, parallelism),
    ]


def test_is_hash_below_matches_full_hash_comparison_near_threshold():
    keys = np.arange(200)
    hashes = mix64(keys, 7).tolist()
    thresholds = [
        0,
        2**64,
        *(value // 4 * 4 + offset for value in hashes for offset in (0, 4)),
    ]
    for threshold in thresholds:
        assert is_hash_below(keys, 7, threshold).tolist() == [
            value < threshold for value in hashes
        ]
