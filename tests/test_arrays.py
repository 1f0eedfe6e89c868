"""Tests for ragged arrays and array helpers, using Python lists as the reference."""

from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from payloom.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find,
    mix64,
    find_runs,
    hash_to_buckets,
)

ROWS = st.lists(st.lists(st.integers(-3, 3), max_size=6), max_size=8)


def make_ragged(rows):
    return RaggedArray(
        np.array(sum(rows, []), np.int64), lengths_to_offsets(list(map(len, rows)))
    )


def as_lists(ragged):
    return [row.tolist() for row in ragged]


@settings(max_examples=200)
@given(ROWS)
def test_arrow_slicing_and_reordering_preserve_rows(rows):
    ragged = make_ragged(rows)
    assert (
        as_lists(RaggedArray.from_binary(ragged.to_binary()[1:], np.int64)) == rows[1:]
    )
    assert as_lists(RaggedArray.from_lists(ragged.to_lists()[1:])) == rows[1:]
    assert as_lists(ragged.take(np.arange(len(rows))[::-1])) == rows[::-1]


@settings(max_examples=200)
@given(ROWS)
def test_sums_and_counts_are_computed_per_row(rows):
    distinct, counts = make_ragged(rows).counted()
    actual = [list(zip(*pair)) for pair in zip(distinct, distinct.with_values(counts))]
    assert actual == [sorted(Counter(row).items()) for row in rows]
    assert make_ragged(rows).sums().tolist() == list(map(sum, rows))


@settings(max_examples=200)
@given(st.lists(st.integers(0, 5)))
def test_run_lengths_and_lookups(values):
    array = np.array(values, np.int64)
    assert find_runs(array)[1].tolist() == [
        len(list(run)) for _, run in groupby(values)
    ]
    matches = list(zip(*find(np.array([1, 4]), array)))
    assert matches == [
        (index, value // 4) for index, value in enumerate(values) if value in (1, 4)
    ]


def test_evenly_spaced_ids_hash_to_balanced_buckets():
    counts = np.bincount(hash_to_buckets(mix64(np.arange(0, 2**26, 1024)), 16))
    assert len(counts) == 16 and counts.max() < 1.1 * counts.min()
