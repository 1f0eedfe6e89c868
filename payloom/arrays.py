"""NumPy utilities for vectorized batch processing within a Spark task."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

_MIX_STEPS = (
    (np.uint64(30), np.uint64(0xBF58476D1CE4E5B9)),
    (np.uint64(27), np.uint64(0x94D049BB133111EB)),
)


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash salted integers to 64 bits using the bijective SplitMix64 finalizer."""
    mixed = _apply_mix_steps(values, salt)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def is_hash_below(values: np.ndarray, salt: int, threshold: int) -> np.ndarray:
    """Return the mask ``mix64(values, salt) < threshold``. The threshold must be a multiple of 4."""
    if not 0 < threshold < 2**64:
        return np.full(values.shape, threshold > 0)
    # The final xorshift only matters when the high bits match the threshold's, so shift that instead.
    mixed = _apply_mix_steps(values, salt)
    mixed ^= np.uint64(threshold >> 31)
    return mixed < np.uint64(threshold)


def _apply_mix_steps(values: np.ndarray, salt: int) -> np.ndarray:
    increment = np.uint64((0x9E3779B97F4A7C15 + salt) % 2**64)
    mixed = values.astype(np.uint64, copy=False) + increment
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed


def hash_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to buckets ``0 .. num_buckets - 1`` using their high 32 bits."""
    return (((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's dense rank. Deduplicates before sorting."""
    encoded = pa.array(values).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks.take(encoded.indices.to_numpy())


def build_sort_keys(matrix: np.ndarray) -> np.ndarray:
    """Encode each column of an integer matrix as one integer, preserving lexicographic order."""
    keys = np.zeros(matrix.shape[1], np.int64)
    cardinality = 1
    for distinct, ranks in map(ranked, matrix):
        if cardinality * len(distinct) >= 2**63:
            distinct_keys, keys = ranked(keys)
            cardinality = len(distinct_keys)
        keys = keys * len(distinct) + ranks
        cardinality = cardinality * len(distinct)
    return keys


def find(sorted_array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``values`` found in ``sorted_array`` and their positions in it."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    match_indices = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return match_indices, positions[match_indices]


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> Self:
        """Read each value of a string or binary column without nulls as an array of ``dtype``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        raw_bytes = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(
            raw_bytes.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    @classmethod
    def from_lists(cls, column: pa.ListArray) -> Self:
        """Build a ragged array from an Arrow list column without nulls."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    def to_binary(self) -> pa.Array:
        """Serialize each row as one binary value, avoiding per-element overhead in Spark."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same row offsets and the given values."""
        return type(self)(values, self.bounds)

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return type(self)(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self, dtype: DTypeLike = None) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to 0."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=dtype
        )
        sums = np.zeros(len(self), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums

    def counted(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.bounds] = True
        starts = np.flatnonzero(is_run_start)
        distinct = type(self)(
            sorted_rows.values[starts[:-1]], np.searchsorted(starts, self.bounds)
        )
        return distinct, np.diff(starts)
