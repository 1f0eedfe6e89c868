"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the Bauer-Cox-Rosone (BCR) algorithm. The strings are treated as the rows of a matrix,
and each step inserts the suffixes that start in one column, from the last column to the first. A
file stores, for all suffixes so far in sorted order, the preceding symbol and the LCP length with
the previous suffix. Each step reads that file sequentially in one pass and writes the next one,
computing the insert positions for the following column as it writes.
"""

import uuid
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from payloom.arrays import RaggedArray, lengths_to_offsets

END_MARKER = 0
LONGEST_STRING = LARGEST_SYMBOL = 2**16 - 1


class _BwtEdits(NamedTuple):
    """One step's inserts (with a string index) and LCP updates (index -1), sorted by position."""

    positions: np.ndarray
    common: np.ndarray
    strings: np.ndarray


@dataclass(frozen=True)
class CollectionBwt:
    """``symbols[i]`` precedes the ``i``-th smallest suffix, and ``common[i]`` is that suffix's LCP
    length with the previous one. Each string has a distinct end marker, so no match extends past
    the end of a string. End markers sort first, in string order.
    """

    strings: RaggedArray
    symbols: np.ndarray
    common: np.ndarray

    @classmethod
    def build(
        cls, strings: RaggedArray, scratch_uri: str, block_size: int = 2**17
    ) -> Self:
        """Build the BWT of strings whose symbols range from 1 to ``LARGEST_SYMBOL``.

        Intermediate files go to a unique directory under ``scratch_uri`` that is deleted
        afterwards, so retried or speculative tasks never see another attempt's files.
        """
        if strings.lengths.max(initial=0) > LONGEST_STRING:
            raise ValueError(f"A string may have at most {LONGEST_STRING} symbols")
        fs, root = FileSystem.from_uri(scratch_uri)
        temp_dir = f"{root}/{uuid.uuid4().hex}"
        fs.create_dir(temp_dir)
        try:
            final_path = _insert_columns(strings, fs, temp_dir, block_size)
            with fs.open_input_stream(final_path) as source:
                entries = np.frombuffer(source.read_buffer(), np.uint32)
        finally:
            fs.delete_dir(temp_dir)
        return cls(
            strings, entries.astype(np.uint16), (entries >> 16).astype(np.uint16)
        )

    def longest_repeats(self) -> RaggedArray:
        """Return, for each string position, the length of the longest match starting elsewhere.

        This is the larger of a suffix's LCP lengths with its two neighbours. Applying the
        LF-mapping from the end markers, one column at a time, recovers each suffix's position.
        """
        max_lcp = np.maximum(self.common, np.append(self.common[1:], 0))
        lf_mapping = np.empty(len(self.symbols), np.int64)
        lf_mapping[np.argsort(self.symbols, kind="stable")] = np.arange(
            len(self.symbols)
        )
        repeat_lengths = np.zeros(len(self.strings.values), np.int32)
        suffixes = np.arange(len(self.strings))
        positions = self.strings.bounds[1:]
        while (active := self.symbols[suffixes] != END_MARKER).any():
            suffixes = lf_mapping[suffixes[active]]
            positions = positions[active] - 1
            repeat_lengths[positions] = max_lcp[suffixes]
        return self.strings.with_values(repeat_lengths)


def _insert_columns(
    strings: RaggedArray, fs: FileSystem, temp_dir: str, block_size: int
) -> str:
    """Run all steps and return the final file's path. Entries are packed as ``lcp << 16 | symbol``.

    A string is added only once its end is reached, which keeps the intermediate files small.
    """
    alphabet_size = int(strings.values.max(initial=END_MARKER)) + 1
    max_length = strings.lengths.max(initial=-1)
    delimited = np.insert(strings.values, strings.bounds[:-1], END_MARKER).astype(
        np.uint32
    )
    marker_offsets = strings.bounds[:-1] + np.arange(len(strings))
    scanner = _EditScanner(alphabet_size)
    fs.open_output_stream(f"{temp_dir}/{max_length + 1}").close()
    for step in range(max_length, -1, -1):
        edits = scanner.next_edits(strings.lengths, step)
        scanner = _EditScanner(alphabet_size)
        column_symbols = delimited[marker_offsets + np.minimum(strings.lengths, step)]
        num_entries = np.maximum(strings.lengths - step + 1, 0).sum()
        with (
            fs.open_input_stream(f"{temp_dir}/{step + 1}") as source,
            fs.open_output_stream(f"{temp_dir}/{step}") as sink,
        ):
            for start in range(0, num_entries, block_size):
                end = min(start + block_size, num_entries)
                block, string_ids = _merge_block(
                    source, start, end, edits, column_symbols
                )
                sink.write(block)
                scanner.feed(block, string_ids)
        fs.delete_file(f"{temp_dir}/{step + 1}")
    return f"{temp_dir}/0"


def _merge_block(
    source: pa.NativeFile,
    start: int,
    end: int,
    edits: _BwtEdits,
    column_symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return entries ``start`` to ``end`` of the next file and the string index of each insert."""
    in_block = slice(*np.searchsorted(edits.positions, [start, end]))
    positions = edits.positions[in_block] - start
    edit_string_ids = edits.strings[in_block]
    string_ids = np.full(end - start, -1, np.int32)
    string_ids[positions] = edit_string_ids
    is_insert = edit_string_ids >= 0
    existing = source.read_buffer(4 * (len(string_ids) - np.count_nonzero(is_insert)))
    block = np.empty(len(string_ids), np.uint32)
    block[string_ids < 0] = np.frombuffer(existing, np.uint32)
    block[positions[is_insert]] = column_symbols[edit_string_ids[is_insert]]
    block[positions] = edits.common[in_block] << 16 | block[positions] & 0xFFFF
    return block, string_ids


class _EditScanner:
    """Computes the next step's edits from a stream of file blocks.

    If symbol ``c`` precedes a new suffix ``s``, then the rank of ``cs`` among the suffixes that
    start with ``c`` is the number of earlier occurrences of ``c`` in the file. Its LCP with the
    previous suffix is one more than the minimum LCP since the last such occurrence. The same
    applies to the next occurrence of ``c``, whose suffix gets ``cs`` as its new predecessor.

    Only the last entry for each symbol is carried over between blocks, along with the minimum LCP
    of the entries skipped before it.
    """

    def __init__(self, alphabet_size: int) -> None:
        self.seen = np.zeros(alphabet_size, np.int64)
        self.entries = np.empty(0, np.uint32)
        self.owners = np.empty(0, np.int32)
        self.found = [
            tuple(np.empty(0, dtype) for dtype in (np.uint16, int, np.uint32, np.int32))
        ]

    def feed(self, block: np.ndarray, string_ids: np.ndarray) -> None:
        """Process the next block."""
        num_carried = len(self.entries)
        is_carried = self.seen > 0
        entries = np.append(self.entries, block)
        string_ids = np.append(self.owners, string_ids)
        symbols = entries.astype(np.uint16)
        lcp = (entries >> 16).astype(np.uint16)
        order = np.argsort(symbols, kind="stable")
        alphabet = np.arange(len(self.seen), dtype=np.uint16)
        bucket_offsets = np.append(
            np.searchsorted(symbols, alphabet, sorter=order), len(order)
        )

        needs_edit = (string_ids >= 0).take(order)
        needs_edit[1:] |= needs_edit[:-1].copy()
        sorted_indices = bucket_offsets[END_MARKER + 1] + np.flatnonzero(
            needs_edit[bucket_offsets[END_MARKER + 1] :]
        )
        sorted_indices = sorted_indices[order[sorted_indices] >= num_carried]
        positions = order[sorted_indices]
        edit_symbols = symbols[positions]
        ranks = (self.seen - is_carried - bucket_offsets[:-1])[
            edit_symbols
        ] + sorted_indices
        range_starts = np.where(ranks > 0, order[sorted_indices - 1] + 1, positions)
        edit_lcp = np.where(
            ranks > 0,
            _range_min(lcp, range_starts, positions) + np.uint32(1),
            np.uint32(0),
        )
        self.found.append((edit_symbols, ranks, edit_lcp, string_ids[positions]))

        self.seen += np.diff(bucket_offsets) - is_carried
        last_positions = np.sort(order[bucket_offsets[1:][self.seen > 0] - 1])
        min_lcp = np.minimum.reduceat(lcp, np.append(0, last_positions[:-1] + 1))
        self.entries, self.owners = (
            min_lcp.astype(np.uint32) << 16 | symbols[last_positions],
            string_ids[last_positions],
        )

    def next_edits(self, lengths: np.ndarray, column: int) -> _BwtEdits:
        """Return the next column's edits, including end markers for the strings that end there."""
        symbols, ranks, lcp, string_ids = map(np.concatenate, zip(*self.found))
        active_ids = np.flatnonzero(lengths >= column)
        marker_positions = np.flatnonzero(lengths[active_ids] == column)
        positions = (
            lengths_to_offsets(np.append(len(active_ids), self.seen[END_MARKER + 1 :]))[
                symbols
            ]
            + ranks
        )
        order = np.argsort(positions)
        return _BwtEdits(
            np.append(marker_positions, positions[order]),
            np.append(np.zeros(len(marker_positions), np.uint32), lcp[order]),
            np.append(active_ids[marker_positions], string_ids[order]),
        )


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each inclusive range ``values[start : end + 1]``."""
    # In descending order, the gaps between ranges are empty slices that reduceat does not scan.
    order = np.argsort(starts)[::-1]
    bounds = np.column_stack([starts[order], ends[order] + 1]).reshape(-1)
    minima = np.empty(len(order), values.dtype)
    minima[order] = np.minimum.reduceat(np.append(values, values[:1]), bounds)[::2]
    return minima
