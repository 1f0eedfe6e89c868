"""Route a fixed set of rows through any number of decision trees."""

from copy import copy
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from payloom.arrays import lengths_to_offsets, ranked

# Paths through the upper levels must fit in one byte.
_MAX_PATHS = 64
_MAX_CACHED_PREDICATES = 512
_ROWS_PER_BLOCK = 2**14


def goes_right(
    low: np.ndarray, span: np.ndarray, codes: np.ndarray | int
) -> np.ndarray:
    """Return whether each code is in its split's range ``[low, low + span)``, which may wrap."""
    unsigned_dtype = f"u{span.itemsize}"
    return (codes - low).view(unsigned_dtype) < span.view(unsigned_dtype)


def get_smaller_child_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the smaller node in each sibling pair, given a level's row counts."""
    return np.arange(0, len(counts), 2) + (counts[1::2] < counts[0::2])


class _PackedRanks(NamedTuple):
    """Each row's per-column ranks, bit-packed into 64-bit ``words``.

    ``word`` and ``mask`` locate each column's bit field. ``below`` holds the number of the column's
    distinct codes that are less than each known code, shifted into that field.
    """

    words: list[np.ndarray]
    word: np.ndarray
    mask: np.ndarray
    below: np.ndarray

    @classmethod
    def of(cls, ranks: np.ndarray, known: int) -> Self:
        """Pack ``ranks`` into bit fields, where ``known`` is the number of distinct codes."""
        words, fields, bit_offset = [], [], 64
        for column in ranks:
            below = lengths_to_offsets(np.bincount(column, minlength=known) > 0).astype(
                np.uint64
            )
            num_bits = int(below[-1]).bit_length() or 1
            if bit_offset + num_bits > 64:
                words.append(np.zeros(len(column), np.uint64))
                bit_offset = 0
            below <<= np.uint64(bit_offset)
            words[-1] |= below.take(column)
            fields.append(
                (len(words) - 1, np.uint64((2**num_bits - 1) << bit_offset), below)
            )
            bit_offset += num_bits
        return cls(words, *map(np.array, zip(*fields)))


class RowRouter:
    """Tracks the current tree node of each row. ``codes`` has shape ``(columns, rows)``.

    Trees often reuse the same split predicates, so their results are cached as bitsets and a split
    in the upper levels is a single intersection. In deeper levels, which have many small nodes,
    each row looks up its split by a *mark* that identifies its node. The larger child inherits its
    parent's mark, so only the smaller child's rows are updated. Codes are stored as ranks, which
    usually take one byte each.
    """

    def __init__(self, codes: np.ndarray) -> None:
        columns = list(map(ranked, codes))
        self._count = codes.shape[1]
        self._known = np.unique(np.concatenate([distinct for distinct, _ in columns]))
        self._ranks = np.empty(codes.shape, np.min_scalar_type(len(self._known)))
        for ranks, (distinct, inverse) in zip(self._ranks, columns):
            ranks[:] = np.searchsorted(self._known, distinct).take(inverse)
        self._everyone = np.packbits(np.ones(self._count, bool))
        self._fields = cache(partial(_PackedRanks.of, self._ranks, len(self._known)))
        self._answers: dict[tuple[int, int, int], np.ndarray] = {}
        self.restart()

    def fork(self) -> Self:
        """Return a router for another in-progress tree, sharing the rows and predicate cache."""
        forked = copy(self)
        forked.restart()
        return forked

    def restart(self) -> None:
        """Reset all rows to the root node."""
        # While bitsets are in use, a row's mark encodes its path from the root.
        self._sets, self._marks = [self._everyone], np.zeros(self._count, np.uint8)
        # The node index of each mark, and the number of nodes in the preceding levels.
        self._nodes, self._passed = np.zeros(1, np.intp), 0

    def descend(self, level: np.ndarray, smaller_children: np.ndarray) -> None:
        """Route the rows through the next level, which must contain at least one split.

        ``smaller_children`` identifies one child of each split by its index in the level below.
        """
        if self._sets and len(self._nodes) == _MAX_PATHS:
            self._marks, self._sets = (
                self._nodes.astype(np.uint16).take(self._marks),
                [],
            )
            self._nodes = np.arange(self._passed + len(level))
            self._level_marks = self._passed + np.arange(len(level))
        if self._sets:
            self._split_sets(level)
            left = np.concatenate([np.arange(self._passed), level["left"]])
            self._nodes = (left.take(self._nodes)[:, None] + np.arange(2)).reshape(-1)
        else:
            self._move_rows(level, smaller_children)
        self._smaller = smaller_children
        self._passed += len(level)

    def rows_at_smaller(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in the latest splits' smaller children, and each row's split index."""
        if not self._sets:
            return self._moved
        node_to_split = np.full(self._passed + 2 * len(self._smaller), -1)
        node_to_split[self._passed + self._smaller] = np.arange(len(self._smaller))
        selected = np.zeros_like(self._everyone)
        for node in self._smaller.tolist():
            selected |= self._sets[node]
        rows = np.flatnonzero(np.unpackbits(selected, count=self._count).view(bool))
        return rows, node_to_split.take(self._nodes).take(
            self._marks.take(rows, mode="wrap"), mode="wrap"
        )

    def follow(self, tree: np.ndarray) -> None:
        """Route the rows from the root of a fully grown tree to its leaves."""
        self.restart()
        depths = np.arange(int(tree["number"][-1]).bit_length() + 1)
        bounds = np.searchsorted(tree["number"], 1 << depths).tolist()
        for level, next_level in pairwise(
            tree[start:end] for start, end in pairwise(bounds)
        ):
            self.descend(level, get_smaller_child_indices(next_level["n"]))

    def add_values(self, tree: np.ndarray, predictions: np.ndarray) -> None:
        """Add the value of each row's current node to ``predictions`` in place."""
        values = tree["value"].take(self._nodes)
        for start in range(0, self._count, _ROWS_PER_BLOCK):
            block = slice(start, start + _ROWS_PER_BLOCK)
            predictions[block] += values.take(self._marks[block], mode="wrap")

    def _split_sets(self, level: np.ndarray) -> None:
        went_right = np.zeros_like(self._everyone)
        children = []
        predicates = zip(*(level[name].tolist() for name in ("column", "low", "span")))
        for parent, (column, low, span) in zip(self._sets, predicates):
            if span:
                right = parent & self._answer(column, low, span)
                went_right |= right
                children += [parent ^ right, right]
        self._sets = children
        self._marks += self._marks
        self._marks += np.unpackbits(went_right, count=self._count)

    def _answer(self, column: int, low: int, span: int) -> np.ndarray:
        bitset = self._answers.pop((column, low, span), None)
        if bitset is None:
            rank_range = self._in_ranks(np.array([low]), np.array([span]))
            bitset = np.packbits(goes_right(*rank_range, self._ranks[column]))
            if len(self._answers) == _MAX_CACHED_PREDICATES:
                del self._answers[next(iter(self._answers))]
        self._answers[column, low, span] = bitset
        return bitset

    def _in_ranks(self, low: np.ndarray, span: np.ndarray) -> np.ndarray:
        """Convert ``(low, span)`` ranges over codes to the equivalent ranges over ranks."""
        end = low + span
        lower, upper = np.searchsorted(self._known, [low, end])
        covers_all = (end < low) & (lower == upper)
        full_range = [[0], [len(self._known)]]
        return np.where(covers_all, full_range, [lower, upper - lower]).astype(
            self._ranks.dtype
        )

    def _move_rows(self, level: np.ndarray, smaller_children: np.ndarray) -> None:
        splits = np.flatnonzero(level["span"])
        is_right = smaller_children & 1
        parent_marks = self._level_marks.take(splits)
        next_mark = len(self._nodes)
        column, low, span, left = (
            level[name][splits] for name in ("column", "low", "span", "left")
        )
        # Ranges wrap around, so the complement of a range is also a range.
        smaller_ranges = np.where(is_right, [low, span], [low + span, -span])
        rows = self._rows_within(parent_marks, column, *smaller_ranges)
        mark_to_split = np.empty(next_mark, np.intp)
        mark_to_split[parent_marks] = np.arange(len(splits))
        row_splits = mark_to_split.take(
            self._marks.take(rows, mode="wrap"), mode="wrap"
        )
        if next_mark + len(splits) > np.iinfo(self._marks.dtype).max:
            self._marks = self._marks.astype(np.intp)
        self._marks[rows], self._moved = row_splits.astype(
            self._marks.dtype
        ) + next_mark, (rows, row_splits)
        self._nodes = np.concatenate([self._nodes, left + is_right])
        self._nodes[parent_marks] = left + 1 - is_right
        self._level_marks = parent_marks.repeat(2)
        self._level_marks[smaller_children] = next_mark + np.arange(len(splits))

    def _rows_within(
        self, marks: np.ndarray, column: np.ndarray, low: np.ndarray, span: np.ndarray
    ) -> np.ndarray:
        """Return the rows that have one of ``marks`` and satisfy that mark's range predicate."""
        packed = self._fields()
        end = low + span
        is_within = np.zeros(self._count, bool)
        lower, upper = packed.below[column, np.searchsorted(self._known, [low, end])]
        mask = packed.mask.take(column)
        covers_all = (end < low) & (lower == upper)
        lower[covers_all], upper[covers_all] = 0, mask[covers_all]
        for word_index, word in enumerate(packed.words):
            masks, lows, spans = np.zeros((3, len(self._nodes)), np.uint64)
            masks[marks], lows[marks] = mask, lower
            spans[marks] = (upper - lower) * (packed.word.take(column) == word_index)
            for start in range(0, self._count, _ROWS_PER_BLOCK):
                block = slice(start, start + _ROWS_PER_BLOCK)
                block_marks = self._marks[block].astype(np.intp)
                field_values = masks.take(block_marks, mode="wrap")
                field_values &= word[block]
                field_values -= lows.take(block_marks, mode="wrap")
                is_within[block] |= field_values < spans.take(block_marks, mode="wrap")
        return np.flatnonzero(is_within)
