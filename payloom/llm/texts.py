"""Vectorized splitting and hashing of words and lines over blocks of texts.

Equal strings have equal hashes. Two different strings collide with a probability of about
2 ** -64, which the operators treat as negligible.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payloom.arrays import (
    RaggedArray,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_runs,
)

BLOCK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_NGRAM_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``size`` bytes to limit memory usage.

    Rows are never split, so a long text can make its block exceed ``size``.
    """
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64
        block_starts, _ = find_runs(lengths_to_offsets(row_sizes)[:-1] // size)
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges within a block. The spans of text ``i`` start at index ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each span, grouped by text."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * _NGRAM_HASH_MULTIPLIER

        long_spans = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        chunk_hashes = mix64(
            (chunks[self.starts[span_indices] + offsets] & masks) + mix64(offsets)
        )
        hashes[long_spans] += RaggedArray(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)
        ).sums()
        return RaggedArray(hashes, self.bounds)


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated UTF-8 bytes of several texts, with a newline appended to each."""

    content: RaggedArray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a buffer from a string column, treating nulls as empty strings."""
        empty, newline = (pa.scalar(text, column.type) for text in ("", "\n"))
        terminated = pc.binary_join_element_wise(column.fill_null(""), empty, newline)
        return cls(RaggedArray.from_binary(terminated, np.uint8))

    @property
    def data(self) -> np.ndarray:
        """The bytes of all texts as a flat array."""
        return self.content.values

    @cached_property
    def in_word(self) -> np.ndarray:
        """Boolean mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)

    @cached_property
    def words(self) -> ByteSpans:
        """The spans of the words, delimited by ASCII whitespace."""
        return self.runs_of(self.in_word)

    def lines(self) -> ByteSpans:
        """Return the spans of the non-blank lines, excluding their newlines."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([[0], ends + 1])[:-1]
        has_word = np.diff(np.searchsorted(self.words.starts, ends), prepend=0) > 0
        return self.pieces(starts[has_word], ends[has_word])

    def runs_of(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self.pieces(edges[0::2].copy(), edges[1::2].copy())

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> ByteSpans:
        """Build spans from start and end offsets, which must be in ascending order."""
        return ByteSpans(
            self.data, starts, ends, np.searchsorted(starts, self.content.bounds)
        )


def hash_word_ngrams(
    word_hashes: RaggedArray, ngram_size: int, keep_short: bool = False
) -> RaggedArray:
    """Return the hash of every n-gram of ``ngram_size`` words, in order.

    With ``keep_short``, a text with at least one word but fewer than ``ngram_size`` yields a
    single hash of all its words.
    """
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.bounds[1:], ngram_size), 0
    )
    ngrams = padded[: len(padded) - ngram_size + 1].copy()
    for offset in range(1, ngram_size):
        ngrams *= _NGRAM_HASH_MULTIPLIER
        ngrams += padded[offset : offset + len(ngrams)]
    counts = np.maximum(
        word_hashes.lengths - ngram_size + 1, (word_hashes.lengths > 0) & keep_short
    )
    text_starts = word_hashes.bounds[:-1] + ngram_size * np.arange(len(word_hashes))
    return RaggedArray(
        mix64(ngrams[concat_ranges(text_starts, counts)]), lengths_to_offsets(counts)
    )
