"""Encode texts to token ids with a public tokenizer, caching the ids of each distinct word."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from threading import Timer
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from payloom.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    hash_to_buckets,
)
from payloom.llm.texts import ByteSpans, TextBuffer
from payloom.tasks import release_memory

_CACHED_WORDS = 2**22
_CACHED_IDS = 2**24
_WORDS_PER_CALL = 2**12
_IDLE_TIMEOUT_SECONDS = 2


@dataclass(frozen=True)
class TokenizerFile:
    """A file for the ``tokenizers`` library, at a path accessible to every executor.

    Set ``wordwise`` if the tokenizer discards whitespace and never merges a letter with a
    following period or comma. The ids of a text are then the concatenated ids of its words, and
    caching those is several times faster than encoding whole texts.
    """

    path: str
    wordwise: bool = False
    run: UUID = field(default_factory=uuid4, repr=False)

    @contextmanager
    def opened(self) -> Iterator[Callable[[pa.Array], RaggedArray]]:
        """Yield a function that encodes texts without adding special tokens. Nulls produce no ids.

        Each Python worker reuses its cache across a run's tasks and evicts it after an idle timeout.
        """
        encoder = _get_tokenizer(self)
        encoder.expiry.cancel()
        try:
            yield encoder.by_words if self.wordwise else encoder.whole
        finally:
            encoder.expiry = _get_eviction_timer()
            encoder.expiry.start()


class _CachedTokenizer:
    """A tokenizer with a fixed-size, direct-mapped cache from word hashes to a pool of token ids."""

    def __init__(self, path: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        self.slots = np.zeros(
            _CACHED_WORDS, [("hash", "<u8"), ("start", "<i4"), ("count", "<i4")]
        )
        self.pool = np.empty(_CACHED_IDS, self.id_type)
        self.used = 0
        self.expiry = _get_eviction_timer()

    def whole(self, texts: pa.Array) -> RaggedArray:
        """Encode each text in full, bypassing the word cache."""
        id_lists = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts.slice(start, _WORDS_PER_CALL).fill_null("").to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return RaggedArray(
            np.fromiter(chain.from_iterable(id_lists), self.id_type),
            lengths_to_offsets(lengths),
        )

    def by_words(self, texts: pa.Array) -> RaggedArray:
        """Encode only the uncached words, then concatenate the word ids of each text."""
        words = _pre_tokenize(TextBuffer.of(texts))
        hashes = words.hashes().values
        cached = self.slots.take(hash_to_buckets(hashes, _CACHED_WORDS))
        starts = cached["start"].astype(np.int64)
        counts = cached["count"].astype(np.int64)

        misses = np.flatnonzero(cached["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        word_starts = words.starts[misses[first_indices]]
        lengths = words.ends[misses[first_indices]] - word_starts
        new_words = RaggedArray(
            words.data[concat_ranges(word_starts, lengths)], lengths_to_offsets(lengths)
        )
        encoded = self.whole(new_words.to_binary().cast(pa.string()))
        pool_offsets = self.used + encoded.bounds[:-1]
        pool_end = self.used + len(encoded.values)
        starts[misses], counts[misses] = pool_offsets[inverse], encoded.lengths[inverse]

        if pool_end <= _CACHED_IDS:
            pool = self.pool
            slots = hash_to_buckets(new_hashes, _CACHED_WORDS)
            pool[self.used : pool_end], self.used = encoded.values, pool_end
            self.slots[slots] = np.rec.fromarrays(
                [new_hashes, pool_offsets, encoded.lengths], self.slots.dtype
            )
        else:
            pool = np.append(self.pool[: self.used], encoded.values)
            self.slots[:], self.used = 0, 0
        return RaggedArray(
            pool.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts)[words.bounds],
        )


@lru_cache(maxsize=1)
def _get_tokenizer(source: TokenizerFile) -> _CachedTokenizer:
    return _CachedTokenizer(source.path)


def _get_eviction_timer() -> Timer:
    def evict() -> None:
        _get_tokenizer.cache_clear()
        release_memory()

    timer = Timer(_IDLE_TIMEOUT_SECONDS, evict)
    timer.daemon = True
    return timer


def _pre_tokenize(texts: TextBuffer) -> ByteSpans:
    """Split on whitespace, and between an ASCII letter and a following period or comma."""
    data, words = texts.data, texts.words
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    split_points = punct_positions[
        (data[punct_positions - 1] | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    ]
    starts, ends = (
        np.sort(np.append(edges, split_points), kind="stable")
        for edges in (words.starts, words.ends)
    )
    return texts.pieces(starts, ends)
