"""Split texts into segments so that equal windows are co-located, without shuffling the texts.

Every window of ``length`` bytes selects a content-defined *anchor* (a minimizer): the
``length - spread + 1`` bytes starting at whichever of its first ``spread`` positions has the lowest
hash. Equal windows have equal anchors. Consecutive windows that select the same position form a
*segment*, so duplicates of a window can occur only in segments with the same anchor, and those can
be indexed independently of all others. Grouping by anchor and segment hash yields four kinds:

- unique anchor: none of its windows is repeated, so the segment is dropped;
- ``REPEATED``: it has an exact duplicate, so all its windows are repeated; one representative
  continues to the remaining checks;
- ``CONTESTED``: it shares its anchor with a few distinct segments;
- ``CROWDED``: its anchor is a hot key, with too many distinct segments for one index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from payloom.arrays import (
    RaggedArray,
    lengths_to_offsets,
    mix64,
    find_runs,
    hash_to_buckets,
)
from payloom.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    serialize_records,
    make_records,
    deserialize_records,
)
from payloom.llm.texts import sliding_uint64_view, iter_text_blocks
from payloom.tasks import Batches, map_batches, map_groups

OPEN, REPEATED, CONTESTED, CROWDED = range(4)

# `start` is the segment's byte offset in the document, `windows` is its window count, and `lead`
# is the anchor's byte offset from `start`.
SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("lead", "<i2"),
        ("anchor", "<i8"),
        ("digest", "<i8"),
        ("kind", "i1"),
    ]
)

_WINDOWS_PER_SLAB = 2**16
_SEGMENTS_PER_COMBINE = 2**18


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments and classifies them.

    Results are shuffle blocks, hash-partitioned by document into ``result_buckets`` buckets.
    """

    length: int
    spread: int
    crowd: int
    anchor_buckets: int
    result_buckets: int

    def classify(self, chunks: DataFrame) -> DataFrame:
        """Classify the segments of ``chunks``, dropping those with a unique anchor.

        ``chunks`` must have the columns ``doc_id``, ``start`` and ``content``.

        A map-side combine resolves each task's local duplicates and hot anchors and emits one
        record for each, so even a passage found in a third of all documents does not skew its
        bucket. The combine depends on row order, so rows are sorted to make retries deterministic.
        """
        chunks = chunks.sortWithinPartitions("doc_id", "start")
        combined = map_batches(
            chunks,
            lambda batches: serialize_records(self._combined(batches)),
            SHUFFLE_BLOCK_SCHEMA,
        )
        return map_groups(combined, "bucket", self._settled, SHUFFLE_BLOCK_SCHEMA)

    def by_document(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket classified segments by document and zero the hashes that are no longer needed.

        Consecutive repeated segments are merged, which keeps the output small even for a text
        consisting of one repeated character.
        """
        segments = segments.take(np.lexsort((segments["start"], segments["doc_id"])))
        merge_keys = np.where(
            segments["kind"] == REPEATED, -1, np.arange(len(segments))
        )
        window_offsets = lengths_to_offsets(segments["windows"])
        run_starts, run_lengths = find_runs(
            segments["doc_id"], merge_keys, segments["start"] - window_offsets[:-1]
        )
        segments = segments.take(run_starts)
        segments["windows"] = (
            window_offsets[run_starts + run_lengths] - window_offsets[run_starts]
        )
        segments["digest"] = 0
        segments["anchor"][segments["kind"] != CONTESTED] = 0
        return hash_to_buckets(mix64(segments["doc_id"]), self.result_buckets), segments

    def _combined(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield open segments bucketed by anchor, and classified ones by document (negative ids)."""
        for segments in _coalesce_batches(self._cut(batches)):
            classified, distinct, hot_anchors = _classify_segments(segments, self.crowd)
            buckets, classified = self.by_document(classified)
            yield -1 - buckets, classified
            hot_markers = make_records(
                SEGMENT_DTYPE, len(hot_anchors), anchor=hot_anchors, kind=CROWDED
            )
            outgoing = np.concatenate([distinct, hot_markers])
            outgoing = outgoing.take(np.argsort(outgoing["doc_id"]))
            yield hash_to_buckets(
                outgoing["anchor"].view(np.uint64), self.anchor_buckets
            ), outgoing

    def _settled(self, shuffle_blocks: pa.Table) -> Batches:
        segments = deserialize_records(shuffle_blocks, SEGMENT_DTYPE)
        if shuffle_blocks["bucket"][0].as_py() >= 0:
            classified, distinct, _ = _classify_segments(segments, self.crowd)
            _, distinct_counts = find_runs(distinct["anchor"])
            contested = distinct[np.repeat(distinct_counts > 1, distinct_counts)]
            contested["kind"] = CONTESTED
            segments = np.concatenate([classified, contested])
        return serialize_records([self.by_document(segments)])

    def _cut(self, batches: Batches) -> Iterator[np.ndarray]:
        anchor_length = self.length - self.spread + 1
        for block in iter_text_blocks(batches, "content"):
            chunks = RaggedArray.from_binary(block["content"], np.uint8)
            content = chunks.values.tobytes()
            chunk_starts = chunks.bounds[:-1]
            doc_ids = block["doc_id"].to_numpy()
            offset_deltas = block["start"].to_numpy() - chunk_starts
            window_stops = np.maximum(chunks.bounds[1:] - self.length + 1, chunk_starts)
            boundaries = np.append(chunk_starts, window_stops)
            num_windows = len(content) - self.length + 1
            for low in range(0, num_windows, _WINDOWS_PER_SLAB):
                high = min(low + _WINDOWS_PER_SLAB, num_windows)
                minimizers = self._picks(
                    chunks.values[low : high + self.length - 1], high - low
                )
                is_segment_start = np.append(True, minimizers[1:] != minimizers[:-1])
                is_segment_start[
                    boundaries[(boundaries >= low) & (boundaries < high)] - low
                ] = True
                starts = low + np.flatnonzero(is_segment_start)
                window_counts = np.diff(starts, append=high)
                row_indices = np.searchsorted(chunk_starts, starts, "right") - 1
                in_bounds = starts < window_stops[row_indices]
                starts = starts[in_bounds]
                window_counts = window_counts[in_bounds]
                row_indices = row_indices[in_bounds]
                anchor_starts = low + minimizers[starts - low].astype(np.int64)
                yield make_records(
                    SEGMENT_DTYPE,
                    len(starts),
                    doc_id=doc_ids[row_indices],
                    start=starts + offset_deltas[row_indices],
                    windows=window_counts,
                    lead=anchor_starts - starts,
                    anchor=_hash_byte_ranges(
                        content, anchor_starts, anchor_starts + anchor_length
                    ),
                    digest=_hash_byte_ranges(
                        content, starts, starts + window_counts + self.length - 1
                    ),
                )

    def _picks(self, data: np.ndarray, num_windows: int) -> np.ndarray:
        """Return each window's minimizer position: the leftmost one with the lowest hash."""
        num_positions = num_windows + self.spread - 1
        unused_bits = 8 * max(8 - (self.length - self.spread + 1), 0)
        keys = sliding_uint64_view(data)[:num_positions] << np.uint64(unused_bits)
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys &= np.uint64(0xFFFFFFFF00000000)
        keys |= np.arange(num_positions, dtype=np.uint64)
        covered = 1
        while covered < self.spread:
            step = min(covered, self.spread - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        return keys.astype(np.uint32)


def _classify_segments(
    segments: np.ndarray, max_per_anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (repeated and crowded segments, other distinct ones sorted by anchor, hot anchors)."""
    known_hot_anchors = segments["anchor"][segments["kind"] == CROWDED]
    segments = segments[segments["kind"] == OPEN]
    segments = segments.take(np.argsort(segments["digest"] + 2 * segments["anchor"]))
    run_starts, copy_counts = find_runs(segments["digest"], segments["anchor"])
    repeated = segments[np.repeat(copy_counts > 1, copy_counts)]
    repeated["kind"] = REPEATED

    distinct = segments.take(run_starts[np.argsort(segments["anchor"][run_starts])])
    run_starts, distinct_counts = find_runs(distinct["anchor"])
    anchors = distinct["anchor"][run_starts]
    is_hot_anchor = (distinct_counts > max_per_anchor) | np.isin(
        anchors, known_hot_anchors
    )
    is_crowded = np.repeat(is_hot_anchor, distinct_counts)
    crowded = distinct[is_crowded]
    crowded["kind"] = CROWDED
    return (
        np.concatenate([repeated, crowded]),
        distinct[~is_crowded],
        anchors[is_hot_anchor],
    )


def _coalesce_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= _SEGMENTS_PER_COMBINE:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _hash_byte_ranges(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    substrings = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(starts)
    )
    return hashes.view(np.int64)
