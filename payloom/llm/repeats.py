"""Exact substring deduplication: remove long repeated passages using suffix indexes.

The column-wise construction in ``collection_bwt`` works best on many short strings, because its
cost per symbol grows with string length. ``segments`` therefore splits the corpus into short
strings and determines which must be indexed together. Spark partitions these into shards, and each
task builds the Burrows-Wheeler transform (BWT) and longest common prefixes (LCP) of its shard. A
window is a duplicate if the LCP of its suffix covers the whole window.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    ifnull,
    lit,
    pmod,
    substr,
    when,
)

from payloom.arrays import RaggedArray, find_runs
from payloom.llm.collection_bwt import LARGEST_SYMBOL, CollectionBwt
from payloom.llm.documents import select_doc_texts
from payloom.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    choose_num_buckets,
    serialize_records,
    make_records,
    deserialize_records,
)
from payloom.llm.segments import CONTESTED, CROWDED, REPEATED, SEGMENT_DTYPE, Segmenter
from payloom.llm.spans import replace_spans
from payloom.llm.texts import iter_text_blocks
from payloom.scratch import materialize, materialize_with_metrics, new_workspace
from payloom.sources.files import to_qualified_uri
from payloom.tasks import Batches, map_batches, map_groups

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_FIRST_ANCHOR_SYMBOL = 257
_MAX_SPREAD = 256
_SEGMENTS_PER_BUCKET = 2**18
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for substring deduplication.

    ``min_bytes`` is the minimum length of a repeat. The other settings affect only performance.

    A shard holds about ``shard_segments`` segments, and at most ``crowd`` per anchor. Segments of
    an anchor over that limit are split again into single windows, which can be deduplicated by
    exact match.
    """

    min_bytes: int = 400
    shard_segments: int = 2048
    crowd: int = 512

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.crowd < 1:
            raise ValueError("min_bytes and crowd must be positive")
        if not 0 < self.shard_segments <= LARGEST_SYMBOL:
            raise ValueError(f"shard_segments must be from 1 to {LARGEST_SYMBOL}")


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    workspace: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal ranges, as byte offsets) and the
    ``kept`` bytes. Texts are processed as UTF-8 bytes, so a span may split a character. Matches
    may overlap and may occur within one document, but never cross document boundaries. All
    occurrences are removed, including the first.

    Null texts are treated as empty. Texts shorter than ``min_bytes`` are unchanged even if they
    have duplicates. Rows without an id are dropped, and rows with the same id count as a single
    document rather than a repeat. Index files are written under ``workspace``, which defaults to
    a location in the session's shared directory.
    """
    spark = docs.sparkSession
    length = settings.min_bytes
    texts = select_doc_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    total_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    spread = min(max(length // 5, 1), _MAX_SPREAD)
    num_buckets = choose_num_buckets(
        spark, 2 * total_bytes // (spread + 1), _SEGMENTS_PER_BUCKET
    )
    segmenter = Segmenter(length, spread, settings.crowd, num_buckets, num_buckets)

    classified = materialize(segmenter.classify(texts.withColumn("start", lit(0))))
    is_crowded = col("kind") == CROWDED
    unresolved, metrics = materialize_with_metrics(
        _extract_unresolved_segments(classified),
        contested=count_if(col("kind") == CONTESTED),
        windows=F.sum(when(is_crowded, col("windows"))),
    )

    # Shuffle the texts once, for both fetching the unresolved segments and removing the spans.
    texts = texts.repartition("doc_id")
    segment_bytes = substr("content", col("start") + 1, col("windows") + length - 1)
    fetched = texts.join(unresolved.hint("merge"), "doc_id").withColumn(
        "content", segment_bytes
    )

    num_shards = choose_num_buckets(
        spark, metrics["contested"], settings.shard_segments
    )
    index_dir = to_qualified_uri(spark, workspace or new_workspace(spark, "suffixes"))
    shard_repeats = _find_repeats_in_shards(
        fetched.where(~is_crowded), segmenter, num_shards, index_dir
    )
    segment_blocks = classified.union(shard_repeats)
    if metrics["windows"]:
        num_window_buckets = choose_num_buckets(
            spark, metrics["windows"], _SEGMENTS_PER_BUCKET
        )
        window_segmenter = replace(
            segmenter, spread=1, anchor_buckets=num_window_buckets
        )
        crowded = fetched.where(is_crowded).select("doc_id", "start", "content")
        segment_blocks = segment_blocks.union(window_segmenter.classify(crowded))

    spans = map_groups(
        segment_blocks,
        "bucket",
        partial(_merge_repeat_spans, length),
        f"doc_id bigint, spans {SPANS_TYPE}",
    )
    return texts.join(spans.hint("merge"), "doc_id", "left").select(
        "doc_id",
        F.length("content").cast("bigint").alias("n_bytes"),
        ifnull("spans", array().cast(SPANS_TYPE)).alias("spans"),
        replace_spans(col("content"), col("spans")).alias("kept"),
    )


def _extract_unresolved_segments(classified: DataFrame) -> DataFrame:
    def deserialize_unresolved(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, "records"):
            segments = deserialize_records(block, SEGMENT_DTYPE)
            segments = segments[segments["kind"] != REPEATED]
            fields = ("doc_id", "start", "windows", "lead", "anchor", "kind")
            yield pa.record_batch(
                {name: segments[name].astype(np.int64) for name in fields}
            )

    schema = "doc_id bigint, start bigint, windows bigint, lead bigint, anchor bigint, kind bigint"
    return map_batches(classified, deserialize_unresolved, schema)


def _find_repeats_in_shards(
    contested: DataFrame, segmenter: Segmenter, num_shards: int, index_dir: str
) -> DataFrame:
    """Build a suffix index per shard and return the runs of repeated windows.

    Every window of a segment contains the whole anchor, so the anchor is encoded as a single
    symbol. Each window is then ``spread`` symbols long.
    """

    def index_shard(shard: pa.Table) -> Batches:
        flanks = RaggedArray.from_binary(shard["flanks"], np.uint8)
        anchor_ids = np.unique(shard["anchor"].to_numpy(), return_inverse=True)[1]
        symbols = np.insert(
            flanks.values.astype(np.uint16) + 1,
            flanks.bounds[:-1] + shard["lead"].to_numpy(),
            _FIRST_ANCHOR_SYMBOL + anchor_ids,
        )
        strings = RaggedArray(symbols, flanks.bounds + np.arange(len(flanks) + 1))
        repeat_lengths = CollectionBwt.build(strings, index_dir).longest_repeats()

        positions = np.flatnonzero(repeat_lengths.values >= segmenter.spread)
        run_starts, window_counts = find_runs(
            positions - np.arange(len(positions)), strings.owners[positions]
        )
        positions = positions[run_starts]
        row_indices = strings.owners[positions]
        repeated = make_records(
            SEGMENT_DTYPE,
            len(positions),
            doc_id=shard["doc_id"].to_numpy()[row_indices],
            start=shard["start"].to_numpy()[row_indices]
            + positions
            - strings.bounds[row_indices],
            windows=window_counts,
            kind=REPEATED,
        )
        return serialize_records([segmenter.by_document(repeated)])

    after_anchor = col("lead") + segmenter.length - segmenter.spread + 2
    flanks = concat(substr("content", lit(1), "lead"), substr("content", after_anchor))
    shard_id = pmod("anchor", lit(num_shards))
    sharded = contested.select(
        shard_id.alias("shard"),
        "doc_id",
        "start",
        "lead",
        "anchor",
        flanks.alias("flanks"),
    )
    num_tasks = choose_num_buckets(sharded.sparkSession, num_shards, _SHARDS_PER_TASK)
    return map_groups(sharded, "shard", index_shard, SHUFFLE_BLOCK_SCHEMA, num_tasks)


def _merge_repeat_spans(length: int, parcels: pa.Table) -> Batches:
    """Merge each document's overlapping or adjacent repeated windows into maximal byte spans."""
    segments = deserialize_records(parcels, SEGMENT_DTYPE)
    segments = segments[segments["kind"] == REPEATED]
    if not len(segments):
        return
    doc_ids, doc_indices = np.unique(segments["doc_id"], return_inverse=True)
    starts = doc_indices << 32 | segments["start"]
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(starts + segments["windows"][order] + length - 1)
    has_gap = starts[1:] > max_ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = max_ends[np.append(has_gap, True)]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    offsets = np.searchsorted(starts >> 32, np.arange(len(doc_ids) + 1)).astype(
        np.int32
    )
    yield pa.record_batch(
        {"doc_id": doc_ids, "spans": pa.ListArray.from_arrays(offsets, spans)}
    )
