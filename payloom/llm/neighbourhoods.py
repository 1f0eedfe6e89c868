"""Lossless blocking of the corpus for the Jaccard similarity join.

Unrelated texts are all at distance 1 from each other and from any pivot, so pivot partitioning
cannot separate them. Prefix filtering can: with shingles ordered by ascending frequency, two sets
with similarity at least ``t`` share one of their first ``n - ceil(t * n) + 1`` shingles. Prefix
shingles that occur more than once are a document's *anchors*, and documents sharing an anchor are
assigned to the same *neighbourhood*. The filter is valid for any global order, so the frequencies
only need to be consistent across documents; inexact counts affect runtime but never recall.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
)

from payloom.arrays import (
    RaggedArray,
    find,
    mix64,
    concat_ranges,
    find_runs,
    hash_to_buckets,
)
from payloom.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    choose_num_buckets,
    serialize_records,
    make_records,
    deserialize_records,
)
from payloom.llm.texts import BLOCK_BYTES, iter_text_blocks
from payloom.scratch import materialize
from payloom.tasks import Batches, map_batches, map_groups

Shingler = Callable[[pa.Array], RaggedArray]

# A token packs a shingle's bucket (high bits) with the low 32 bits of its hash, the `key`.
_POSTING_DTYPE = np.dtype([("doc_id", "<i8"), ("key", "<u4")])
# `holders` is the document frequency. When it is 0, `token` stores the document's set size instead.
_SHARED_TOKEN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("token", "<i8"), ("holders", "<u4")]
)

_BLOCK_FREQUENCY_THRESHOLD = 4
_MAX_FREQUENT_TOKENS = 2**18
_MERGE_STEPS = 2


def assign_neighbourhoods(
    texts: DataFrame,
    sizes: DataFrame,
    shingler: Shingler,
    threshold: Fraction,
    total_shingles: int,
) -> DataFrame:
    """Return ``doc_id`` and sorted ``neighbourhoods`` for each document that may have a match.

    Two matching documents always share a neighbourhood. Only the documents in ``sizes``
    (``doc_id``, ``n_shingles``) are considered; ``total_shingles`` is counted over all ``texts``.
    """
    spark = texts.sparkSession
    num_buckets = choose_num_buckets(spark, total_shingles)
    frequent_tokens = spark.sparkContext.broadcast(
        _find_frequent_tokens(texts, shingler, num_buckets)
    )
    prefix_filter = _PrefixFilter(shingler, threshold, num_buckets, frequent_tokens)

    postings = map_batches(
        texts,
        lambda batches: serialize_records(prefix_filter.holdings(batches)),
        SHUFFLE_BLOCK_SCHEMA,
    )
    shared_tokens = map_groups(
        postings, "bucket", prefix_filter.sharings, SHUFFLE_BLOCK_SCHEMA
    )
    with_sizes = shared_tokens.union(
        map_batches(
            sizes,
            lambda batches: serialize_records(prefix_filter.sizes(batches)),
            SHUFFLE_BLOCK_SCHEMA,
        )
    )
    doc_keys = map_groups(
        with_sizes, "bucket", prefix_filter.anchors, "doc_id bigint, keys array<bigint>"
    )

    # Label propagation: label each anchor with its minimum doc_id, then replace each label with the
    # minimum label among its documents. A fixed number of iterations leaves most documents with a
    # single neighbourhood without merging the whole corpus into one giant component.
    doc_keys = _propagate_min_labels(doc_keys.withColumn("offer", col("doc_id")))
    for _ in range(_MERGE_STEPS):
        doc_keys = _propagate_min_labels(
            doc_keys.withColumn("offer", array_min("keys"))
        )
    return doc_keys.select("doc_id", array_sort("keys").alias("neighbourhoods"))


def _propagate_min_labels(doc_keys: DataFrame) -> DataFrame:
    """Replace each key with the minimum ``offer`` of its documents, dropping unshared keys."""
    edges = materialize(doc_keys).select(
        "doc_id", "offer", explode("keys").alias("key")
    )
    key_stats = edges.groupBy("key").agg(
        F.min("offer").alias("name"), count("*").alias("holders")
    )
    labels = materialize(key_stats.where(col("holders") > 1).drop("holders"))
    return (
        edges.join(labels, "key")
        .groupBy("doc_id")
        .agg(collect_set("name").alias("keys"))
    )


def _shingles_to_tokens(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    return hash_to_buckets(shingles, num_buckets) << 32 | shingles.astype(np.uint32)


def _find_frequent_tokens(
    texts: DataFrame, shingler: Shingler, num_buckets: int
) -> pa.Table:
    """Return a bounded table of skew-prone tokens with approximate counts, sorted by token."""

    def count_tokens(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, size=4 * BLOCK_BYTES):
            tokens = np.sort(
                _shingles_to_tokens(shingler(block["text"]).values, num_buckets)
            )
            starts, doc_freq = find_runs(tokens)
            is_frequent = doc_freq >= _BLOCK_FREQUENCY_THRESHOLD
            columns = {
                "token": tokens[starts[is_frequent]],
                "holders": doc_freq[is_frequent],
            }
            yield pa.record_batch({name: [values] for name, values in columns.items()})

    blocks = map_batches(
        texts.select("text"), count_tokens, "token array<bigint>, holders array<bigint>"
    )
    counts = blocks.select(inline(arrays_zip("token", "holders")))
    totals = counts.groupBy("token").agg(F.sum("holders").alias("holders"))
    return (
        totals.orderBy(desc("holders"))
        .limit(_MAX_FREQUENT_TOKENS)
        .toArrow()
        .sort_by("token")
    )


@dataclass(frozen=True)
class _PrefixFilter:
    """Executor logic for two shuffles: by token for frequencies, then by document for prefixes."""

    shingler: Shingler
    threshold: Fraction
    buckets: int
    common: Broadcast

    def holdings(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Emit a posting for each token of each document, partitioned by token bucket.

        Frequent tokens are already counted. To avoid skew, they are partitioned by document into
        negative buckets instead, keyed by their index in the frequent-token table.
        """
        frequent_tokens = self.common.value["token"].combine_chunks()
        for block in iter_text_blocks(batches):
            shingle_sets = self.shingler(block["text"])
            tokens = _shingles_to_tokens(shingle_sets.values, self.buckets)
            doc_ids = np.repeat(block["doc_id"].to_numpy(), shingle_sets.lengths)
            buckets = tokens >> 32
            keys = tokens.astype(np.uint32)
            table_indices = (
                pc.index_in(tokens, frequent_tokens).fill_null(-1).to_numpy()
            )
            frequent = np.flatnonzero(table_indices >= 0)
            buckets[frequent], keys[frequent] = (
                -1 - self._bucket_of(doc_ids[frequent]),
                table_indices[frequent],
            )
            yield buckets, make_records(
                _POSTING_DTYPE, len(keys), doc_id=doc_ids, key=keys
            )

    def sharings(self, shuffle_blocks: pa.Table) -> Batches:
        """Emit a bucket's tokens that occur in multiple documents, partitioned by document."""
        bucket = shuffle_blocks["bucket"][0].as_py()
        postings = deserialize_records(shuffle_blocks, _POSTING_DTYPE)
        if bucket < 0:
            frequent_tokens = self.common.value.take(postings["key"].copy())
            doc_ids = postings["doc_id"]
            tokens = frequent_tokens["token"].to_numpy()
            doc_freq = frequent_tokens["holders"].to_numpy()
        else:
            positions = np.arange(len(postings), dtype=np.uint64)
            sorted_pairs = np.sort(
                postings["key"].astype(np.uint64) << np.uint64(32) | positions
            )
            keys = (sorted_pairs >> np.uint64(32)).view(np.int64)
            starts, counts = find_runs(keys)
            starts = starts[counts > 1]
            counts = counts[counts > 1]
            shared_indices = concat_ranges(starts, counts)
            doc_ids = postings["doc_id"][sorted_pairs[shared_indices].astype(np.uint32)]
            tokens = bucket << 32 | keys[shared_indices]
            doc_freq = np.repeat(counts, counts)
        order = np.argsort(doc_ids)
        records = make_records(
            _SHARED_TOKEN_DTYPE,
            len(order),
            doc_id=doc_ids[order],
            token=tokens[order],
            holders=np.minimum(doc_freq[order], 2**32 - 1),
        )
        return serialize_records([(self._bucket_of(records["doc_id"]), records)])

    def sizes(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Emit the shingle set size of each eligible document, partitioned by document."""
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            sizes = batch["n_shingles"].to_numpy()
            records = make_records(
                _SHARED_TOKEN_DTYPE, len(batch), doc_id=doc_ids, token=sizes
            )
            yield self._bucket_of(doc_ids), records

    def anchors(self, shuffle_blocks: pa.Table) -> Batches:
        """Emit the shared prefix tokens of each document in a bucket that has any."""
        records = deserialize_records(shuffle_blocks, _SHARED_TOKEN_DTYPE)
        size_records = np.sort(records[records["holders"] == 0], order="doc_id")
        shared = records[records["holders"] > 0]
        eligible, doc_indices = find(size_records["doc_id"].copy(), shared["doc_id"])
        counts = np.bincount(doc_indices, minlength=len(size_records))
        min_overlap = -(
            -size_records["token"]
            * self.threshold.numerator
            // self.threshold.denominator
        )
        anchor_counts = counts - min_overlap + 1

        has_anchors = anchor_counts > 0
        shared = shared[eligible[has_anchors[doc_indices]]]
        doc_indices = doc_indices[has_anchors[doc_indices]]
        token_order = np.argsort(shared["token"])
        sort_keys = (doc_indices << 32 | shared["holders"])[token_order]
        tokens = shared["token"][token_order[np.argsort(sort_keys, kind="stable")]]
        counts = counts[has_anchors]
        anchor_counts = anchor_counts[has_anchors]
        anchor_tokens = tokens[concat_ranges(np.cumsum(counts) - counts, anchor_counts)]
        keys = RaggedArray(
            anchor_tokens, np.concatenate([[0], np.cumsum(anchor_counts)])
        ).to_lists()
        yield pa.record_batch(
            {"doc_id": size_records["doc_id"][has_anchors], "keys": keys}
        )

    def _bucket_of(self, doc_ids: np.ndarray) -> np.ndarray:
        return hash_to_buckets(mix64(doc_ids), self.buckets)
