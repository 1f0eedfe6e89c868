"""Detect documents that contain benchmark items, either verbatim or paraphrased."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    ifnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from payloom.llm.documents import select_doc_texts
from payloom.llm.latent_space import LatentSpace, Passages, hash_normalized_words
from payloom.llm.texts import iter_text_blocks
from payloom.scratch import materialize
from payloom.tasks import Batches, map_batches

_EVIDENCE_SCHEMA = "doc_id bigint, item_id bigint, cosine double, lcs_share double, answer_found boolean"
_QUERIES_PER_MATMUL = 2048


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and leak verification.

    Documents and items are split into overlapping 64-word passages. A pair of passages is a
    candidate if its latent cosine similarity is at least ``min_cosine``. When the item's vector
    has the smaller norm, the item cannot cover the whole document passage, so the threshold is
    scaled down proportionally. A candidate is a leak if ``min_share`` of the item passage's words
    appear in order within a window of twice its length, or if ``min_share_with_answer`` do and the
    answer appears nearby.

    An item without an ``answer`` is treated as a cloze, with its last ``cloze_words`` words as the
    answer. Items with fewer than ``min_item_words`` words would match by chance and are ignored.
    """

    rank: int = 256
    passes: int = 1
    max_columns: int = 2**15
    min_cosine: float = 0.4
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    cloze_words: int = 4
    min_item_words: int = 5
    block_bytes: int = 2**23


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the leaked ``(doc_id, item_id)`` pairs, with the strongest evidence for each.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. It is broadcast in blocks
    of about ``block_bytes``, and every document passage is compared with every block.
    Null and empty texts on either side never match, and duplicate rows produce a single pair.
    """
    texts = select_doc_texts(docs).withColumn("text", make_valid_utf8("text"))
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"),
        make_valid_utf8("text").alias("text"),
        make_valid_utf8(answer.cast("string")).alias("answer"),
    )
    space = LatentSpace.fit(
        texts, items, settings.rank, settings.passes, settings.max_columns
    )

    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")) + 200)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / settings.block_bytes)
    block_col = pmod(xxhash64(*items.columns), lit(num_blocks))
    evidence_dfs = [
        _search_benchmark_block(
            texts,
            _BenchmarkIndex.of(
                items.where(block_col == block).distinct(), space, settings
            ),
        )
        for block in range(num_blocks)
    ]
    max_aggs = [
        F.max(name).alias(name) for name in ("cosine", "lcs_share", "answer_found")
    ]
    return (
        reduce(DataFrame.union, evidence_dfs)
        .groupBy("doc_id", "item_id")
        .agg(*max_aggs)
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``contaminated`` flag, leak count and max ``lcs_share``."""
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n"), F.max("lcs_share").alias("share")
    )
    doc_ids = docs.select(col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(leak_stats, "doc_id", "left").select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").alias("n_items"),
        ifnull("share", lit(0.0)).alias("lcs_share"),
    )


def common_subsequence_length(match_masks: list[int], pattern_length: int) -> int:
    """Compute the longest common subsequence (LCS) length of a text and a pattern, bit-parallel.

    For each word of the text, ``match_masks`` holds a bitmask of its positions in the pattern.
    """
    unmatched = full_mask = (1 << pattern_length) - 1
    for mask in match_masks:
        if new_matches := unmatched & mask:
            unmatched = (
                (unmatched + new_matches) | (unmatched - new_matches)
            ) & full_mask
    return pattern_length - unmatched.bit_count()


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A block of benchmark items projected into the latent space."""

    settings: LeakSettings
    space: LatentSpace
    item_ids: list[int | None]
    answers: list[np.ndarray]
    passages: Passages
    queries: np.ndarray
    query_lengths: np.ndarray

    @classmethod
    def of(cls, block: DataFrame, space: LatentSpace, settings: LeakSettings) -> Self:
        """Collect a block of items to the driver and project its passages."""
        items = block.toArrow()
        passages = Passages.of(items["text"].combine_chunks())
        answers = [
            answer if len(answer) else words[-settings.cloze_words :]
            for answer, words in zip(
                hash_normalized_words(items["answer"].combine_chunks()), passages.words
            )
        ]
        # Rescale so that a passage has cosine 1 with itself, even though the projection is lossy.
        vectors = space.project(passages)
        queries = vectors / np.maximum(
            np.square(vectors).sum(axis=1, keepdims=True), 1e-12
        )
        queries[passages.words.lengths[passages.owners] < settings.min_item_words] = 0
        item_ids = items["item_id"].to_pylist()
        norms = space.weights.lengths(passages)[:, 0]
        return cls(settings, space, item_ids, answers, passages, queries, norms)

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield the document passage, item passage and cosine of each pair meeting its threshold."""
        vectors = self.space.project(passages)
        norms = self.space.weights.lengths(passages)
        for start in range(0, len(self.queries), _QUERIES_PER_MATMUL):
            chunk = slice(start, start + _QUERIES_PER_MATMUL)
            cosines = vectors @ self.queries[chunk].T
            thresholds = self.settings.min_cosine * np.minimum(
                self.query_lengths[chunk] / norms, 1
            )
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= thresholds), cosines.shape[1]
            )
            yield from zip(
                rows.tolist(),
                (start + columns).tolist(),
                cosines[rows, columns].tolist(),
            )

    def verify(
        self, passages: Passages, passage_idx: int, query_idx: int
    ) -> tuple[float, bool] | None:
        """Return the LCS ratio and whether the answer is nearby, or ``None`` if not a leak."""
        pattern = self.passages.around(query_idx)
        settings = self.settings
        length = len(pattern)
        answer = self.answers[self.passages.owners[query_idx]]
        context = passages.around(passage_idx, length, length + len(answer))
        position_bits = np.uint64(1) << np.arange(length, dtype=np.uint64)
        match_masks = ((context[:, None] == pattern) @ position_bits).tolist()
        min_lcs = max(settings.min_share_with_answer * length, settings.min_item_words)
        if common_subsequence_length(match_masks, length) < min_lcs:
            return None
        best_lcs = max(
            common_subsequence_length(match_masks[start : start + 2 * length], length)
            for start in range(0, len(match_masks), max(length // 4, 1))
        )
        answer_found = answer.tobytes() in context.tobytes()
        if best_lcs < min_lcs or (
            best_lcs < settings.min_share * length and not answer_found
        ):
            return None
        return best_lcs / length, answer_found


def _search_benchmark_block(
    texts: DataFrame, block_index: _BenchmarkIndex
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(block_index)

    def search_partition(batches: Batches) -> Batches:
        index = broadcast_index.value
        for batch in iter_text_blocks(batches):
            passages = Passages.of(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            leaks = []
            for passage_idx, query_idx, cosine in index.candidates(passages):
                if match := index.verify(passages, passage_idx, query_idx):
                    item_id = index.item_ids[index.passages.owners[query_idx]]
                    leaks.append(
                        (doc_ids[passages.owners[passage_idx]], item_id, cosine, *match)
                    )
            if leaks:
                types = ("int64", "int64", "float64", "float64", "bool")
                names = [field.split()[0] for field in _EVIDENCE_SCHEMA.split(",")]
                yield pa.record_batch(list(map(pa.array, zip(*leaks), types)), names)

    evidence = materialize(map_batches(texts, search_partition, _EVIDENCE_SCHEMA))
    broadcast_index.unpersist()
    return evidence
