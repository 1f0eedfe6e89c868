"""Latent semantic analysis: a distributed randomised SVD of TF-IDF passage vectors."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from payloom.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    hash_to_buckets,
)
from payloom.llm.exchange import ARRAY_CHUNK_SCHEMA, to_array_chunks, sum_arrays
from payloom.llm.texts import BLOCK_BYTES, TextBuffer, iter_text_blocks
from payloom.tasks import Batches, map_batches

# Passages are sliding windows that span two strides of words and advance by one stride.
STRIDE = 32
PASSAGE_WORDS = 2 * STRIDE

_TERM_SLOTS = 2**20
_PADDING_SLOT = 0
_STRIDES_PER_GATHER = 128


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text, ignoring case, whitespace and common punctuation."""
    buffer = TextBuffer.of(pc.utf8_lower(texts))
    data = buffer.data
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # UTF-8 lead bytes of U+0080 to U+00BF and U+2000 to U+2FFF: spaces, quotes, dashes and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return buffer.runs_of(in_word).hashes()


@dataclass(frozen=True)
class Passages:
    """Overlapping passages covering a block of texts. A text without words has no passages.

    Terms are deduplicated within each stride. Otherwise a heavily repeated word would dominate
    its passage and mask an adjacent benchmark item.
    """

    words: RaggedArray
    strides: np.ndarray
    """Term slots, one row per stride. Each text is padded to at least two full strides."""
    firsts: np.ndarray
    """Index of each passage's first row in ``strides``."""
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split the texts of a string column into passages."""
        words = hash_normalized_words(texts)
        stride_counts = np.maximum(-(-words.lengths // STRIDE), 2)
        row_offsets = lengths_to_offsets(stride_counts)
        counts = (stride_counts - 1) * (words.lengths > 0)
        strides = np.full(row_offsets[-1] * STRIDE, _PADDING_SLOT, np.int32)
        terms = 1 + hash_to_buckets(words.values, _TERM_SLOTS - 1)
        strides[concat_ranges(row_offsets[:-1] * STRIDE, words.lengths)] = terms
        strides = np.sort(strides.reshape(-1, STRIDE))
        strides[:, 1:] *= strides[:, 1:] != strides[:, :-1]
        text_indices = np.repeat(np.arange(len(words)), counts)
        positions = concat_ranges(0, counts)
        first_rows = row_offsets[text_indices] + positions
        return cls(words, strides, first_rows, text_indices, positions * STRIDE)

    def __len__(self) -> int:
        return len(self.firsts)

    def around(self, index: int, before: int = 0, after: int = 0) -> np.ndarray:
        """Return a passage's words with up to ``before`` and ``after`` words of context."""
        start = self.starts[index]
        text = self.words[self.owners[index]]
        return text[max(start - before, 0) : start + PASSAGE_WORDS + after]

    @cached_property
    def term_counts(self) -> tuple[RaggedArray, np.ndarray]:
        """The distinct term slots of each passage, including padding, and their frequencies."""
        terms = np.hstack([self.strides[self.firsts], self.strides[self.firsts + 1]])
        terms.sort(axis=1)
        is_run_start = np.ones(terms.shape, bool)
        is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
        starts = np.flatnonzero(is_run_start)
        bounds = np.searchsorted(starts, PASSAGE_WORDS * np.arange(len(self) + 1))
        return RaggedArray(terms.take(starts), bounds), np.diff(
            starts, append=terms.size
        )


@dataclass(frozen=True)
class TfidfWeights:
    """Weights defining the matrix ``A``, whose rows are L2-normalised TF-IDF passage vectors.

    Only benchmark terms contribute to cosine similarity with the benchmark, so only they get a
    column. All other terms still count towards a vector's norm.
    """

    idf: np.ndarray
    columns: np.ndarray
    """The 1-based column index of each term slot, or 0 if it has no column."""
    column_idf: np.ndarray

    @classmethod
    def fit(cls, corpus: DataFrame, benchmark: DataFrame, max_columns: int) -> Self:
        """Fit IDF on the passages of both inputs. Terms share columns beyond ``max_columns``."""
        benchmark_freq = _count_passages_per_term(benchmark)
        doc_freq = _count_passages_per_term(corpus) + benchmark_freq
        idf = np.log((doc_freq[_PADDING_SLOT] + 2) / (doc_freq + 1)).astype(np.float32)
        idf[_PADDING_SLOT] = benchmark_freq[_PADDING_SLOT] = 0
        vocab = np.flatnonzero(benchmark_freq)
        columns = np.zeros(_TERM_SLOTS, np.int32)
        vocab = vocab[np.argsort(idf[vocab], kind="stable")]
        columns[vocab] = 1 + np.arange(len(vocab)) * min(
            len(vocab), max_columns
        ) // max(len(vocab), 1)
        column_idf = np.zeros(columns.max() + 1, np.float32)
        column_idf[columns[vocab]] = idf[vocab]
        idf[vocab] = column_idf[columns[vocab]]
        return cls(idf, columns, column_idf)

    def scaled(self, matrix: np.ndarray) -> np.ndarray:
        """Scale a matrix with one row per column of ``A`` by IDF, for use in ``multiply``."""
        return (matrix * self.column_idf[:, None]).astype(np.float32, order="C")

    def multiply(self, passages: Passages, scaled_matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix`` for these passages, reusing stride sums where they overlap."""
        columns = self.columns.take(passages.strides)
        sums = np.zeros((len(columns), scaled_matrix.shape[1]), np.float32)
        for start in range(0, len(columns), _STRIDES_PER_GATHER):
            rows = slice(start, start + _STRIDES_PER_GATHER)
            for term_columns in columns[rows].T.astype(np.intp, order="C"):
                sums[rows] += scaled_matrix.take(term_columns, axis=0)
        return (sums[passages.firsts] + sums[passages.firsts + 1]) / self.lengths(
            passages
        )

    def multiply_transposed(self, passages: Passages, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ matrix`` for these passages."""
        by_stride = np.zeros((len(passages.strides), matrix.shape[1]), np.float32)
        by_stride[passages.firsts] = weighted = matrix / self.lengths(passages)
        by_stride[passages.firsts + 1] += weighted
        columns = self.columns.take(passages.strides.reshape(-1))
        positions = np.flatnonzero(columns)
        sorted_pairs = np.sort(
            columns[positions].astype(np.int64) << 32 | positions // STRIDE
        )
        starts, _ = find_runs(sorted_pairs >> 32)
        postings = RaggedArray(
            sorted_pairs & 0xFFFFFFFF, np.append(starts, len(sorted_pairs))
        )
        product = np.zeros((len(self.column_idf), matrix.shape[1]), np.float32)
        for column, strides in zip((sorted_pairs[starts] >> 32).tolist(), postings):
            np.add.reduce(by_stride.take(strides, axis=0), out=product[column])
        return product * self.column_idf[:, None]

    def lengths(self, passages: Passages) -> np.ndarray:
        """Return the L2 norm of each passage's unnormalised TF-IDF vector, as a column vector."""
        terms, frequencies = passages.term_counts
        weights = self.idf.take(terms.values) * frequencies.astype(np.float32)
        return np.sqrt(terms.with_values(weights * weights).sums())[:, None]


@dataclass(frozen=True)
class LatentSpace:
    """The leading right singular vectors of the corpus and benchmark passage matrix."""

    weights: TfidfWeights
    singular_values: np.ndarray
    scaled_basis: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        benchmark: DataFrame,
        rank: int,
        passes: int,
        max_columns: int,
    ) -> Self:
        """Fit a randomised SVD (Halko, Martinsson and Tropp) on the ``text`` of both inputs.

        A random subspace is warm-started on the benchmark, then multiplied by ``A.T @ A`` in each
        of ``passes`` power iterations over all passages. The last product is factorised with the
        Nystrom method. Tasks only emit term-by-rank matrices. The corpus and the benchmark have
        equal total weight, so that a large corpus cannot dominate the latent space.
        """
        weights = TfidfWeights.fit(corpus, benchmark, max_columns)
        num_terms = len(weights.column_idf)
        random_matrix = np.random.default_rng(0).standard_normal(
            (num_terms, min(rank, num_terms))
        )
        product = (
            _mean_gram_product(benchmark, weights, random_matrix) + 1e-6 * random_matrix
        )
        for _ in range(passes):
            basis = np.linalg.qr(product).Q
            product = sum(
                _mean_gram_product(df, weights, basis) for df in (corpus, benchmark)
            )

        product += 1e-7 * basis
        core = basis.T @ product
        eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
        factor = product @ eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-8))
        basis, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
        return cls(weights, singular_values, weights.scaled(basis))

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        return self.weights.multiply(passages, self.scaled_basis)


def _count_passages_per_term(texts: DataFrame) -> np.ndarray:
    """Count the passages containing each term. The padding slot stores the total passage count."""

    def count_partition(batches: Batches) -> Batches:
        doc_freq = np.zeros(_TERM_SLOTS, np.int64)
        for block in iter_text_blocks(batches):
            passages = Passages.of(block["text"])
            num_passages = doc_freq[_PADDING_SLOT] + len(passages)
            np.add.at(doc_freq, passages.term_counts[0].values, 1)
            doc_freq[_PADDING_SLOT] = num_passages
        if doc_freq[_PADDING_SLOT]:
            yield to_array_chunks(doc_freq)

    return sum_arrays(
        map_batches(texts.select("text"), count_partition, ARRAY_CHUNK_SCHEMA),
        (_TERM_SLOTS,),
    )


def _mean_gram_product(
    texts: DataFrame, weights: TfidfWeights, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ matrix`` over the passages of ``texts``, divided by the passage count."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (weights, weights.scaled(matrix))
    )

    def multiply_partition(batches: Batches) -> Batches:
        tfidf, scaled_matrix = broadcast.value
        product = np.zeros(scaled_matrix.shape)
        for block in iter_text_blocks(batches, size=4 * BLOCK_BYTES):
            passages = Passages.of(block["text"])
            product += tfidf.multiply_transposed(
                passages, tfidf.multiply(passages, scaled_matrix)
            )
            # No term maps to row 0, so reuse it to accumulate the passage count.
            product[0, 0] += len(passages)
        if product[0, 0]:
            yield to_array_chunks(product)

    total = sum_arrays(
        map_batches(texts.select("text"), multiply_partition, ARRAY_CHUNK_SCHEMA),
        matrix.shape,
    )
    broadcast.destroy()
    num_passages, total[0, 0] = total[0, 0], 0
    return total / max(num_passages, 1)
