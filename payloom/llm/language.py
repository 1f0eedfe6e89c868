"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, when

from payloom.arrays import RaggedArray, lengths_to_offsets
from payloom.llm.texts import iter_text_blocks
from payloom.scratch import materialize
from payloom.tasks import Batches, map_batches

UNDETERMINED = "und"

_MAX_MATRIX_SIZE = 2**26


@dataclass(frozen=True)
class LanguageSettings:
    """N-grams of 1 to ``longest_gram`` characters are hashed to ``2 ** bits`` slots."""

    longest_gram: int = 3
    bits: int = 17
    smoothing: float = 0.1

    def gram_counts(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the hashed n-gram slots and counts of each lowercased text, as a sparse matrix."""
        padding = " " * (self.longest_gram - 1)
        padded = [
            f" {text}{padding}"
            for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), np.uint32
        )
        num_positions = len(code_points) - len(padding)
        slots = np.empty((num_positions, self.longest_gram), np.uint32)
        rolling_hash = np.ones(num_positions, np.uint32)
        for offset in range(self.longest_gram):
            rolling_hash += code_points[offset : offset + num_positions]
            rolling_hash *= np.uint32(0x9E3779B1)
            slots[:, offset] = rolling_hash >> np.uint32(32 - self.bits)
            rolling_hash ^= rolling_hash >> np.uint32(15)
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        return RaggedArray(
            slots.reshape(-1), lengths_to_offsets(lengths * self.longest_gram)
        ).counted()


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model: log priors and a log-likelihood matrix with one row per language."""

    settings: LanguageSettings
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> Self:
        """Fit the model by counting the n-grams of each full ``text``, grouped by ``lang``.

        Rows with a null language or no letters are ignored, and duplicate rows count each time.
        The matrix is broadcast, so more than 2 ** 26 cells (512 languages by default) is an error.
        """
        num_slots = 2**settings.bits

        def count_ngrams(batches: Batches) -> Batches:
            # The extra slot holds the document count.
            totals = defaultdict(lambda: np.zeros(num_slots + 1, np.int64))
            for block in iter_text_blocks(batches):
                ngrams, counts = settings.gram_counts(block["text"])
                rows = zip(
                    block["lang"].to_pylist(), ngrams, ngrams.with_values(counts)
                )
                for language, slots, slot_counts in rows:
                    totals[language][slots] += slot_counts
                    totals[language][num_slots] += 1
            for language, total in totals.items():
                slots = np.flatnonzero(total)
                labels = pa.repeat(language, len(slots))
                yield pa.record_batch(
                    {"lang": labels, "slot": slots, "n": total[slots]}
                )

        examples = docs.select(
            col("lang").cast("string"), _text_with_letters()
        ).dropna()
        partial_counts = map_batches(
            examples, count_ngrams, "lang string, slot bigint, n bigint"
        )
        totals = materialize(
            partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
        )
        max_languages = _MAX_MATRIX_SIZE // num_slots
        languages_df = (
            totals.where(col("slot") == num_slots)
            .orderBy("lang")
            .limit(max_languages + 1)
        )
        languages = [row.lang for row in languages_df.collect()]
        if len(languages) > max_languages:
            raise ValueError(
                f"More than {max_languages} languages; lower `bits` or merge languages"
            )

        cells = totals.toArrow()
        matrix = np.zeros((len(languages), num_slots + 1))
        rows = pc.index_in(cells["lang"], pa.array(languages, pa.string())).to_numpy()
        matrix[rows, cells["slot"].to_numpy()] = cells["n"].to_numpy()
        counts = matrix[:, :num_slots]
        doc_counts = matrix[:, num_slots]
        # Ignore n-grams unseen in training; they would favour the language with the least data.
        in_vocab = counts.any(axis=0)
        normalizer = (
            counts.sum(axis=1, keepdims=True) + settings.smoothing * in_vocab.sum()
        )
        log_likelihoods = (
            np.log((counts + settings.smoothing) / normalizer) * in_vocab
        ).astype(np.float32)
        return cls(
            settings, languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely ``lang_pred`` and its probability ``score``.

        Predictions use only the text. Null texts and texts with no letters get ``und`` with score
        0, as do all texts if the model has no languages. Ties go to the first language by name.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def classify(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches):
                labels, scores = broadcast_model.value._classify(block["text"])
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "lang_pred": labels, "score": scores}
                )

        texts = docs.select(col("doc_id").cast("bigint"), _text_with_letters())
        return map_batches(
            texts, classify, "doc_id bigint, lang_pred string, score double"
        )

    def _classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        ngrams, counts = self.settings.gram_counts(texts)
        slots, counts = ngrams.values.astype(np.intp), counts.astype(np.float64)
        log_probs = [
            ngrams.with_values(row[slots] * counts).sums()
            for row in self.log_likelihoods
        ]
        log_joint = np.column_stack(log_probs) + self.log_priors
        scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        labels = pc.if_else(
            is_valid, pc.take(self.languages, log_joint.argmax(axis=1)), UNDETERMINED
        )
        return labels, scores * is_valid


def _text_with_letters() -> Column:
    text = col("text").cast("string")
    return when(text.rlike(r"\p{L}"), make_valid_utf8(text)).alias("text")
