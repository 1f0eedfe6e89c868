"""Score quality with a factorisation machine over words, structure statistics and metadata."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    floor,
    length,
    lit,
    log2,
    pmod,
    signum,
    xxhash64,
)

from payloom.arrays import RaggedArray, hash_to_buckets
from payloom.llm.documents import sample_by_hash, column_named
from payloom.llm.exchange import ARRAY_CHUNK_SCHEMA, to_array_chunks, sum_arrays
from payloom.llm.factorization import FactorizationMachine, SparseRows
from payloom.llm.statistics import compute_text_counts
from payloom.llm.texts import TextBuffer, iter_text_blocks
from payloom.scratch import materialize_with_metrics
from payloom.tasks import (
    Batches,
    map_batches,
    map_groups,
    prepare_workers,
    release_memory,
)

# The bias term and structure statistics take the first indices; hashed features follow.
_NUM_FIXED_FEATURES = 12
_ROWS_PER_SHARD = 8192
_ENTRIES_PER_SHARD = 2**22
_BATCH_SIZE = 32
_MIN_STEPS = 100


@dataclass(frozen=True)
class ClassifierSettings:
    """Feature settings and training hyperparameters for the classifier.

    ``metadata`` lists columns to use in addition to the text: numeric values are bucketed by order
    of magnitude and others are treated as categorical. Training uses at most ``max_examples``
    labelled documents, sampled by id hash. Hashed features are numerous and sparse, so they use a
    lower learning rate than the statistics to avoid overfitting to noisy labels.
    """

    metadata: tuple[str, ...] = ()
    max_examples: int = 30_000
    features: int = 2**16
    rank: int = 8
    epochs: int = 4
    learning_rate: float = 0.3
    hashed_learning_rate: float = 0.05
    penalty: float = 3e-4

    def metadata_hashes(self, docs: DataFrame) -> Column:
        """Return an array with a hash of each metadata column's name and value."""
        hashes = []
        for name in self.metadata:
            value = column_named(name)
            if dict(docs.dtypes)[name] in ("int", "bigint", "float", "double"):
                value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
            hashes.append(xxhash64(lit(name), value.cast("string")))
        return array(*hashes).cast("array<bigint>")

    def describe(self, block: pa.RecordBatch) -> SparseRows:
        """Build sparse feature vectors from a block of ``text`` and ``metadata`` hashes."""
        texts = TextBuffer.of(block["text"])
        words = texts.words.hashes()
        num_buckets = self.features - _NUM_FIXED_FEATURES
        word_indices = (
            _NUM_FIXED_FEATURES + hash_to_buckets(words.values, num_buckets)
        ).astype(np.int32)
        terms, term_counts = words.with_values(word_indices).counted()
        term_weights = np.sqrt(
            term_counts / np.repeat(words.lengths, terms.lengths), dtype=np.float32
        )

        metadata = block["metadata"].flatten().to_numpy().view(np.uint64)
        metadata = _NUM_FIXED_FEATURES + hash_to_buckets(metadata, num_buckets).reshape(
            len(block), -1
        )
        extra_indices = np.hstack(
            [np.tile(np.arange(_NUM_FIXED_FEATURES), (len(block), 1)), metadata]
        )
        extra_values = np.hstack(
            [
                _compute_structure_features(texts, words, terms.lengths),
                np.ones(metadata.shape),
            ]
        )
        insert_positions = np.repeat(terms.bounds[:-1], extra_indices.shape[1])
        feature_indices = RaggedArray(
            np.insert(terms.values, insert_positions, extra_indices.reshape(-1)),
            terms.bounds + extra_indices.shape[1] * np.arange(len(block) + 1),
        )
        return SparseRows(
            feature_indices,
            np.insert(term_weights, insert_positions, extra_values.reshape(-1)),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model, small enough to broadcast: ``features * (rank + 1)`` parameters."""

    settings: ClassifierSettings
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> Self:
        """Train on ``labels`` (``doc_id``, ``quality`` of 0 or 1) joined to their documents.

        Examples are hash-partitioned into shards. In each epoch, every shard trains the model in
        its own task and the parameters are averaged, so the result is independent of the cluster
        configuration. Labels that are null or match no document are ignored, and multiple labels
        for one document are averaged. With no labels, every score is close to 0.5.
        """
        doc_labels = (
            labels.where(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = broadcast(
            sample_by_hash(doc_labels, settings.max_examples, "doc_id")
        )
        inputs = docs.select(
            "doc_id",
            col("text").cast("string"),
            settings.metadata_hashes(docs).alias("metadata"),
        )
        examples = inputs.join(sampled_labels, "doc_id").withColumn(
            "draw", xxhash64(lit(1), "doc_id")
        )
        features_df, metrics = materialize_with_metrics(
            _featurize_examples(examples, settings),
            count=count("*"),
            size=F.sum(length("features")),
        )
        model = FactorizationMachine.untrained(settings.features, settings.rank)
        if not metrics["count"]:
            return cls(settings, model)

        shards_needed = max(
            metrics["count"] / _ROWS_PER_SHARD, metrics["size"] / 4 / _ENTRIES_PER_SHARD
        )
        sharded_df = features_df.withColumn(
            "shard", pmod("draw", lit(math.ceil(shards_needed)))
        )
        sharded_df = sharded_df.repartition("shard").persist()
        for epoch in range(settings.epochs):
            model = _train_epoch(sharded_df, model, settings, epoch, metrics["count"])
        sharded_df.unpersist()
        return cls(settings, model)

    def score(self, docs: DataFrame) -> Column:
        """Return a column with the predicted probability of label 1 for each row of ``docs``.

        The score depends only on the text and metadata, so duplicate rows get the same score. A
        null text is scored as an empty string, and null metadata is treated as its own category.
        """
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = broadcast_model.value
            batch = pa.record_batch({"text": texts, "metadata": metadata})
            feature_blocks = map(model.settings.describe, iter_text_blocks([batch]))
            scores = np.concatenate(
                [[], *map(model.machine.probabilities, feature_blocks)]
            )
            release_memory()
            return pa.array(scores)

        quality_udf = arrow_udf(quality, "double")
        return quality_udf(
            col("text").cast("string"), self.settings.metadata_hashes(docs)
        )


def _compute_structure_features(
    texts: TextBuffer, words: RaggedArray, n_distinct_words: np.ndarray
) -> np.ndarray:
    """Compute the bias term and the structure statistics, normalised to roughly unit scale."""
    counts = compute_text_counts(texts, words)
    n_words, n_chars, n_lines = (
        counts[name] + 1 for name in ("n_words", "word_chars", "n_lines")
    )
    ratios = [
        counts["n_symbols"] / n_chars,
        counts["n_capitals"] / n_chars,
        counts["n_digits"] / n_chars,
        counts["n_marks"] / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        1 - (n_distinct_words + 1) / n_words,
    ]
    return np.column_stack(
        [
            np.ones(len(words)),
            *(2 * np.sqrt(ratio) for ratio in ratios),
            np.log(n_words / 200) / 3,
            np.log(n_words / n_lines / 30) / 3,
            np.log(n_chars / n_words / 5),
            10 / (n_words + 4),
        ]
    )


def _featurize_examples(examples: DataFrame, settings: ClassifierSettings) -> DataFrame:
    def featurize(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            rows = settings.describe(block)
            yield pa.record_batch(
                {
                    "draw": block["draw"],
                    "label": block["label"],
                    "features": rows.features.to_binary(),
                    "values": rows.features.with_values(rows.values).to_binary(),
                }
            )

    schema = "draw bigint, label double, features binary, values binary"
    return map_batches(examples, featurize, schema)


def _train_epoch(
    sharded_df: DataFrame,
    model: FactorizationMachine,
    settings: ClassifierSettings,
    epoch: int,
    num_examples: int,
) -> FactorizationMachine:
    broadcast_model = sharded_df.sparkSession.sparkContext.broadcast(model)

    def train_shard(shard: pa.Table) -> Batches:
        values = RaggedArray.from_binary(shard["values"], np.float32).values
        rows = SparseRows(RaggedArray.from_binary(shard["features"], np.int32), values)
        order = np.random.default_rng(epoch).permutation(
            np.argsort(shard["draw"].to_numpy())
        )
        minibatches = np.resize(
            order, (max(-(-len(order) // _BATCH_SIZE), _MIN_STEPS), _BATCH_SIZE)
        )
        learning_rates = np.full(
            settings.features, settings.hashed_learning_rate, np.float32
        )
        learning_rates[:_NUM_FIXED_FEATURES] = settings.learning_rate
        labels = shard["label"].to_numpy()
        learning_rates = learning_rates / (1 + epoch)
        shard_model = broadcast_model.value.trained(
            rows, labels, minibatches, learning_rates, settings.penalty
        )
        yield to_array_chunks(shard_model.parameters * len(shard) / num_examples)

    mean_params = sum_arrays(
        map_groups(sharded_df, "shard", train_shard, ARRAY_CHUNK_SCHEMA),
        model.parameters.shape,
    )
    broadcast_model.destroy()
    return FactorizationMachine(mean_params.astype(np.float32))
