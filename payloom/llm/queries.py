"""Predefined queries that run each corpus operator on the full Parquet tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from payloom.llm.decontamination import find_leaks, flag_contaminated
from payloom.llm.jaccard_join import JaccardJoin
from payloom.llm.language import LanguageModel
from payloom.llm.main_text import MainTextExtractor
from payloom.llm.mentions import IDENTIFIER, SEED_PII_TYPES
from payloom.llm.packing import pack_documents
from payloom.llm.personal_data import find_personal_data
from payloom.llm.quality_classifier import ClassifierSettings, QualityClassifier
from payloom.llm.quality_rules import evaluate_quality
from payloom.llm.repeats import remove_repeats
from payloom.llm.tokens import TokenizerFile

# Minimum score for a document to be classified as good quality. Set low to favour recall.
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``: documents, labels, benchmark or pages."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def load_word_tokenizer(folder: str | None = None) -> TokenizerFile:
    """Load the word-level BPE tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return TokenizerFile(path, wordwise=True)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a quality classifier on text and document length, holding out 20% of the labels."""
    settings = ClassifierSettings(metadata=("n_chars",))
    return QualityClassifier.fit(docs, labels.where(~_is_in_fold(5, 0)), settings)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group (5-word shingles, Jaccard >= 0.75)."""
    return JaccardJoin.of(read_table(spark, folder, "documents")).groups()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or paraphrased."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing every repeated 400-byte substring."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it is an inlier for its language and source."""
    quality_df = evaluate_quality(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` 25% from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(4, 2)
    predictions = LanguageModel.fit(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` 20% of labels from training."""
    docs = read_table(spark, folder, "documents")
    score = fit_quality_classifier(docs, read_table(spark, folder, "labels")).score(
        docs
    )
    scored_df = docs.select(
        "doc_id", _is_in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with a token id checksum."""
    chunks = pack_documents(
        read_table(spark, folder, "documents"), load_word_tokenizer()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's seed counts by kind, a digest of its seed spans, and all its spans."""
    docs = read_table(spark, folder, "documents")
    sorted_spans = array_sort(collect_list(struct("start", "rank", "kind", "end")))
    spans_by_doc = (
        find_personal_data(docs).groupBy("doc_id").agg(sorted_spans.alias("found"))
    )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", parts)

    def count_spans(kind: str) -> Column:
        count = array_size(F.filter("found", lambda span: span["kind"] == kind))
        return zeroifnull(count).cast("bigint").alias(f"n_{kind}")

    seed_spans = F.filter("found", lambda span: span["kind"] != IDENTIFIER)
    doc_ids = docs.select(col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        *map(count_spans, SEED_PII_TYPES),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, notices, comments and markup."""
    pages = read_table(spark, folder, "pages")
    text = MainTextExtractor.fit_unlabelled(pages).text(spark, col("html"))
    extracted_df = pages.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def _is_in_fold(num_folds: int, fold: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
