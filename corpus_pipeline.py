"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. Empty
input produces empty output, and null text is treated as empty. From the second stage on, rows
with a null ``doc_id`` are dropped and rows that share a ``doc_id`` are treated as one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from payloom.llm.decontamination import find_leaks
from payloom.llm.documents import deduplicate_by_id, exclude_doc_ids
from payloom.llm.jaccard_join import JaccardJoin
from payloom.llm.packing import pack_documents
from payloom.llm.personal_data import find_personal_data, redact
from payloom.llm.queries import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    read_table,
    load_word_tokenizer,
)
from payloom.scratch import materialize_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality classifier score meets the threshold."""
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(classifier.score(docs) >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    components = JaccardJoin.of(docs).groups()
    return exclude_doc_ids(
        deduplicate_by_id(docs), components.where(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_doc_ids(deduplicate_by_id(docs), leaks.select("doc_id").distinct())


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder naming its type, and recompute ``n_chars``."""
    redacted = redact(docs, find_personal_data(docs))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into chunks and pack them into 4,096-token sequences."""
    return pack_documents(docs, load_word_tokenizer()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
