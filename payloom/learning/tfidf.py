"""TF-IDF vectors for job titles, with the vocabulary stored as a table so it can be any size.

Titles repeat heavily, so they are counted first and each distinct title is tokenised once. Vectors
are sparse arrays of ``(term, weight)`` entries, so they scale with the title, not the vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    isnotnull,
    ln,
    sha2,
    sort_array,
    sqrt,
    struct,
    unhex,
    when,
)

from payloom.functions.titles import STOP_WORDS, terms
from payloom.operators.lookup import LookupTable
from payloom.operators.ranking import with_running_total
from payloom.sources.tables import write_table


def count_responses_by_title(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Return one row per ``title`` with its ``responses`` count and a fixed-width ``title_key``.

    Each input row counts as one response, or as the value of ``count_col`` if given.
    """
    response_count = F.sum(count_col) if count_col else count("*")
    return _add_title_key(df.groupBy("title").agg(response_count.alias("responses")))


def join_by_title(
    df: DataFrame, per_title_df: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Join the columns of ``per_title_df``, which is keyed by ``title_key``, onto each row.

    If that table is narrow and ``count_col`` holds its rows per title, most rows avoid a shuffle.
    """
    lookup = LookupTable.of(per_title_df, "title_key")
    keyed_df = _add_title_key(df)
    return (
        lookup.join_counted(keyed_df, count_col) if count_col else lookup.join(keyed_df)
    ).drop("title_key")


@dataclass(frozen=True)
class Vocabulary:
    """Every ``term`` in the training titles with its ``doc_freq`` and smoothed ``idf``."""

    terms: LookupTable

    @classmethod
    def fit(cls, titles_df: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> Self:
        """Fit on the output of ``count_responses_by_title``.

        Each response counts as a document, rather than each distinct title.
        """
        num_documents = titles_df.agg(F.sum("responses")).first()[0] or 0
        distinct_terms = array_distinct(terms(col("title"), stop_words))
        doc_freq_df = (
            titles_df.select("responses", explode(distinct_terms).alias("term"))
            .groupBy("term")
            .agg(F.sum("responses").alias("doc_freq"))
        )
        idf = ln((1 + num_documents) / (1 + col("doc_freq"))) + 1
        return cls(LookupTable.of(doc_freq_df.withColumn("idf", idf), "term"))

    def indexed(self) -> DataFrame:
        """Return the vocabulary with a consecutive ``term_index`` in code point order."""
        indexed_df = with_running_total(self.terms.table, ["term"])
        return indexed_df.select(
            "term", col("before").alias("term_index"), "doc_freq", "idf"
        )

    def vectorize(self, titles_df: DataFrame) -> DataFrame:
        """Return each distinct title's L2-normalised ``vector``, empty if it has no known terms."""
        tokens_df = titles_df.repartition("title_key").select(
            "title_key",
            "responses",
            explode_outer(terms(col("title"), ())).alias("term"),
        )
        term_counts_df = tokens_df.groupBy("title_key", "responses", "term").count()
        weight = col("count") * col("idf")
        entry = when(isnotnull("idf"), struct("term", weight.alias("weight")))
        unnormalized_df = (
            self.terms.join(term_counts_df)
            .groupBy("title_key", "responses")
            .agg(
                sort_array(collect_list(entry)).alias("entries"),
                sqrt(F.sum(weight * weight)).alias("length"),
            )
        )
        vector = F.transform(
            "entries",
            lambda item: item.withField("weight", item["weight"] / col("length")),
        )
        return unnormalized_df.select("title_key", "responses", vector.alias("vector"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the TF-IDF ``vector`` of each row's ``title``."""
        return join_by_title(
            df, self.vectorize(count_responses_by_title(df)).drop("responses")
        )

    def save(self, path: str) -> None:
        """Write the terms and their weights as a table."""
        write_table(self.terms.table, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the vocabulary saved at ``path``."""
        terms_df = spark.read.schema(
            "term string, doc_freq bigint, idf double"
        ).parquet(path)
        return cls(LookupTable.of(terms_df, "term"))


def _add_title_key(df: DataFrame) -> DataFrame:
    # Hash the title because it can be very long and would be repeated for each exploded term.
    return df.withColumn("title_key", unhex(sha2("title", 256)))
