"""Filter documents by robust outlier detection on text statistics, per language and source."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    ifnull,
    lit,
    min_by,
    posexplode,
    size,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from payloom.llm.robust_covariance import (
    RobustCovariance,
    chi_squared_quantile,
    squared_mahalanobis_distance,
)
from payloom.llm.statistics import COUNT_COLUMNS, compute_text_counts
from payloom.llm.texts import TextBuffer, iter_text_blocks
from payloom.operators.lookup import LookupTable
from payloom.scratch import materialize
from payloom.tasks import Batches, map_batches

# Maps each feature's SQL expression (a transformed ratio) to a lower bound on its spread.
# The log and square root transforms make the distributions roughly symmetric.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.03,
    "sqrt(n_marks / word_chars)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_digits / word_chars)": 0.12,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


@dataclass(frozen=True)
class OutlierSettings:
    """Thresholds for the base rules and for outlier detection within peer groups.

    A peer group contains the documents that match on all ``strata`` columns. If it has fewer than
    ``min_peers`` rows, trailing columns are dropped one at a time, falling back to the whole
    corpus. ``false_alarms`` is the false positive rate for normally distributed feature vectors.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    strata: tuple[str, ...] = ("lang", "source")
    min_peers: int = 50
    support: float = 0.75
    false_alarms: float = 1e-5
    block_rows: int = 2048


def evaluate_quality(
    docs: DataFrame, settings: OutlierSettings = OutlierSettings()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept`` per row.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. It
    then has a null distance and is excluded from the estimates. Other texts are kept unless their
    Mahalanobis distance from their peer group's MCD estimate exceeds the chi-squared cutoff.

    A null language or source is treated as its own category. Rows are not deduplicated. Documents
    are kept if they are all identical, or if the corpus has only one.
    """
    levels = range(len(settings.strata), -1, -1)
    strata_cols = [col(name).cast("string") for name in settings.strata]
    group_keys = [
        xxhash64(to_json(array(lit(""), *strata_cols[:level]))) for level in levels
    ]
    texts = docs.select(
        col("doc_id").cast("bigint"),
        array(*group_keys).alias("groups"),
        col("text").cast("string"),
    )
    fails_base_rules = (col("n_words") < max(settings.min_words, 1)) | (
        100 * col("n_repeat_words") > settings.max_repeat_percent * col("n_words")
    )
    features_df = materialize(_add_text_counts(texts)).withColumns(
        {
            "base_failed": fails_base_rules,
            "vector": when(~fails_base_rules, array(*map(expr, QUALITY_FEATURES))),
            "finest": col("groups")[0],
        }
    )

    valid_df = features_df.where(~col("base_failed"))
    peer_groups = LookupTable.of(
        _resolve_peer_groups(valid_df, settings.min_peers), "finest"
    )
    groups_to_fit = LookupTable.of(
        peer_groups.table.select("group", "size").distinct(), "group"
    )
    row_hash = xxhash64("doc_id", "vector").alias("draw")
    members = valid_df.select(explode("groups").alias("group"), "vector", row_hash)
    estimator = RobustCovariance(
        tuple(QUALITY_FEATURES.values()),
        settings.support,
        block_rows=settings.block_rows,
    )
    estimates = estimator.fit(groups_to_fit.join(members, "inner"))

    cutoff = (
        chi_squared_quantile(1 - settings.false_alarms, len(QUALITY_FEATURES)) ** 0.5
    )
    distance = sqrt(when(~col("base_failed"), F.abs(squared_mahalanobis_distance())))
    return (
        estimates.join(peer_groups.join(features_df))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", distance.alias("distance"))
        .withColumn("kept", ifnull(col("distance") <= cutoff, ~col("base_failed")))
    )


def _add_text_counts(texts: DataFrame) -> DataFrame:
    def compute_counts(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            text_buffer = TextBuffer.of(block["text"])
            counts = compute_text_counts(text_buffer, text_buffer.words.hashes())
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "groups": block["groups"], **counts}
            )

    counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return map_batches(
        texts, compute_counts, f"doc_id bigint, groups array<bigint>, {counts_ddl}"
    )


def _resolve_peer_groups(valid_df: DataFrame, min_peers: int) -> DataFrame:
    """Map each ``finest`` group to the most specific enclosing ``group`` that is large enough."""
    hierarchy = (
        valid_df.groupBy("finest", "groups")
        .count()
        .select("*", posexplode("groups").alias("level", "group"))
    )
    group_sizes = hierarchy.groupBy("group").agg(F.sum("count").alias("size"))
    is_eligible = (col("size") >= min_peers) | (col("level") == size("groups") - 1)

    def min_by_level(col_name: str) -> Column:
        return min_by(col_name, "level").alias(col_name)

    candidates = LookupTable.of(group_sizes, "group").join(hierarchy).where(is_eligible)
    return candidates.groupBy("finest").agg(min_by_level("group"), min_by_level("size"))
