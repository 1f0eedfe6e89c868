"""Deterministic holdout splits and folds based on row IDs, not on partitioning or row order."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring, when

from payloom.functions.numbers import ntile_from_position
from payloom.operators.ranking import with_row_index

TRAIN, VALIDATION = "train", "validation"
HOLDOUT_PERCENT = 20
FOLDS = 5

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3


def seeded_hash(key_col: str, seed: int) -> Column:
    """Return the MD5 hex digest of ``seed:key``, which gives a reproducible pseudorandom order."""
    return md5(concat(lit(f"{seed}:"), col(key_col).cast("string")))


def with_train_val_split(
    df: DataFrame, key_col: str = "id", seed: int = 0, percent: int = HOLDOUT_PERCENT
) -> DataFrame:
    """Add ``side``: 'validation' for exactly ``percent`` of the rows, rounded up, else 'train'.

    The validation rows are those with the smallest digests. The cutoff is found by counting digest
    prefixes, so the rows are neither sorted nor shuffled.
    """
    cutoff = _find_holdout_cutoff(
        df.select(seeded_hash(key_col, seed).alias("digest")), Fraction(percent, 100)
    )
    is_holdout = (
        substring(seeded_hash(key_col, seed), 1, len(cutoff)) <= cutoff
        if cutoff
        else lit(False)
    )
    return df.withColumn("side", _split_label(is_holdout))


def stable_split_label(
    key_col: str = "id", seed: int = 0, percent: int = HOLDOUT_PERCENT
) -> Column:
    """Return a per-row split label that is stable as the table grows. The ratio is approximate."""
    bucket = (
        conv(substring(seeded_hash(key_col, seed), 1, 8), 16, 10).cast("bigint") % 100
    )
    return _split_label(bucket < percent)


def split_train_val(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and validation DataFrames by the ``side`` column."""
    side = col("side")
    return df.where(side == TRAIN).drop("side"), df.where(side == VALIDATION).drop(
        "side"
    )


def with_folds(
    df: DataFrame, key_col: str = "id", num_folds: int = FOLDS
) -> tuple[DataFrame, int]:
    """Add ``row_pos`` by key and a contiguous, unshuffled ``fold``; also return the row count."""
    indexed_df, row_count = with_row_index(df, key_col, "row_pos")
    fold = ntile_from_position(col("row_pos"), lit(row_count).cast("bigint"), num_folds)
    return indexed_df.withColumn("fold", fold), row_count


def _split_label(is_holdout: Column) -> Column:
    return when(is_holdout, VALIDATION).otherwise(TRAIN)


def _find_holdout_cutoff(digests_df: DataFrame, fraction: Fraction) -> str:
    """Return the inclusive cutoff prefix for the smallest ``fraction`` of digests; empty if none.

    Each pass extends the prefix by three hex digits (4,096 buckets at most) and descends into the
    bucket containing the cutoff. Digests are uniform, so four passes suffice for a trillion rows.
    """
    prefix, remaining = "", None
    while len(prefix) < _DIGEST_LENGTH:
        bucket = substring("digest", 1, len(prefix) + _DIGITS_PER_PASS)
        matching_df = digests_df.where(col("digest").startswith(prefix))
        bucket_counts = sorted(matching_df.groupBy(bucket).count().collect())
        if remaining is None:
            remaining = math.ceil(fraction * sum(count for _, count in bucket_counts))
            if remaining == 0:
                return ""
        for prefix, count in bucket_counts:
            if remaining <= count:
                break
            remaining -= count
        if remaining == count:
            break
    return prefix
