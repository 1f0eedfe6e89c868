"""Per-group statistics joined back onto each row.

Each is computed with partial aggregation and joined through a ``LookupTable``. A window partitioned
by the group key would send all rows of a hot key to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when, zeroifnull

from payloom.functions.numbers import stable_stddev
from payloom.operators.lookup import LookupTable
from payloom.operators.splits import TRAIN

# A group needs more than this many values for its statistics to be considered reliable.
LOW_SUPPORT_THRESHOLD = 2

# Decimal sums are exact, so subtracting a row's own value leaves no rounding residue.
_DECIMAL_TYPE = "decimal(28, 8)"
_DECIMAL_SUM_TYPE = "decimal(37, 8)"


def compute_group_support(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each non-null key with its ``support``, the count of its non-null values."""
    return df.groupBy(key_col).agg(F.count(value_col).alias("support")).dropna()


def with_support(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add the ``support`` of each row's key, or 0 for a null key."""
    return (
        LookupTable.of(compute_group_support(df, key_col, value_col), key_col)
        .join(df)
        .fillna({"support": 0})
    )


def with_rare_keys_collapsed(
    df: DataFrame,
    key_col: str,
    value_col: str,
    min_support: int,
    rare_label: str,
    output_col: str,
) -> DataFrame:
    """Add ``support`` and ``output_col``: the key, or ``rare_label`` if below ``min_support``."""
    frequent_key = when(col("support") >= min_support, col(key_col))
    return with_support(df, key_col, value_col).withColumn(
        output_col, coalesce(frequent_key, lit(rare_label))
    )


def filter_by_support(
    df: DataFrame, key_col: str, value_col: str, threshold: int = LOW_SUPPORT_THRESHOLD
) -> DataFrame:
    """Keep only the rows whose key has a ``support`` greater than ``threshold``."""
    supported_keys_df = compute_group_support(df, key_col, value_col).where(
        col("support") > threshold
    )
    return LookupTable.of(supported_keys_df, key_col).join(df, "inner")


def compute_target_statistics(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute ``support``, ``mean`` and sample ``std`` per key. Also works on streaming input."""
    return df.groupBy(key_col).agg(
        F.count(value_col).alias("support"),
        avg(value_col).alias("mean"),
        stable_stddev(col(value_col), sample=True).alias("std"),
    )


def with_target_statistics(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add the ``compute_target_statistics`` columns, which include each row's own value."""
    return LookupTable.of(
        compute_target_statistics(df, key_col, value_col), key_col
    ).join(df)


def compute_training_totals(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute ``support``, exact ``value_sum`` and ``mean`` per key over the training split."""
    return (
        df.where(col("side") == TRAIN)
        .groupBy(key_col)
        .agg(
            F.count(value_col).alias("support"),
            F.sum(col(value_col).cast(_DECIMAL_TYPE))
            .cast(_DECIMAL_SUM_TYPE)
            .alias("value_sum"),
            avg(value_col).alias("mean"),
        )
    )


def with_leave_one_out_mean(
    df: DataFrame,
    totals_df: DataFrame,
    key_col: str,
    value_col: str,
    threshold: int = LOW_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Add ``peers`` and ``peer_mean``, a target encoding that excludes the row's own value.

    Peers are the other training rows with the same key. With ``threshold`` or fewer peers, the
    encoding falls back to the mean of all other training rows. ``totals_df`` is the output of
    ``compute_training_totals``.
    """
    global_totals = totals_df.agg(F.sum("support"), F.sum("value_sum")).first()
    is_in_totals = (col("side") == TRAIN) & col(value_col).isNotNull()
    own_count = is_in_totals.cast("bigint")
    own_value = when(is_in_totals, col(value_col)).otherwise(0).cast(_DECIMAL_TYPE)

    def leave_one_out_mean(count: Column, value_sum: Column) -> Column:
        return try_divide((value_sum - own_value).cast("double"), count - own_count)

    group_mean = leave_one_out_mean(col("support"), col("value_sum"))
    global_mean = leave_one_out_mean(
        lit(global_totals[0] or 0), lit(global_totals[1]).cast(_DECIMAL_SUM_TYPE)
    )
    return (
        LookupTable.of(totals_df.select(key_col, "support", "value_sum"), key_col)
        .join(df)
        .withColumn("peers", zeroifnull("support") - own_count)
        .withColumn(
            "peer_mean",
            when(col("peers") > threshold, group_mean).otherwise(global_mean),
        )
        .drop("support", "value_sum")
    )
