"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module counts each
distinct value, computes distributed running totals of the counts, and passes only the two values
around each quantile position to the final aggregation.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when, zeroifnull

from payloom.operators.ranking import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def tally(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the ``occurrences`` of each distinct non-null value per group."""
    counts_df = df.groupBy(*group_cols, value_col).agg(
        count(value_col).alias("occurrences")
    )
    return counts_df.where(col("occurrences") > 0)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the non-null count ``n``, the ``mean`` and each named quantile per group.

    Groups with only null values are omitted. Without grouping, the result always has one row.
    """
    return exact_quantiles_from_counts(
        tally(df, value_col, group_cols), value_col, quantiles, group_cols
    )


def exact_quantiles_from_counts(
    counts_df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``exact_quantiles`` from pre-aggregated value counts, as returned by ``tally``."""
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError(f"Quantiles must lie between 0 and 1: {dict(quantiles)}")
    cumulative_df = with_running_total(
        counts_df, [value_col], group_cols, "occurrences"
    )
    return cumulative_df.groupBy(*group_cols).agg(
        zeroifnull(F.max("total")).alias("n"),
        (
            F.sum(col(value_col) * col("occurrences").cast("double")) / F.max("total")
        ).alias("mean"),
        *(
            _interpolate_quantile(col(value_col), q).alias(name)
            for name, q in quantiles.items()
        ),
    )


def _interpolate_quantile(value: Column, quantile: float) -> Column:
    # Use a decimal: in floating point, 0.98 * (n - 1) can narrowly miss an integer position, which
    # would shift a bound off the exact value that strict comparisons depend on.
    decimal_quantile = lit(Decimal(str(quantile)))
    position = decimal_quantile * (col("total") - 1)
    lower = F.max(when(col("before") <= floor(position), value))
    upper = F.max(when(col("before") <= ceil(position), value))
    # Decimal modulo is slow, so compute it once per group rather than once per value.
    fraction = (decimal_quantile * (F.max("total") - 1) % 1).cast("double")
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
