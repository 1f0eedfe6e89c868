"""Quantile-based outlier trimming. Values at or beyond either bound are removed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when, zeroifnull

from payloom.operators.lookup import LookupTable
from payloom.operators.quantiles import exact_quantiles, exact_quantiles_from_counts
from payloom.scratch import materialize
from payloom.sources.tables import create_small_df


@dataclass(frozen=True)
class Limits:
    """The lower and upper quantiles used for trimming.

    With ``positive_only``, trimming is skipped unless both bounds are positive, since a
    non-positive bound means the column does not hold plausible salaries.
    """

    lower: float = 0.02
    upper: float = 0.98
    positive_only: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.lower < self.upper <= 1:
            raise ValueError(f"Limits must satisfy 0 <= lower < upper <= 1: {self}")

    @property
    def floor(self) -> float:
        """The threshold that both bounds must exceed to be valid."""
        return 0.0 if self.positive_only else float("-inf")

    @property
    def quantiles(self) -> dict[str, float]:
        """The quantile probabilities, keyed by bound column name."""
        return {"lo": self.lower, "hi": self.upper}


@dataclass(frozen=True)
class Bounds:
    """The values at the lower and upper quantiles, or None if the column has no values."""

    lo: float | None
    hi: float | None
    floor: float = 0.0

    def columns(self) -> dict[str, Column]:
        """Return both bounds as literal columns."""
        return {"lo": lit(self.lo).cast("double"), "hi": lit(self.hi).cast("double")}

    def keeps(self, value: Column) -> Column:
        """Return a predicate for rows that pass the trim, simple enough for Parquet pushdown."""
        if self.lo is None or min(self.lo, self.hi) <= self.floor:
            return lit(True)
        return (value > self.lo) & (value < self.hi)


def has_valid_bounds(lo: Column, hi: Column, floor: float = 0.0) -> Column:
    """Return true if both bounds are non-null and greater than ``floor``."""
    return coalesce((lo > floor) & (hi > floor), lit(False))


def passes_trim(value: Column, lo: Column, hi: Column, floor: float = 0.0) -> Column:
    """Return true if the value is strictly between the bounds, or if the bounds are invalid."""
    return ~has_valid_bounds(lo, hi, floor) | coalesce(
        (lo < value) & (value < hi), lit(False)
    )


def exact_bounds(rows: DataFrame, value: str, limits: Limits = Limits()) -> Bounds:
    """Compute the exact lower and upper quantiles of a column."""
    lo, hi = exact_quantiles(rows, value, limits.quantiles).select("lo", "hi").first()
    return Bounds(lo, hi, limits.floor)


def approximate_bounds(
    rows: DataFrame, value: str, limits: Limits = Limits(), rank_error: float = 1e-4
) -> Bounds:
    """Estimate bounds from a mergeable sketch, with relative rank error at most ``rank_error``."""
    estimates = rows.approxQuantile(value, [limits.lower, limits.upper], rank_error)
    return Bounds(*(estimates or (None, None)), limits.floor)


def trim(rows: DataFrame, value: str, limits: Limits = Limits()) -> DataFrame:
    """Remove outliers using exact bounds. The input rows are filtered without being shuffled."""
    return rows.where(exact_bounds(rows, value, limits).keeps(col(value)))


def trim_outliers_by_group(
    rows: DataFrame, value: str, group_col: str, limits: Limits = Limits()
) -> DataFrame:
    """Remove outliers using exact per-group bounds, which are added as ``lo`` and ``hi``."""
    bounds_df = exact_quantiles(rows, value, limits.quantiles, [group_col]).select(
        group_col, "lo", "hi"
    )
    joined_df = LookupTable.of(bounds_df, group_col).join(rows)
    return joined_df.where(passes_trim(col(value), col("lo"), col("hi"), limits.floor))


def build_bounds_report(
    rows: DataFrame, measure_cols: Sequence[str], limits: Limits = Limits()
) -> DataFrame:
    """Report each measure's exact bounds and row count after trimming, in a single scan."""
    measures_df = rows.select(*(col(name).cast("double") for name in measure_cols))
    unpivoted_df = measures_df.unpivot([], list(measure_cols), "measure", "value")
    counts_df = materialize(
        unpivoted_df.groupBy("measure", "value").agg(count("*").alias("occurrences"))
    )
    bounds_df = exact_quantiles_from_counts(
        counts_df.dropna(), "value", limits.quantiles, ["measure"]
    )

    placeholders_df = create_small_df(
        rows.sparkSession,
        [(name, None, 0) for name in measure_cols],
        "measure string, value double, occurrences bigint",
    )
    lo, hi = col("lo"), col("hi")
    kept_count = when(
        passes_trim(col("value"), lo, hi, limits.floor), col("occurrences")
    ).otherwise(0)
    # The bounds are safe to broadcast: there is only one row per measure.
    return (
        counts_df.unionByName(placeholders_df)
        .join(broadcast(bounds_df), "measure", "left")
        .withColumns(
            {
                "n": zeroifnull("n"),
                "trim_applies": has_valid_bounds(lo, hi, limits.floor),
            }
        )
        .groupBy("measure", "n", "lo", "hi", "trim_applies")
        .agg(F.sum(kept_count).alias("kept"))
    )
