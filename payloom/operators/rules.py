"""Declarative data quality rules that report violation counts and rows instead of raising."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class Rule:
    """A named predicate on one column. A false result is a violation; a null result is not."""

    column: str
    name: str
    holds: Callable[[Column], Column]

    def is_broken(self) -> Column:
        """Return whether a row violates the rule."""
        return self.holds(col(self.column)).eqNullSafe(False)


def not_null(column: str) -> Rule:
    """Require the value to be non-null."""
    return Rule(column, "not_null", isnotnull)


def non_negative(column: str) -> Rule:
    """Require the value to be at least 0."""
    return Rule(column, "non_negative", lambda value: value >= 0)


def greater_than(column: str, minimum: float) -> Rule:
    """Require the value to be strictly greater than ``minimum``."""
    return Rule(column, "above_min", lambda value: value > minimum)


def below(column: str, maximum: float) -> Rule:
    """Require the value to be strictly less than ``maximum``."""
    return Rule(column, "below_max", lambda value: value < maximum)


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations in a single aggregation, returning one row per rule even if it passed."""
    rule_results = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule_name"),
            count("*").alias("rows_checked"),
            count_if(rule.is_broken()).alias("violations"),
        )
        for rule in rules
    ]
    counts_df = df.agg(array(*rule_results).alias("outcomes")).select(
        inline("outcomes")
    )
    return counts_df.withColumn("passed", col("violations") == 0)


def find_violating_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate any rule, with ``broken_rules`` listing each as ``column:rule``."""
    labels = [when(rule.is_broken(), f"{rule.column}:{rule.name}") for rule in rules]
    labeled_df = df.withColumn("broken_rules", concat_ws(",", *labels))
    return labeled_df.where(col("broken_rules") != "")
