"""Value frequencies: ranked counts, most frequent values and heavy hitters."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from payloom.functions.text import is_present
from payloom.operators.ranking import with_running_total
from payloom.operators.reshape import melt
from payloom.scratch import materialize
from payloom.session import get_shuffle_partitions


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-missing values with their count, sequential rank and share."""
    melted_df = melt(df, columns, value="answer").where(is_present(col("answer")))
    counts_df = materialize(
        melted_df.groupBy("column_name", "answer").agg(count("*").alias("responses"))
    )
    ranked_df = with_running_total(
        counts_df, [desc("responses"), "answer"], ["column_name"]
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("responses").alias("answered")
    )
    # The broadcast side has one row per column.
    return ranked_df.join(broadcast(totals_df), "column_name").select(
        "column_name",
        "answer",
        "responses",
        (col("before") + 1).alias("answer_rank"),
        (col("responses") / col("answered")).alias("share"),
    )


def get_most_frequent_values(
    df: DataFrame, value: Column, limit: int, weight_col: str | None = None
) -> list[Any]:
    """Return the ``limit`` most frequent non-null values, breaking ties by ascending value.

    Rows are weighted by ``weight_col`` if given; otherwise each row counts once.
    """
    weight = when(isnotnull("value"), col("times"))
    values_df = df.select(value, col(weight_col) if weight_col else lit(1)).toDF(
        "value", "times"
    )
    counts_df = values_df.groupBy("value").agg(F.sum(weight).alias("n"))
    top_df = counts_df.where(col("n") > 0).orderBy(desc("n"), "value").limit(limit)
    return [row.value for row in top_df.collect()]


def mode(df: DataFrame, value: Column, weight_col: str | None = None) -> Any | None:
    """Return the most frequent non-null value. Spark's ``mode`` holds all values in one task."""
    return next(iter(get_most_frequent_values(df, value, 1, weight_col)), None)


def find_heavy_hitters(
    df: DataFrame, column: str, min_fraction: float, tolerance: float
) -> DataFrame:
    """Find values that make up at least ``min_fraction`` of the ``n`` non-null rows, in one scan.

    Each ``estimate`` is within ``tolerance * n`` of the true count, and no value with a frequency
    below ``min_fraction - tolerance`` is reported. Only fixed-size sketches are shuffled, and they
    are merged in two stages so that no task receives one from every input partition.
    """
    if not 0 < tolerance < min_fraction:
        raise ValueError("The tolerance must be positive and smaller than the share")
    # The error of an m-item sketch is below 3.5 / m of the row count: half the tolerance here.
    max_tracked = int(7 / tolerance) + 1
    max_reported = int(1 / (min_fraction - tolerance)) + 1
    bucket = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    sketches_df = (
        df.select(col(column).alias("item"), bucket.alias("lane"))
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
            count("item").alias("n"),
        )
    )
    # Merging zero sketches fails. Grouping by a constant makes empty input return no rows instead.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n").alias("n"),
    )
    top_df = merged_df.select(
        inline(expr(f"approx_top_k_estimate(sketch, {max_reported + 1})")), "n"
    )
    return top_df.where(
        col("item").isNotNull()
        & (col("count") >= (min_fraction - tolerance / 2) * col("n"))
    ).toDF(column, "estimate", "n")
