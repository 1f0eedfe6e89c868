"""Data profiling for string columns: missing values, type inference and cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from payloom.functions.text import is_present, tidy
from payloom.operators.reshape import fill_missing_column_summaries, melt

ALL_COLUMNS = "*"

_INTEGER_PATTERN = r"(?U)\A\s*+[+-]?[0-9]{1,18}+\s*+\z"
_NUMERIC_PATTERN = r"(?U)\A\s*+[+-]?[0-9]++(?:\.[0-9]++)?\s*+\z"
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and missing values per column, with a total row across all columns."""
    counts_df = df.agg(
        count("*").alias("cells"),
        array(
            *(
                struct(
                    lit(name).alias("column_name"),
                    count(name).alias("filled"),
                    count_if(is_present(col(name))).alias("present"),
                )
                for name in columns
            )
        ).alias("columns"),
    )
    total_cells = F.sum("cells")
    return (
        counts_df.select("cells", inline("columns"))
        .rollup("column_name")
        .agg(
            total_cells.alias("cells"),
            (total_cells - F.sum("filled")).alias("null_cells"),
            (total_cells - F.sum("present")).alias("missing_cells"),
        )
        .fillna({"column_name": ALL_COLUMNS})
        .withColumn("missing_share", try_divide("missing_cells", "cells"))
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column's non-missing values, with supporting counts."""
    value = col("value")
    melted_df = melt(df, {name: col(name).cast("string") for name in df.columns})
    # Null for non-numeric values, which are never matched against the integer pattern.
    is_integer = when(value.rlike(_NUMERIC_PATTERN), value.rlike(_INTEGER_PATTERN))
    counts_df = (
        melted_df.where(is_present(value))
        .select("column_name", is_integer.alias("is_whole"))
        .groupBy("column_name")
        .agg(
            count("*").alias("present"),
            count_if("is_whole").alias("whole_cells"),
            count("is_whole").alias("numeric_cells"),
        )
    )
    present_count = col("present")
    inferred_type = (
        when((present_count > 0) & (col("whole_cells") == present_count), "bigint")
        .when(col("numeric_cells") == present_count, "double")
        .otherwise("string")
    )
    return fill_missing_column_summaries(counts_df, df.columns).withColumns(
        {"inferred_type": inferred_type, "is_categorical": inferred_type == "string"}
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct non-missing values, before and after normalization."""

    def estimate_distinct(text: Column) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(text), _SKETCH_BITS))

    value = col("value")
    counts_df = (
        melt(df, columns)
        .where(is_present(value))
        .groupBy("column_name")
        .agg(
            count("*").alias("present"),
            estimate_distinct(value).alias("raw_distinct"),
            estimate_distinct(tidy(value)).alias("tidy_distinct"),
        )
    )
    return fill_missing_column_summaries(counts_df, columns)
