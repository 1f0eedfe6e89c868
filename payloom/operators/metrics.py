"""Regression metrics for DataFrames with ``actual`` and ``predicted`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, var_pop, when

from payloom.functions.numbers import finite_or_null


def with_absolute_error(predictions_df: DataFrame) -> DataFrame:
    """Replace non-finite values with null and add ``diff``, the absolute error."""
    return predictions_df.withColumns(
        {name: finite_or_null(col(name)) for name in ("actual", "predicted")}
    ).withColumn("diff", F.abs(col("actual") - col("predicted")))


def error_aggregates() -> list[Column]:
    """Return aggregates over scored rows: row count, mean actual, mean predicted and MAE."""
    return [
        count("*").alias("n"),
        avg("actual").alias("mean_actual"),
        avg("predicted").alias("mean_predicted"),
        avg("diff").alias("mae"),
    ]


def r_squared(squared_error: Column, variance: Column, is_constant: Column) -> Column:
    """Compute R-squared. For constant actuals, return 1 if there is no error and 0 otherwise."""
    unexplained_fraction = try_divide(squared_error, variance)
    return when(is_constant, (squared_error == 0).cast("double")).otherwise(
        1 - unexplained_fraction
    )


def regression_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` (scored rows), ``skipped``, ``mae`` and ``r2`` (null if n < 2) per group."""
    abs_error = col("diff")
    actual = when(abs_error.isNotNull(), col("actual"))
    raw_r2 = r_squared(
        avg(abs_error * abs_error), var_pop(actual), F.min(actual) == F.max(actual)
    )
    r2 = when(count(abs_error) >= 2, raw_r2)
    return (
        with_absolute_error(predictions_df)
        .groupBy(*group_cols)
        .agg(
            count(abs_error).alias("n"),
            count_if(abs_error.isNull()).alias("skipped"),
            avg(abs_error).alias("mae"),
            r2.alias("r2"),
        )
    )
