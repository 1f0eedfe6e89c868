"""Reshaping helpers: unpivoting to long format and selecting columns by type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, stack
from pyspark.sql.types import StringType

from payloom.sources.tables import create_small_df


def melt(
    df: DataFrame,
    columns: Mapping[str, Column] | Sequence[str],
    id_cols: Sequence[Column | str] = (),
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, one row per input row and column.

    A single aggregation over the result covers all columns in one scan and one shuffle.
    """
    if not isinstance(columns, Mapping):
        columns = {name: col(name) for name in columns}
    stack_args = [
        arg for name, column in columns.items() for arg in (lit(name), column)
    ]
    return df.select(
        *id_cols, stack(lit(len(columns)), *stack_args).alias("column_name", value)
    )


def fill_missing_column_summaries(
    summary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a zero-filled row for each column missing from a summary keyed by ``column_name``."""
    names_df = create_small_df(
        summary_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    # The broadcast side has at most one row per column.
    return names_df.join(broadcast(summary_df), "column_name", "left").fillna(0)


def split_columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the names of the string columns and of all other columns, each in schema order."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return string_cols, [name for name in df.columns if name not in string_cols]
