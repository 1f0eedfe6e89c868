"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from payloom.learning.trees import TreeSettings
from payloom.queries.dataset import TABLES
from payloom.sources.tables import create_small_df

# Lightweight hyperparameters for tests that check job behavior rather than model quality.
SMALL_TREE_SETTINGS = TreeSettings(trees=20, max_depth=3)


class QueryOutcome(NamedTuple):
    """A query's input directory, physical plan and result rows."""

    folder: str
    plan: str
    rows: pa.Table


def runs_query(
    query: Callable[..., DataFrame],
    *args: Any,
    tables: str = "sample_dir",
    configuration: Mapping[str, str] | None = None,
) -> pytest.MarkDecorator:
    """Mark a test so that ``outcome`` runs ``query`` on the dataset fixture named by ``tables``."""
    return pytest.mark.query(tables, query, args, configuration or {})


def arrow_table(schema: StructType, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from row mappings, filling omitted columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a Spark DataFrame from row mappings, filling omitted columns with null."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_dataset(directory: Path, tables: Mapping[str, list[dict[str, Any]]]) -> str:
    """Write every input table to ``directory`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list[Any]:
    """Apply a column function to each string and return the results in input order."""
    df = create_small_df(spark, enumerate(texts), "place int, text string")
    return column(df.withColumn("result", function(col("text"))), "result", "place")


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def column(df: DataFrame, name: str, order_by: str) -> list[Any]:
    """Collect the values of column ``name``, sorted by column ``order_by``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert found == wanted or _is_close(found, wanted), f"{found} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"{field.type.value_type}[]"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(values.to_pylist() for values in sorted_table.columns), strict=True)
    )


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
