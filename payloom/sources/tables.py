"""Read and write stage tables as Parquet or CSV, preserving free text exactly."""

from collections.abc import Iterable, Sequence
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payloom.schemas import require_schema
from payloom.scratch import materialize
from payloom.sources.files import find_first_data_file, find_non_table_entry

FileFormat = Literal["csv", "parquet"]

# Spark's defaults trim values, escape with backslashes, drop NULs and rewrite line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Empty fields are read as null regardless. An unused sentinel keeps "" as an empty string.
    "nullValue": "\uffffnull\uffff",
}
# Multiline CSV files are not splittable, so cap the number of records per file.
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "maxRecordsPerFile": 1_000_000}


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file at ``path`` has a CSV extension, compressed or not."""
    return ".csv" in (find_first_data_file(spark, path) or "")


def read_csv(
    spark: SparkSession, path: str, schema: StructType = StructType()
) -> DataFrame:
    """Read CSV files with a header, applying the types in ``schema`` by column name."""
    first_line = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    reader = spark.read.options(**{**_CSV_READ_OPTIONS, "lineSep": line_sep})
    fields_by_name = {field.name: field for field in schema}
    header_schema = reader.csv(path).schema
    return reader.csv(
        path,
        StructType([fields_by_name.get(field.name, field) for field in header_schema]),
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet or CSV table.

    Raises ``SchemaError`` for a missing or mistyped column, where Spark would read nulls.
    """
    if is_csv(spark, path):
        df = read_csv(spark, path, schema)
        require_schema(df.schema, schema, path)
        return df.select(*schema.names)
    require_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table_for_reuse(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like ``read_table``, but materialize CSV to parse it only once. Parquet is cheap to rescan."""
    df = read_table(spark, path, schema)
    return materialize(df) if is_csv(spark, path) else df


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than Spark table output."""
    unexpected_entry = find_non_table_entry(spark, path)
    if unexpected_entry is not None:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds '{unexpected_entry}'"
        )


def write_table(
    df: DataFrame, path: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous output, and return the written table.

    Raises ``FileExistsError`` rather than overwrite anything other than Spark table output.
    """
    spark = df.sparkSession
    as_csv = file_format == "csv"
    require_safe_to_overwrite(spark, path)
    df.write.save(
        path, file_format, mode="overwrite", **(_CSV_WRITE_OPTIONS if as_csv else {})
    )
    return spark.read.load(
        path, file_format, df.schema, **(_CSV_READ_OPTIONS if as_csv else {})
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` above ``limit`` instead of truncating."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return rows
