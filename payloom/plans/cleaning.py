"""Jobs that build the converted and trimmed tables from raw responses or exports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit, raise_error, when

from payloom import schemas
from payloom.functions.numbers import amount, finite_or_null
from payloom.functions.text import MISSING_TEXT, is_present, present
from payloom.operators.currency import (
    RateSnapshot,
    normalize_currency_code,
    get_rate_snapshot,
)
from payloom.operators.ranking import with_row_index, with_running_total
from payloom.operators.trimming import Limits, approximate_bounds, exact_bounds
from payloom.scratch import materialize
from payloom.sources.exports import OK, accepted_records, read_exports, rejected_records
from payloom.sources.files import write_json
from payloom.sources.rates import read_rates
from payloom.sources.tables import FileFormat, read_table, write_table

logger = logging.getLogger(__name__)

# Respondents who chose this option entered their currency as free text, which cannot be converted.
OTHER_CURRENCY = "Other"

# Maps each retained survey question to its column name in the converted table.
QUESTION_COLUMN_MAP = {
    "age": "age",
    "industry": "industry",
    "job_title": "job",
    "annual_salary": "salary",
    "currency": "currency",
    "country": "country",
    "years_field_experience": "years_field_experience",
    "education": "education",
    "gender": "gender",
}


@dataclass(frozen=True)
class CleaningResult:
    """The written converted table, with counts of rows and of missing and unparseable salaries."""

    table: DataFrame
    rows: int
    missing_salaries: int
    unparsed_salaries: int


def has_named_currency() -> Column:
    """Return a predicate that excludes ``OTHER_CURRENCY`` but keeps null currencies."""
    return ~col("currency").eqNullSafe(OTHER_CURRENCY)


def select_question_columns(
    responses_df: DataFrame, keys: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Select the keys and the renamed question columns, leaving the raw values unchanged."""
    return responses_df.select(*keys, *QUESTION_COLUMN_MAP).withColumnsRenamed(
        QUESTION_COLUMN_MAP
    )


def with_usd_salary(df: DataFrame, rates: RateSnapshot) -> DataFrame:
    """Derive ``salary_usd`` and ``new_currency`` from ``salary`` and ``currency``."""
    currency = col("currency")
    return df.withColumns(
        {
            "salary_usd": rates.in_usd(col("salary"), currency),
            "new_currency": rates.resulting_currency(currency),
        }
    )


def convert_responses(
    responses_df: DataFrame, rates: RateSnapshot, keys: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Map responses to the converted schema. This is only a projection, so it is streaming-safe."""
    cleaned_cols = {
        name: present(col(name), MISSING_TEXT) for name in QUESTION_COLUMN_MAP.values()
    }
    cleaned_cols.update(
        salary=amount(col("salary")), currency=normalize_currency_code(col("currency"))
    )
    return with_usd_salary(
        select_question_columns(responses_df, keys).withColumns(cleaned_cols), rates
    )


def clean_responses(
    responses_df: DataFrame, rates: RateSnapshot, keys: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Drop responses with ``OTHER_CURRENCY`` and convert the rest."""
    return convert_responses(responses_df.where(has_named_currency()), rates, keys)


def load_current_rates(spark: SparkSession, rates_path: str) -> RateSnapshot:
    """Load the latest exchange rate snapshot from the rate table."""
    return get_rate_snapshot(read_rates(spark, rates_path))


def run_cleaning(
    spark: SparkSession,
    responses_path: str,
    rates_path: str,
    output_path: str,
    file_format: FileFormat = "csv",
    strict_amounts: bool = False,
) -> CleaningResult:
    """Write the converted table from a response table. ``id`` is the row index in export order.

    An unparseable salary becomes null, or fails the job if ``strict_amounts`` is set.
    """
    indexed_df, _ = with_row_index(
        read_table(spark, responses_path, schemas.RESPONSES), "response_id", "id"
    )
    snapshot = load_current_rates(spark, rates_path)
    return _write_converted(
        indexed_df, snapshot, output_path, file_format, strict_amounts
    )


def run_export_scan(
    spark: SparkSession, exports_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Parse raw exports, write the accepted records to a table and quarantine the rest."""
    parsed_df = materialize(read_exports(spark, exports_path))
    write_table(accepted_records(parsed_df), output_path)
    write_table(rejected_records(parsed_df), quarantine_path)
    return parsed_df.select("file_id", "record_no", "status", *schemas.ANSWER_COLUMNS)


def run_export_cleaning(
    spark: SparkSession,
    exports_path: str,
    rates_path: str,
    output_path: str,
    quarantine_path: str,
    file_format: FileFormat = "csv",
    strict_amounts: bool = False,
    lineage_path: str | None = None,
) -> CleaningResult:
    """Write the converted table from raw exports. ``id`` indexes accepted records in file order.

    If ``lineage_path`` is set, the source file and record number of each id are written there.
    """
    unused_cols = set(schemas.ANSWER_COLUMNS) - set(QUESTION_COLUMN_MAP)
    records_df = read_exports(spark, exports_path).drop(*unused_cols)
    text_if_rejected = when(col("status") != OK, col("record_text"))
    parsed_df = materialize(records_df.withColumn("record_text", text_if_rejected))
    write_table(rejected_records(parsed_df), quarantine_path)
    accepted_df = parsed_df.where(col("status") == OK).drop("status", "record_text")
    order_cols = ["file_id", "record_no"]
    indexed_df = with_running_total(accepted_df, order_cols).withColumnRenamed(
        "before", "id"
    )
    if lineage_path is not None:
        write_table(indexed_df.drop("total", *QUESTION_COLUMN_MAP), lineage_path)
    snapshot = load_current_rates(spark, rates_path)
    return _write_converted(
        indexed_df, snapshot, output_path, file_format, strict_amounts
    )


def run_trimming(
    spark: SparkSession,
    converted_path: str,
    output_path: str,
    limits: Limits = Limits(),
    file_format: FileFormat = "csv",
    approximate: bool = False,
) -> DataFrame:
    """Write the converted table without salary outliers, and save the bounds in a sidecar file."""
    converted_df = read_table(spark, converted_path, schemas.CONVERTED)
    finite_salary = finite_or_null(col("salary_usd"))
    compute_bounds = approximate_bounds if approximate else exact_bounds
    bounds = compute_bounds(
        converted_df.select(finite_salary.alias("pay")), "pay", limits
    )
    trimmed_df = write_table(
        converted_df.where(bounds.keeps(col("salary_usd"))), output_path, file_format
    )
    write_json(spark, f"{output_path}/_bounds.json", {"lo": bounds.lo, "hi": bounds.hi})
    return trimmed_df


def _write_converted(
    indexed_df: DataFrame,
    rates: RateSnapshot,
    output_path: str,
    file_format: FileFormat,
    strict: bool,
) -> CleaningResult:
    salary = col("annual_salary")
    should_fail = lit(strict) & is_present(salary) & amount(salary).isNull()
    parse_error = raise_error(concat(lit("This salary is not an amount: "), salary))
    flagged_df = indexed_df.withColumn(
        "_answered", when(should_fail, parse_error).otherwise(is_present(salary))
    )
    observation = Observation()
    converted_df = clean_responses(flagged_df, rates, ["id", "_answered"]).observe(
        observation,
        count("*").alias("rows"),
        (count("*") - count_if("_answered")).alias("missing_salaries"),
        (count_if("_answered") - count("salary")).alias("unparsed_salaries"),
    )
    output_df = write_table(converted_df.drop("_answered"), output_path, file_format)
    result = CleaningResult(output_df, **observation.get)
    report = {**observation.get, "rate_day": rates.day}
    write_json(output_df.sparkSession, f"{output_path}/_report.json", report)
    logger.info(
        "Converted %d responses; %d salaries are missing and %d could not be parsed",
        result.rows,
        result.missing_salaries,
        result.unparsed_salaries,
    )
    return result
