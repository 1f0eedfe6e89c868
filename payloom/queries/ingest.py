"""Queries for ingesting raw files and profiling survey responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payloom.analysis import answers
from payloom.functions.text import present
from payloom.operators import frequencies, profiling
from payloom.plans.cleaning import run_export_scan
from payloom.queries.dataset import Dataset
from payloom.schemas import ANSWER_COLUMNS
from payloom.scratch import new_workspace
from payloom.sources.tables import write_table

CATEGORICAL_QUESTIONS = (
    "age",
    "industry",
    "job_title",
    "currency",
    "country",
    "years_field_experience",
    "education",
    "gender",
)


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw export record with its status and answers, quarantining rejected records."""
    data = Dataset(spark, data_dir)
    out_dir = new_workspace(spark, "scan_tsv")
    return run_export_scan(
        spark,
        data.path("export_records"),
        f"{out_dir}/accepted",
        f"{out_dir}/quarantine",
    )


def stage_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip responses through CSV, preserving text and converting missing values to null."""
    responses = Dataset(spark, data_dir).responses
    normalized_df = responses.withColumns(
        {name: present(col(name)) for name in ANSWER_COLUMNS}
    )
    return write_table(
        normalized_df, new_workspace(spark, "stage_csv_roundtrip"), "csv"
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each response column's type from all its values and report the supporting counts."""
    return profiling.infer_column_types(Dataset(spark, data_dir).responses)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and missing values per question and in total."""
    return profiling.null_profile(Dataset(spark, data_dir).responses, ANSWER_COLUMNS)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each question, to size encoders before fitting them."""
    return profiling.estimate_distinct_counts(
        Dataset(spark, data_dir).responses, ANSWER_COLUMNS
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the answers to each categorical question and rank them by frequency."""
    return frequencies.value_counts(
        Dataset(spark, data_dir).responses, CATEGORICAL_QUESTIONS
    )


def unmapped_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country, education and experience answers that are missing from the lookup tables."""
    data = Dataset(spark, data_dir)
    return answers.find_unmapped_answers(data.responses, data.lookups())


def unparsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount formats that fail to parse and count the responses affected by each."""
    responses = Dataset(spark, data_dir).responses
    return answers.find_unparsed_amounts(responses, ["annual_salary", "other_comp"])
