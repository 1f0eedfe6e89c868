"""Batch scoring of salary prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from payloom.learning.pay_model import ModelRegistry
from payloom.operators.requests import (
    parse_requests,
    get_rejected_requests,
    drop_valid_payloads,
)
from payloom.schemas import REQUESTS
from payloom.scratch import materialize
from payloom.sources.tables import read_table, write_table


def run_request_parsing(
    spark: SparkSession, requests_path: str, quarantine_path: str
) -> DataFrame:
    """Parse a request table once and quarantine invalid requests with their payload and error."""
    parsed_df = parse_requests(read_table(spark, requests_path, REQUESTS))
    parsed_df = materialize(drop_valid_payloads(parsed_df))
    write_table(get_rejected_requests(parsed_df), quarantine_path)
    return parsed_df


def run_scoring(
    spark: SparkSession,
    registry_path: str,
    requests_path: str,
    output_path: str,
    quarantine_path: str,
    version: int | None = None,
) -> DataFrame:
    """Score requests with a published model (the latest by default) and write one row for each."""
    model = ModelRegistry(spark, registry_path).load(version)
    scores_df = model.score(run_request_parsing(spark, requests_path, quarantine_path))
    return write_table(
        scores_df.select("request_id", "error", "predicted"), output_path
    )
