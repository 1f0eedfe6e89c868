"""Parsing of scoring requests. All functions support both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    get,
    ifnull,
    isnotnull,
    isnull,
    lit,
    when,
)

from payloom.functions.literals import with_pushdown_barrier
from payloom.functions.payloads import parse_json_object

BAD_JSON, BAD_NUMBER = "bad_json", "bad_number"

# Request fields and their defaults, used when a field is absent or JSON null.
TEXT_DEFAULTS = {
    "age": "25-34",
    "industry": "Education (Higher Education)",
    "job": "program manager",
    "country": "united states",
    "gender": "Man",
}
NUMBER_DEFAULTS = {
    "years_field_experience": 6.0,
    "education": 14.0,
    "senior": 1.0,
    "principal": 0.0,
    "staff": 0.0,
    "assistant": 0.0,
    "intern": 0.0,
}
REQUEST_FIELDS = (*TEXT_DEFAULTS, *NUMBER_DEFAULTS)


def parse_requests(raw_df: DataFrame) -> DataFrame:
    """Deduplicate requests and parse them into typed fields, ``error`` and a ``defaulted`` flag.

    ``error`` is 'bad_json' unless the payload is a single strict JSON object, and 'bad_number' if
    a numeric field holds a non-numeric value. All fields are null when ``error`` is set.
    """
    requests_df = raw_df.dropDuplicates(["request_id"])
    payload = col("payload")
    raw_fields = col("_given")
    numbers = col("_numbers")
    fields = {name: get(raw_fields, index) for index, name in enumerate(REQUEST_FIELDS)}
    numeric_values = [
        when(isnull(fields[name]["text"]), default).otherwise(fields[name]["number"])
        for name, default in NUMBER_DEFAULTS.items()
    ]
    error = when(isnull(raw_fields), BAD_JSON).when(exists(numbers, isnull), BAD_NUMBER)
    parsed_df = (
        requests_df.withColumn(
            "_given", with_pushdown_barrier(parse_json_object(payload, REQUEST_FIELDS))
        )
        .withColumn("_numbers", with_pushdown_barrier(array(*numeric_values)))
        .withColumn("error", error)
    )

    output_columns = {
        **{
            name: ifnull(fields[name].text, lit(default))
            for name, default in TEXT_DEFAULTS.items()
        },
        **{name: get(numbers, index) for index, name in enumerate(NUMBER_DEFAULTS)},
        "defaulted": exists(raw_fields["text"], isnull),
    }
    is_valid = isnull("error")
    return parsed_df.withColumns(
        {name: when(is_valid, value) for name, value in output_columns.items()}
    ).drop("_given", "_numbers")


def parse_valid_requests(raw_df: DataFrame) -> DataFrame:
    """Parse requests and keep only those that can be scored."""
    return parse_requests(raw_df).where(isnull("error"))


def drop_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Null out ``payload`` for valid requests, since it is only needed for rows with an error."""
    return parsed_df.withColumn("payload", when(isnotnull("error"), col("payload")))


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed requests that cannot be scored, with their payload and error."""
    return parsed_df.where(isnotnull("error")).select(
        "request_id", "sent_at", "payload", "error"
    )
