"""Schema definitions and schema validation for all tables the jobs read."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_UTC_TIMESTAMP = TimestampNTZType()

# Maps each answer column to its question header in the survey export, in file order.
QUESTION_HEADERS = {
    "submitted": "Timestamp",
    "age": "How old are you?",
    "industry": "Industry",
    "job_title": "Job title",
    "job_context": "Additional context on job title",
    "annual_salary": "Annual salary",
    "other_comp": "Other monetary comp",
    "currency": "Currency",
    "currency_other": "Currency - other",
    "income_context": "Additional context on income",
    "country": "Country",
    "state_name": "State",
    "city": "City",
    "years_experience": "Overall years of professional experience",
    "years_field_experience": "Years of experience in field",
    "education": "Highest level of education completed",
    "gender": "Gender",
    "race": "Race",
}
ANSWER_COLUMNS = tuple(QUESTION_HEADERS)

# Currency columns of the exchange-rate table. Values are in USD per unit.
RATE_COLUMNS = tuple(
    "usd eur gbp cad aud nzd chf sek nok dkk pln jpy hkd sgd inr brl mxn".split()
)

SENIORITY_FLAGS = ("senior", "principal", "staff", "intern", "assistant")
NUMERIC_INPUTS = ("experience", "education", *SENIORITY_FLAGS)
TEXT_INPUTS = ("age", "country", "industry", "gender", "job_cluster")
LABEL = "salary"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _text(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, _TEXT)


RESPONSES = _build_schema(response_id=_LONG, **_text(ANSWER_COLUMNS))
EDITS = _build_schema(
    edit_id=_LONG, response_id=_LONG, edited_at=_UTC_TIMESTAMP, **_text(ANSWER_COLUMNS)
)
EXPORT_RECORDS = _build_schema(file_id=_LONG, record_no=_LONG, record_text=_TEXT)
RATES = _build_schema(line_no=_LONG, rate_date=_TEXT, **_text(RATE_COLUMNS))
ALIASES = _build_schema(question=_TEXT, answer=_TEXT, canonical=_TEXT)
ORDINALS = _build_schema(question=_TEXT, answer=_TEXT, ordinal=_INT)
REQUESTS = _build_schema(request_id=_LONG, sent_at=_UTC_TIMESTAMP, payload=_TEXT)
PAST_PREDICTIONS = _build_schema(
    id=_LONG, run_name=_TEXT, predicted=_DOUBLE, actual=_DOUBLE
)

CONVERTED = _build_schema(
    id=_LONG,
    age=_TEXT,
    industry=_TEXT,
    job=_TEXT,
    salary=_LONG,
    currency=_TEXT,
    country=_TEXT,
    years_field_experience=_TEXT,
    education=_TEXT,
    gender=_TEXT,
    salary_usd=_DOUBLE,
    new_currency=_TEXT,
)
FEATURES = _build_schema(
    id=_LONG,
    age=_TEXT,
    country=_TEXT,
    experience=_INT,
    education=_INT,
    industry=_TEXT,
    gender=_TEXT,
    job_cluster=_TEXT,
    salary=_DOUBLE,
    **dict.fromkeys(SENIORITY_FLAGS, _INT),
)
PREDICTIONS = _build_schema(predicted=_DOUBLE, actual=_DOUBLE, id=_LONG)

INPUTS = tuple(name for name in FEATURES.names if name not in ("id", LABEL))


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise one ``SchemaError`` listing all missing or mistyped columns. Allow extra columns."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"column '{field.name}' is absent")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"column '{field.name}' is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or (
        actual == TimestampType() and expected == _UTC_TIMESTAMP
    )
