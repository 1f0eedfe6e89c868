"""Data quality reports on raw survey answers and how they are cleaned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    ifnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    regexp_replace,
    when,
)

from payloom.answers import UNDISCLOSED_GENDER, AnswerLookups, normalize_country
from payloom.functions.literals import map_lookup
from payloom.functions.numbers import amount
from payloom.functions.text import is_present, present
from payloom.functions.titles import clean_title, normalize_title, extract_seniority
from payloom.learning.recodes import RARE_COUNTRY, RecodeSettings
from payloom.operators.currency import RateSnapshot, normalize_currency_code
from payloom.operators.groups import with_rare_keys_collapsed
from payloom.operators.reshape import melt
from payloom.operators.trimming import Limits, exact_bounds
from payloom.plans.cleaning import (
    clean_responses,
    convert_responses,
    has_named_currency,
)


def add_country_group(
    converted_df: DataFrame,
    lookups: AnswerLookups,
    min_support: int = RecodeSettings.country_support,
) -> DataFrame:
    """Add the canonical ``clean_country``, its salary count ``support``, and ``country_group``."""
    normalized_df = converted_df.withColumn(
        "clean_country", lookups.alias("country", col("country"))
    )
    return with_rare_keys_collapsed(
        normalized_df,
        "clean_country",
        "salary_usd",
        min_support,
        RARE_COUNTRY,
        "country_group",
    )


def find_unmapped_answers(responses: DataFrame, lookups: AnswerLookups) -> DataFrame:
    """Return answers missing from their question's lookup, as candidates for new entries."""
    normalized_answers = {
        "country": normalize_country(col("country")),
        "education": present(col("education")),
        "experience": present(col("years_field_experience")),
    }
    known_answers = {
        "country": list(lookups.aliases.get("country", {})),
        "education": list(lookups.ordinals.get("education", {})),
        "experience": list(lookups.ordinals.get("experience", {})),
    }
    return (
        melt(responses, normalized_answers, ["response_id"], "answer")
        .withColumnRenamed("column_name", "question")
        .where(
            ~array_contains(
                map_lookup(col("question"), known_answers, "array<string>"),
                col("answer"),
            )
        )
        .groupBy("question", "answer")
        .agg(
            count("*").alias("responses"),
            F.min("response_id").alias("first_response_id"),
        )
    )


def audit_recodes(responses: DataFrame, lookups: AnswerLookups) -> DataFrame:
    """Return each distinct answer with its frequency and the output of each static recoding step.

    Answers are aggregated first, so the steps run once per distinct answer instead of once per row.
    """
    raw_answer = col("typed")
    steps = {
        "currency": {"currency_alias": normalize_currency_code(raw_answer)},
        "age": {"age_bucket": lookups.alias("age", raw_answer)},
        "gender": {
            "gender_merge": ifnull(
                lookups.alias("gender", raw_answer), lit(UNDISCLOSED_GENDER)
            )
        },
        "education": {"education_ordinal": lookups.ordinal("education", raw_answer)},
        "years_field_experience": {
            "experience_ordinal": lookups.ordinal("experience", raw_answer)
        },
        "country": {
            "country_normalize": normalize_country(raw_answer),
            "country_region": lookups.alias("country", raw_answer),
        },
        "job_title": {
            "title_normalize": normalize_title(raw_answer),
            "title_seniority": extract_seniority(raw_answer),
            "title_strip_levels": clean_title(raw_answer),
        },
    }

    def build_recode_map(question: str) -> Column:
        recoded = array(*(step.cast("string") for step in steps[question].values()))
        by_step = map_from_arrays(lit(list(steps[question])), recoded)
        return when(col("column_name") == question, by_step)

    counts = (
        melt(responses, list(steps), value="typed")
        .groupBy("column_name", "typed")
        .count()
    )
    audit_df = counts.select(
        "*", explode(coalesce(*map(build_recode_map, steps))).alias("step", "recoded")
    )
    return audit_df.select("step", "typed", "recoded", col("count").alias("responses"))


def find_unparsed_amounts(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-missing amounts that fail to parse, by pattern (e.g. ``64k`` becomes ``9k``)."""
    raw_value = col("value")
    return (
        melt(responses, columns, ["response_id"])
        .where(is_present(raw_value) & isnull(amount(raw_value)))
        .groupBy(
            "column_name", regexp_replace(raw_value, r"\p{Nd}+", "9").alias("shape")
        )
        .agg(
            count("*").alias("responses"),
            F.min("response_id").alias("first_response_id"),
            min_by(raw_value, "response_id").alias("example"),
        )
    )


def compute_cleaning_funnel(
    responses: DataFrame, rates: RateSnapshot, limits: Limits = Limits()
) -> DataFrame:
    """Count, per currency, the responses that are kept and those dropped by each cleaning rule."""
    bounds = exact_bounds(clean_responses(responses, rates), "salary_usd", limits)
    salary_usd = col("salary_usd")
    outcome = (
        when(~has_named_currency(), "other_currency")
        .when(bounds.keeps(salary_usd), "kept")
        .when(isnull("salary"), "no_amount")
        .when(isnull(salary_usd), "no_rate")
        .when(salary_usd <= bounds.lo, "too_low")
        .otherwise("too_high")
    )
    return (
        convert_responses(responses, rates)
        .groupBy(
            "currency",
            outcome.alias("fate"),
            rates.prices(col("currency")).alias("priced"),
        )
        .agg(count("*").alias("responses"))
    )
