"""DuckDB reference SQL for the recoding queries."""

from payloom.queries import common_sql
from payloom.queries.common_sql import (
    KEPT_CATEGORIES,
    resolve_alias,
    normalize_country_sql,
    seniority_flags_sql,
    normalize_title_sql,
    ordinal,
    present,
    strip_whitespace,
    title,
    union_all,
)
from payloom.schemas import SENIORITY_FLAGS


def _education_mode_cte(table: str) -> str:
    return f"""
    education_mode AS (
        SELECT years FROM (SELECT {ordinal("education", "education")} AS years FROM {table})
        WHERE years IS NOT NULL GROUP BY years ORDER BY count(*) DESC, years LIMIT 1
    )"""


_TOP_INDUSTRIES = f"""
top_industries AS (
    SELECT lower({present("industry")}) AS kept FROM survey_responses WHERE kept IS NOT NULL
    GROUP BY kept ORDER BY count(*) DESC, kept LIMIT 22
)"""

FEATURE_TABLE_WITHOUT_CLUSTER = f"""
WITH {KEPT_CATEGORIES}, {_education_mode_cte("trimmed")}
SELECT id, {resolve_alias("age", "age")} AS age,
       CASE WHEN clean_country IN (FROM kept_countries) THEN clean_country ELSE 'Other' END
           AS country,
       {ordinal("experience", "years_field_experience")} AS experience,
       coalesce({ordinal("education", "education")}, (FROM education_mode)) AS education,
       CASE WHEN clean_industry IN (FROM kept_industries) THEN clean_industry ELSE 'other' END
           AS industry,
       coalesce({resolve_alias("gender", "gender")}, 'Other or prefer not to answer') AS gender,
       salary_usd AS salary, {seniority_flags_sql("job")}
FROM spelled"""

FEATURE_TRANSFORMER = f"""
WITH {_education_mode_cte("survey_responses")}, {_TOP_INDUSTRIES}
SELECT DISTINCT edit_id,
       coalesce({ordinal("education", "education")}, (FROM education_mode)) AS education,
       {ordinal("experience", "years_field_experience")} AS experience,
       CASE WHEN lower({present("industry")}) IN (FROM top_industries) THEN lower(industry)
            ELSE 'other' END AS industry,
       {title("job_title")} AS title, {seniority_flags_sql("job_title")}
FROM response_edits"""

_STEPS = {
    "currency_alias": (
        "currency",
        f"CASE WHEN typed = 'AUD/NZD' THEN 'AUD' ELSE coalesce({present('typed')}, 'nan') END",
    ),
    "age_bucket": ("age", resolve_alias("age", "typed")),
    "gender_merge": (
        "gender",
        f"coalesce({resolve_alias('gender', 'typed')}, 'Other or prefer not to answer')",
    ),
    "education_ordinal": ("education", ordinal("education", "typed")),
    "experience_ordinal": ("years_field_experience", ordinal("experience", "typed")),
    "country_normalize": ("country", normalize_country_sql("typed")),
    "country_region": ("country", resolve_alias("country", "typed")),
    "title_normalize": ("job_title", normalize_title_sql("typed")),
    "title_seniority": (
        "job_title",
        f"regexp_extract({normalize_title_sql('typed')}, '^({'|'.join(SENIORITY_FLAGS)})')",
    ),
    "title_strip_levels": ("job_title", title("typed")),
}

RECODE_AUDIT = union_all(
    f"""SELECT '{step}' AS step, typed, ({recode_expr})::VARCHAR AS recoded, responses
        FROM (SELECT {column} AS typed, count(*) AS responses FROM survey_responses GROUP BY ALL)"""
    for step, (column, recode_expr) in _STEPS.items()
)

MODE_FILL = f"""
WITH {_education_mode_cte("survey_responses")}
SELECT response_id, education, coalesce(education, (FROM education_mode)) AS filled,
       (FROM education_mode) AS overwritten
FROM (SELECT response_id, {ordinal("education", "education")} AS education FROM survey_responses)"""

COUNTRY_GROUPS = f"""
WITH {common_sql.COUNTRY_GROUPS}
SELECT response_id, clean_country, support, country_group FROM grouped"""

COLLAPSE_TOP_N = f"""
WITH {_TOP_INDUSTRIES}
SELECT response_id, coalesce(kept, 'other') AS industry, kept IS NOT NULL AS was_kept
FROM survey_responses LEFT JOIN top_industries ON kept = lower({present("industry")})"""

TITLE_FEATURES = f"""
SELECT response_id, {title("job_title")} AS title, {seniority_flags_sql("job_title")} FROM survey_responses"""

_NON_SENIORITY_WORDS = (
    "[p FOR p IN pieces IF p NOT IN ('senior', 'principal', 'junior', 'staff')]"
)

TITLE_FEATURES_WHOLE_WORDS = rf"""
WITH cut AS (
    SELECT response_id, [
        CASE p WHEN 'sr' THEN 'senior' WHEN 'lead' THEN 'principal' ELSE p END
        FOR p IN regexp_extract_all(
            {strip_whitespace(f"lower(coalesce({present('job_title')}, ''))")},
            '[\p{{L}}\p{{N}}_]+|[^\p{{L}}\p{{N}}_]+')
    ] AS pieces
    FROM survey_responses
),
by_word AS (
    SELECT response_id,
           {strip_whitespace(f"coalesce(array_to_string({_NON_SENIORITY_WORDS}, ''), '')")} AS title,
           {", ".join(f"coalesce(pieces[1] = '{flag}', false)::INT AS {flag}" for flag in SENIORITY_FLAGS)}
    FROM cut
)
SELECT by_word.*, by_word <> by_substring AS differs
FROM by_word JOIN ({TITLE_FEATURES}) by_substring USING (response_id)"""
