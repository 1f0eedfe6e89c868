"""Shared DuckDB expressions and common table expressions (CTEs) for the reference SQL."""

from payloom.functions.text import NA_VALUES
from payloom.operators.requests import NUMBER_DEFAULTS, REQUEST_FIELDS, TEXT_DEFAULTS
from payloom.schemas import RATE_COLUMNS, SENIORITY_FLAGS


def sql_literal_list(values) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(f"'{value}'" for value in values)


def union_all(selects) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL ".join(selects)


def present(expr: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"(CASE WHEN {expr} NOT IN ({sql_literal_list(NA_VALUES)}) THEN {expr} END)"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def amount_sql(expr: str) -> str:
    """Return SQL that parses a monetary string as a BIGINT, or null if it is invalid."""
    stripped = strip_whitespace(f"replace({expr}, ',', '')")
    return rf"TRY_CAST(regexp_extract({stripped}, '^([+-]?[0-9]{{1,15}})(\.0+)?$', 1) AS BIGINT)"


def normalize_title_sql(job: str) -> str:
    """Return SQL that lowercases and strips a job title and normalizes its seniority terms."""
    stripped = strip_whitespace(f"lower(coalesce({present(job)}, ''))")
    return f"replace(replace({stripped}, 'sr', 'senior'), 'lead', 'principal')"


def title(job: str) -> str:
    """Return SQL for the normalized job title with seniority terms removed."""
    expr = normalize_title_sql(job)
    for word in ("senior", "principal", "junior", "staff"):
        expr = f"replace({expr}, '{word}', '')"
    return strip_whitespace(expr)


def seniority_flags_sql(job: str) -> str:
    """Return SQL that selects the five seniority flags as named columns."""
    return ", ".join(
        f"starts_with({normalize_title_sql(job)}, '{flag}')::INT AS {flag}"
        for flag in SENIORITY_FLAGS
    )


def normalize_country_sql(country: str) -> str:
    """Return SQL that removes periods from a country name, then lowercases and strips it."""
    return strip_whitespace(f"lower(replace({present(country)}, '.', ''))")


def resolve_alias(question: str, raw_answer: str) -> str:
    """Return SQL that maps an answer to its canonical form."""
    answer = (
        normalize_country_sql(raw_answer)
        if question == "country"
        else present(raw_answer)
    )
    lookup_sql = (
        f"FROM answer_aliases a WHERE a.question = '{question}' AND a.answer = {answer}"
    )
    return f"coalesce((SELECT canonical {lookup_sql}), {answer})"


def ordinal(question: str, raw_answer: str) -> str:
    """Return SQL that encodes an answer as years, by lookup or else by parsing it as an integer."""
    lookup_sql = f"FROM answer_ordinals o WHERE o.question = '{question}' AND o.answer = {raw_answer}"
    parsed_int = f"CASE WHEN regexp_full_match({raw_answer}, '[0-9]{{1,9}}') THEN {raw_answer}::INT END"
    return f"coalesce((SELECT ordinal {lookup_sql}), {parsed_int})"


def quantile(expr: str, percent: int) -> str:
    """Return a SQL aggregate for an interpolated quantile, with its rank in integer hundredths."""
    sorted_values = f"list({expr} ORDER BY {expr}) FILTER ({expr} IS NOT NULL)"
    position = f"({percent} * (count({expr}) - 1))"
    lower = f"({sorted_values})[{position} // 100 + 1]"
    upper = f"({sorted_values})[({position} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 100) / 100)::DOUBLE"


def side(seed: int = 0) -> str:
    """Return a SQL window expression that labels each row in the exact train/validation split."""
    row_number = f"row_number() OVER (ORDER BY md5('{seed}:' || id), id)"
    return f"CASE WHEN {row_number} <= (count(*) OVER () + 4) // 5 THEN 'validation' ELSE 'train' END"


def _coalesce_nan(expr: str) -> str:
    return f"coalesce({present(expr)}, 'nan')"


def _request_number_sql(name: str) -> str:
    raw_value = f"json_extract_string(body, '$.{name}')"
    json_type = f"json_type(body, '$.{name}')"
    return rf"""
        CASE WHEN {raw_value} IS NULL THEN {NUMBER_DEFAULTS[name]}::DOUBLE
             WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               OR regexp_full_match({raw_value}, '-?[0-9]+(\.[0-9]+)?') THEN {raw_value}::DOUBLE
        END AS {name}"""


def _request_text_sql(name: str) -> str:
    return f"coalesce(json_extract_string(body, '$.{name}'), '{TEXT_DEFAULTS[name]}') AS {name}"


RATES = rf"""
pairs AS (SELECT upper(unnest([{sql_literal_list(RATE_COLUMNS)}])) AS pair),
rate_lines AS (
    SELECT *, TRY_CAST(rate_date AS DATE) AS rate_day FROM fx_rates
    WHERE regexp_full_match(rate_date, '\d{{4}}-\d\d-\d\d') AND rate_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY line_no) = 1
),
rate_cells AS (
    SELECT rate_day, upper(unnest([{sql_literal_list(RATE_COLUMNS)}])) AS pair,
           unnest([{", ".join(RATE_COLUMNS)}]) AS cell
    FROM rate_lines
),
rate_units AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '\d+(\.\d+)?')
                   THEN cell::DECIMAL(28, 18) * 100000 END AS units
    FROM rate_cells
),
rates AS (
    SELECT rate_day, pair, rate_day = max(rate_day) OVER () AS is_current,
           (CASE WHEN units % 2 = 0.5 THEN floor(units) ELSE round(units) END)::DOUBLE / 100000
               AS rate
    FROM rate_units
)"""

CONVERTED = f"""{RATES},
typed AS (
    SELECT response_id, row_number() OVER (ORDER BY response_id) - 1 AS id,
           {_coalesce_nan("age")} AS age, {_coalesce_nan("industry")} AS industry,
           {_coalesce_nan("job_title")} AS job, {amount_sql("annual_salary")} AS salary,
           CASE WHEN currency = 'AUD/NZD' THEN 'AUD' ELSE {_coalesce_nan("currency")} END AS currency,
           {_coalesce_nan("country")} AS country,
           {_coalesce_nan("years_field_experience")} AS years_field_experience,
           {_coalesce_nan("education")} AS education, {_coalesce_nan("gender")} AS gender
    FROM forms
),
priced AS (
    SELECT typed.*, pairs.pair IS NOT NULL AS has_rate,
           CASE WHEN has_rate THEN salary * rate ELSE salary::DOUBLE END AS salary_usd,
           CASE WHEN has_rate THEN 'USD' ELSE currency END AS new_currency
    FROM typed
    LEFT JOIN pairs ON pairs.pair = currency
    LEFT JOIN (FROM rates WHERE is_current) newest ON newest.pair = currency
),
converted AS (SELECT * EXCLUDE (has_rate) FROM priced WHERE currency <> 'Other')"""

CONVERTED_RESPONSES = f"forms AS (FROM survey_responses), {CONVERTED}"

TRIMMED = f"""{CONVERTED_RESPONSES},
bounds AS (
    SELECT {quantile("salary_usd", 2)} AS lo, {quantile("salary_usd", 98)} AS hi FROM converted
),
trimmed AS (
    FROM converted
    WHERE CASE WHEN (SELECT lo > 0 AND hi > 0 FROM bounds)
               THEN salary_usd > (SELECT lo FROM bounds) AND salary_usd < (SELECT hi FROM bounds)
               ELSE true END
)"""

KEPT_CATEGORIES = f"""{TRIMMED},
spelled AS (
    SELECT *, {resolve_alias("country", "country")} AS clean_country,
           lower({present("industry")}) AS clean_industry
    FROM trimmed
),
kept_countries AS (
    SELECT clean_country FROM spelled GROUP BY ALL HAVING count(salary_usd) >= 10
),
kept_industries AS (
    SELECT clean_industry FROM spelled WHERE clean_industry IS NOT NULL
    GROUP BY clean_industry ORDER BY count(*) DESC, clean_industry LIMIT 22
)"""

COUNTRY_GROUPS = f"""{CONVERTED_RESPONSES},
spelled AS (SELECT *, {resolve_alias("country", "country")} AS clean_country FROM converted),
grouped AS (
    SELECT *,
           CASE WHEN clean_country IS NULL THEN 0
                ELSE count(salary_usd) OVER (PARTITION BY clean_country) END AS support,
           CASE WHEN support >= 10 THEN clean_country ELSE 'Other' END AS country_group
    FROM spelled
)"""

LABELLED = "labelled AS (FROM feature_rows WHERE isfinite(salary))"

SPLIT = f"""{LABELLED},
split AS (SELECT *, {side()} AS side FROM labelled),
training AS (FROM split WHERE side = 'train')"""

REQUESTS = f"""
bodies AS (
    SELECT DISTINCT request_id, sent_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END
               AS body
    FROM score_requests
),
decoded AS (
    SELECT *, {", ".join(map(_request_text_sql, TEXT_DEFAULTS))},
           {", ".join(map(_request_number_sql, NUMBER_DEFAULTS))},
           {" OR ".join(f"json_extract_string(body, '$.{n}') IS NULL" for n in REQUEST_FIELDS)}
               AS defaulted
    FROM bodies
),
requests AS (
    SELECT *, CASE WHEN body IS NULL THEN 'bad_json'
                   WHEN {" + ".join(NUMBER_DEFAULTS)} IS NULL THEN 'bad_number' END AS error
    FROM decoded
),
valid AS (FROM requests WHERE error IS NULL)"""
