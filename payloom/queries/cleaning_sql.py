"""DuckDB reference SQL for the cleaning queries."""

from payloom import schemas
from payloom.queries.common_sql import (
    CONVERTED,
    CONVERTED_RESPONSES,
    COUNTRY_GROUPS,
    RATES,
    TRIMMED,
    amount_sql,
    quantile,
    union_all,
)
from payloom.queries.ingest_sql import SCANNED

CLEAN_SURVEY = (
    f"WITH {CONVERTED_RESPONSES} SELECT * EXCLUDE (response_id) FROM converted"
)

CLEAN_EXPORT_FILES = f"""
WITH {SCANNED},
forms AS (SELECT *, [file_id, record_no] AS response_id FROM scanned WHERE status = 'ok'),
{CONVERTED}
SELECT * EXCLUDE (response_id) FROM converted"""

TRIM_SURVEY = f"WITH {TRIMMED} SELECT * EXCLUDE (response_id) FROM trimmed"

TRIM_BY_COUNTRY = f"""
WITH {COUNTRY_GROUPS},
bounds AS (
    SELECT country_group, {quantile("salary_usd", 2)} AS lo, {quantile("salary_usd", 98)} AS hi
    FROM grouped GROUP BY country_group
)
SELECT response_id, country_group, salary_usd, lo, hi FROM grouped JOIN bounds USING (country_group)
WHERE CASE WHEN lo > 0 AND hi > 0 THEN lo < salary_usd AND salary_usd < hi ELSE true END"""

QUANTILE_BOUNDS = f"""
WITH {CONVERTED_RESPONSES},
money AS (
    SELECT unnest(['salary_usd', 'salary', 'other_comp']) AS measure,
           unnest([salary_usd, salary::DOUBLE, {amount_sql("other_comp")}::DOUBLE]) AS x
    FROM converted JOIN (SELECT response_id, other_comp FROM forms) USING (response_id)
),
bounds AS (
    SELECT measure, count(x) AS n, {quantile("x", 2)} AS lo, {quantile("x", 98)} AS hi,
           coalesce(lo > 0 AND hi > 0, false) AS trim_applies
    FROM money GROUP BY measure
)
SELECT bounds.*, count(*) FILTER (NOT trim_applies OR (lo < x AND x < hi)) AS kept
FROM bounds JOIN money USING (measure) GROUP BY ALL"""

CLEANING_FUNNEL = f"""
WITH {TRIMMED}
SELECT currency,
       CASE WHEN currency = 'Other' THEN 'other_currency'
            WHEN id IN (SELECT id FROM trimmed) THEN 'kept'
            WHEN salary IS NULL THEN 'no_amount'
            WHEN salary_usd IS NULL THEN 'no_rate'
            WHEN salary_usd <= (SELECT lo FROM bounds) THEN 'too_low'
            ELSE 'too_high' END AS fate,
       has_rate AS priced, count(*) AS responses
FROM priced GROUP BY 1, 2, 3"""

_RULES = (
    *(("converted", name, "not_null", "IS NULL") for name in schemas.CONVERTED.names),
    ("converted", "salary", "non_negative", "< 0"),
    ("converted", "salary_usd", "non_negative", "< 0"),
    ("trimmed", "salary_usd", "above_min", "<= 1000"),
    ("trimmed", "salary_usd", "below_max", ">= 10000000"),
)

CONTRACT_CHECK = f"WITH {TRIMMED} " + union_all(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name, '{rule}' AS rule_name,
               count(*) AS rows_checked, count(*) FILTER ({column} {violation_condition}) AS violations,
               violations = 0 AS passed
        FROM {stage}""" for stage, column, rule, violation_condition in _RULES
)

RATES_UNPIVOT = f"""
WITH {RATES} SELECT rate_day, pair, 'USD' AS conv_pair, rate, is_current FROM rates"""

CONVERT_AT_RESPONSE_DATE = rf"""
WITH {CONVERTED_RESPONSES},
dated AS (
    SELECT response_id, priced.currency, salary, has_rate,
           CASE WHEN regexp_full_match(submitted, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d')
                THEN try_strptime(submitted, '%m/%d/%Y %H:%M:%S')::DATE END AS response_date
    FROM priced JOIN forms USING (response_id) WHERE priced.currency <> 'Other'
),
in_force AS (
    SELECT currency, response_date, max(rate_day) AS rate_day, arg_max(rate, rate_day) AS rate
    FROM (SELECT DISTINCT currency, response_date FROM dated)
    JOIN rates ON pair = currency AND rate_day <= response_date AND rate IS NOT NULL
    GROUP BY currency, response_date
)
SELECT response_id, response_date, currency, salary, rate_day, rate,
       CASE WHEN has_rate THEN salary * rate ELSE salary::DOUBLE END AS salary_usd
FROM dated LEFT JOIN in_force USING (currency, response_date)"""

CLEAN_SURVEY_UPSERT = f"""
WITH forms AS (
    FROM (FROM survey_responses UNION ALL BY NAME FROM response_edits)
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
), {CONVERTED}
SELECT response_id, edit_id, converted.* EXCLUDE (response_id, id)
FROM converted JOIN forms USING (response_id)"""

REPRICE_CLEAN_TABLE = f"""
WITH {CONVERTED_RESPONSES},
old_rates AS (
    FROM rates WHERE rate_day = (
        SELECT max(rate_day) FROM rates WHERE rate_day <= (SELECT max(rate_day) - 30 FROM rates))
)
SELECT response_id, currency, salary, salary * rate AS old_usd, salary_usd AS new_usd
FROM priced LEFT JOIN old_rates ON pair = currency
WHERE has_rate AND old_usd IS DISTINCT FROM new_usd"""
