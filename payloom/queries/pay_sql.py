"""DuckDB reference SQL for the pay benchmark queries."""

from payloom.queries.common_sql import (
    KEPT_CATEGORIES,
    LABELLED,
    TRIMMED,
    seniority_flags_sql,
    quantile,
    title,
    union_all,
)
from payloom.schemas import INPUTS, SENIORITY_FLAGS

PAY_BY_SEGMENT = f"""
WITH {LABELLED},
named AS (
    SELECT country AS c, industry AS i, coalesce(experience::VARCHAR, 'nan') AS e, salary
    FROM labelled
)
SELECT (3 - bit_count(grouping(c, i, e)))::INT AS detail, coalesce(c, '*') AS country,
       coalesce(i, '*') AS industry, coalesce(e, '*') AS experience, count(*) AS n,
       avg(salary) AS mean_salary, {quantile("salary", 25)} AS p25,
       {quantile("salary", 50)} AS p50, {quantile("salary", 75)} AS p75
FROM named GROUP BY ROLLUP (c, i, e) HAVING n > 0"""

TOP_PAID_TITLES = f"""
WITH {KEPT_CATEGORIES},
medians AS (
    SELECT CASE WHEN clean_country IN (FROM kept_countries) THEN clean_country ELSE 'Other' END
               AS country_group,
           {title("job")} AS title, count(*) AS responses,
           list(salary_usd ORDER BY salary_usd) AS pays,
           (pays[(responses + 1) // 2] + pays[responses // 2 + 1]) / 2 AS median_usd
    FROM spelled WHERE salary_usd IS NOT NULL AND title <> '' GROUP BY 1, 2 HAVING responses > 2
)
SELECT country_group AS country,
       row_number() OVER (
           PARTITION BY country_group ORDER BY median_usd DESC, responses DESC, title
       )::INT AS pay_rank,
       title, responses, median_usd
FROM medians QUALIFY pay_rank <= 10"""

SENIORITY_PREMIUM = f"""
WITH {TRIMMED},
levels AS (
    SELECT title, CASE {" ".join(f"WHEN {flag} = 1 THEN '{flag}'" for flag in SENIORITY_FLAGS)} END
               AS seniority,
           count(*) AS responses, avg(salary_usd) AS mean_usd
    FROM (SELECT {title("job")} AS title, {seniority_flags_sql("job")}, salary_usd FROM trimmed)
    WHERE salary_usd IS NOT NULL AND title <> '' GROUP BY ALL HAVING responses > 2
)
SELECT flagged.*, base.responses AS base_responses, base.mean_usd AS base_mean_usd,
       flagged.mean_usd / nullif(base.mean_usd, 0) AS pay_ratio
FROM levels flagged JOIN levels base USING (title)
WHERE flagged.seniority IS NOT NULL AND base.seniority IS NULL"""

_INPUT_CELLS = union_all(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS category, band FROM banded"
    for name in INPUTS
)

MUTUAL_INFORMATION = f"""
WITH {LABELLED},
banded AS (
    SELECT *, 10 * (rank() OVER (ORDER BY salary) - 1) // count(*) OVER () AS band FROM labelled
),
joint AS (
    SELECT column_name, category, band, count(*) / (SELECT count(*) FROM labelled) AS p
    FROM ({_INPUT_CELLS}) GROUP BY 1, 2, 3
),
margins AS (
    SELECT *, sum(p) OVER (PARTITION BY column_name, category) AS a,
           sum(p) OVER (PARTITION BY column_name, band) AS b
    FROM joint
)
SELECT column_name, count(DISTINCT [category]) AS categories, sum(p * ln(p / (a * b))) AS nats
FROM margins GROUP BY column_name"""
