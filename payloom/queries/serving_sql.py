"""DuckDB reference SQL for the serving queries."""

from payloom.operators.requests import REQUEST_FIELDS
from payloom.queries.common_sql import (
    KEPT_CATEGORIES,
    REQUESTS,
    resolve_alias,
    present,
    title,
)
from payloom.schemas import SENIORITY_FLAGS

_RECODED = f"""{REQUESTS},
recoded AS (
    SELECT * REPLACE ({resolve_alias("age", "age")} AS age, {resolve_alias("gender", "gender")} AS gender,
                      {resolve_alias("country", "country")} AS country,
                      lower({present("industry")}) AS industry)
    FROM valid
)"""

_FIELDS = """unnest(['age', 'gender', 'industry', 'country']) AS column_name,
             unnest([age, gender, industry, country]) AS answer"""

_CELLS = f"""{_RECODED},
asked AS (SELECT request_id, sent_at::DATE AS sent_day, {_FIELDS} FROM recoded),
trained AS (SELECT {_FIELDS} FROM feature_rows)"""

REQUEST_PARSE = f"""
WITH {REQUESTS}
SELECT request_id, requests.error, {", ".join(f"valid.{name}" for name in REQUEST_FIELDS)}
FROM requests LEFT JOIN valid USING (request_id)"""

REQUEST_FEATURES = f"""
WITH {KEPT_CATEGORIES}, {_RECODED}
SELECT request_id, age,
       CASE WHEN country IN (FROM kept_countries) THEN country ELSE 'Other' END AS country,
       CASE WHEN industry IN (FROM kept_industries) THEN industry ELSE 'other' END AS industry,
       coalesce(gender, 'Other or prefer not to answer') AS gender, {title("job")} AS title,
       years_field_experience AS experience, education, {", ".join(SENIORITY_FLAGS)}
FROM recoded"""

REQUEST_UNSEEN_CATEGORIES = f"""
WITH {_CELLS}
SELECT column_name, answer, count(*) AS requests, min(request_id) AS first_request_id,
       count(*) / (SELECT count(*) FROM valid) AS share
FROM asked ANTI JOIN trained USING (column_name, answer)
WHERE answer IS NOT NULL GROUP BY column_name, answer"""

REQUEST_DRIFT = f"""
WITH {_CELLS},
days AS (SELECT sent_day, column_name, count(*) AS n FROM asked GROUP BY ALL),
shares AS (
    SELECT column_name, answer, count(*) / (SELECT count(*) FROM feature_rows) AS share
    FROM trained GROUP BY 1, 2
),
signed AS (
    SELECT sent_day, column_name, n, answer, 1 / n AS share
    FROM asked JOIN days USING (sent_day, column_name)
    UNION ALL SELECT sent_day, column_name, n, answer, -share
    FROM shares JOIN days USING (column_name)
)
SELECT sent_day, column_name, n AS requests, sum(abs(gap)) / 2 AS drift
FROM (SELECT sent_day, column_name, n, answer, sum(share) AS gap FROM signed GROUP BY ALL)
GROUP BY ALL"""
