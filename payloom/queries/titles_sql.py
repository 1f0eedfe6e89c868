"""DuckDB reference SQL for the job title queries."""

from payloom.queries.common_sql import (
    CONVERTED_RESPONSES,
    REQUESTS,
    TRIMMED,
    amount_sql,
    side,
    title,
)


def _terms_sql(title_col: str) -> str:
    return rf"unnest(regexp_extract_all({title(title_col)}, '[\p{{L}}\p{{N}}_]{{2,}}')) AS term"


_VOCABULARY = f"""
mentions AS (SELECT response_id, {_terms_sql("job_title")} FROM survey_responses),
vocabulary AS (
    SELECT term, count(DISTINCT response_id) AS doc_freq,
           ln((1 + (SELECT count(*) FROM survey_responses)) / (1 + doc_freq)) + 1 AS idf
    FROM mentions WHERE term <> 'english' GROUP BY term
)"""

MIN_SUPPORT_FILTER = f"""
SELECT response_id, {title("job_title")} AS title, {amount_sql("annual_salary")} AS salary,
       count(salary) OVER (PARTITION BY title) AS support
FROM survey_responses QUALIFY support > 2"""

GROUP_TARGET_STATS = f"""
WITH {CONVERTED_RESPONSES},
titled AS (SELECT response_id, {title("job")} AS title, salary_usd FROM converted)
SELECT *, count(salary_usd) OVER peers AS support, avg(salary_usd) OVER peers AS job_salary_mean,
       stddev_samp(salary_usd) OVER peers AS job_salary_std
FROM titled WINDOW peers AS (PARTITION BY title)"""

TARGET_STATS_HOLDOUT = f"""
WITH {TRIMMED},
titled AS (
    SELECT id, {side()} AS side, {title("job")} AS title,
           CASE WHEN side = 'train' THEN salary_usd END AS known
    FROM trimmed WHERE salary_usd IS NOT NULL
)
SELECT id, side, title, count(known) OVER same_title AS peers,
       CASE WHEN peers > 2 THEN avg(known) OVER same_title ELSE avg(known) OVER everyone END
           AS job_salary_mean
FROM titled
WINDOW same_title AS (PARTITION BY title
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
       everyone AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""

TFIDF_FIT = f"""
WITH {_VOCABULARY}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, doc_freq, idf FROM vocabulary"""

TFIDF_TRANSFORM = f"""
WITH {_VOCABULARY}, {REQUESTS},
all_mentions AS (
    SELECT 'response' AS origin, response_id AS id, term FROM mentions
    UNION ALL SELECT 'request', request_id, {_terms_sql("job")} FROM valid
),
unscaled AS (
    SELECT origin, id, term, sum(idf) AS raw FROM all_mentions JOIN vocabulary USING (term)
    GROUP BY ALL
)
SELECT origin, id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY origin, id)) AS weight
FROM unscaled"""
