"""DuckDB reference SQL for the final output of the streaming jobs."""

from payloom.queries.common_sql import CONVERTED_RESPONSES, REQUESTS, present, title

CLEAN_SURVEY_STREAM = f"WITH {CONVERTED_RESPONSES} SELECT * EXCLUDE (id) FROM converted"

TITLE_STATS_STREAM = f"""
WITH {CONVERTED_RESPONSES}
SELECT {title("job")} AS title, count(salary_usd) AS support, avg(salary_usd) AS job_salary_mean,
       stddev_samp(salary_usd) AS job_salary_std
FROM converted GROUP BY title HAVING support > 2"""

TOP_INDUSTRIES_STREAM = f"""
SELECT industry, count(*) AS responses,
       row_number() OVER (ORDER BY count(*) DESC, industry)::INT AS industry_rank
FROM (SELECT lower({present("industry")}) AS industry FROM survey_responses)
WHERE industry IS NOT NULL GROUP BY industry QUALIFY industry_rank <= 22"""

REQUEST_TRAFFIC_STREAM = f"""
WITH {REQUESTS},
copies AS (SELECT request_id, count(*) AS n FROM score_requests GROUP BY ALL)
SELECT sent_at::DATE AS sent_day, hour(sent_at)::INT AS sent_hour, sum(n)::BIGINT AS deliveries,
       count(*) AS requests, count(*) FILTER (error = 'bad_json') AS bad_json,
       count(*) FILTER (error = 'bad_number') AS bad_number,
       count(*) FILTER (error IS NULL AND defaulted) AS defaulted
FROM requests JOIN copies USING (request_id) GROUP BY 1, 2"""
