"""DuckDB reference SQL for the error analysis queries."""

from payloom.queries.common_sql import union_all
from payloom.schemas import INPUTS

_PREDICTIONS = f"""
predictions AS (
    SELECT *, abs(actual - predicted) AS diff
    FROM (SELECT DISTINCT run_name, id,
                 CASE WHEN isfinite(predicted) THEN predicted END AS predicted,
                 CASE WHEN isfinite(actual) THEN actual END AS actual
          FROM past_predictions)
),
scored AS (FROM predictions WHERE diff IS NOT NULL),
matched AS (
    SELECT predictions.*, {", ".join(INPUTS)} FROM predictions JOIN feature_rows USING (id)
)"""

REGRESSION_METRICS = f"""
WITH {_PREDICTIONS},
centred AS (SELECT *, actual - avg(actual) OVER (PARTITION BY run_name) AS gap FROM scored),
measured AS (
    SELECT run_name, avg(diff) AS mae,
           CASE WHEN count(*) < 2 THEN NULL
                WHEN count(DISTINCT actual) = 1 THEN (sum(diff) = 0)::DOUBLE
                ELSE 1 - sum(diff * diff) / sum(gap * gap) END AS r2
    FROM centred GROUP BY run_name
)
SELECT run_name, count(diff) AS n, count(*) - count(diff) AS skipped, mae, r2
FROM predictions LEFT JOIN measured USING (run_name) GROUP BY ALL"""

RESIDUAL_JOIN = f"WITH {_PREDICTIONS} FROM matched"

ERROR_BY_SEGMENT = f"WITH {_PREDICTIONS} " + union_all(
    f"""SELECT run_name, '{name}' AS column_name, coalesce({name}::VARCHAR, 'nan') AS segment,
               count(*) AS n, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
               avg(diff) AS mae
        FROM matched WHERE diff IS NOT NULL GROUP BY ALL"""
    for name in INPUTS
)

ERROR_BY_DECILE = f"""
WITH {_PREDICTIONS}
SELECT run_name, decile, count(*) AS n, avg(predicted) AS mean_predicted,
       avg(actual) AS mean_actual, avg(diff) AS mae
FROM (SELECT *, ntile(10) OVER (PARTITION BY run_name ORDER BY predicted, id)::INT AS decile
      FROM scored)
GROUP BY ALL"""

WORST_RESIDUALS = f"""
WITH {_PREDICTIONS}
SELECT run_name, country,
       row_number() OVER (PARTITION BY run_name, country ORDER BY diff DESC, id)::INT AS diff_rank,
       id, job_cluster, experience, actual, predicted, diff
FROM matched WHERE diff IS NOT NULL QUALIFY diff_rank <= 20"""

COMPARE_RUNS = f"""
WITH {_PREDICTIONS}
SELECT a.run_name AS first_run, b.run_name AS second_run, count(*) AS n,
       avg(a.diff) AS first_mae, avg(b.diff) AS second_mae,
       count(*) FILTER (a.diff < b.diff) AS first_wins,
       count(*) FILTER (b.diff < a.diff) AS second_wins
FROM scored a JOIN scored b ON a.id = b.id AND a.run_name < b.run_name GROUP BY ALL"""
