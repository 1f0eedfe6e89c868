"""DuckDB reference SQL for the data splitting and feature encoding queries."""

from payloom.queries.common_sql import LABELLED, SPLIT, TRIMMED, side, union_all
from payloom.schemas import NUMERIC_INPUTS, TEXT_INPUTS

TRAIN_VAL_SPLIT = f"""
WITH {SPLIT}
SELECT id, side, CASE WHEN ('0x' || md5('0:' || id)[:8])::BIGINT % 100 < 20 THEN 'validation'
                      ELSE 'train' END AS stable_side
FROM split"""

KFOLD_ASSIGN = f"""
WITH {LABELLED}
SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_pos,
       (ntile(5) OVER (ORDER BY id) - 1)::INT AS fold
FROM labelled"""

_TEXT_CELLS = union_all(
    f"SELECT id, {index} AS place, '{name}' AS column_name, {name} AS category FROM feature_rows"
    for index, name in enumerate(TEXT_INPUTS)
)

_CATEGORIES = f"""{SPLIT},
cells AS ({_TEXT_CELLS}),
categories AS (
    SELECT column_name, category, column_name || '_' || coalesce(category, 'nan') AS feature_name,
           (row_number() OVER (ORDER BY place, category NULLS LAST) - 1)::INT AS slot
    FROM cells SEMI JOIN training USING (id) GROUP BY place, column_name, category
)"""

_NUMBERS = union_all(
    f"SELECT id, {slot} AS slot, '{name}' AS feature_name, {name}::DOUBLE AS x FROM feature_rows"
    for slot, name in enumerate(NUMERIC_INPUTS)
)

ENCODED = f"""{_CATEGORIES},
encoded AS (
    {_NUMBERS}
    UNION ALL SELECT id, slot + {len(NUMERIC_INPUTS)}, feature_name,
                     (cells.category IS NOT DISTINCT FROM categories.category)::DOUBLE
    FROM cells JOIN categories USING (column_name)
),
slots AS (
    SELECT slot, feature_name, avg(x) AS mean, stddev_pop(x) AS std
    FROM encoded SEMI JOIN training USING (id) GROUP BY ALL
)"""

ONE_HOT = f"""
WITH {_CATEGORIES}
SELECT id, cells.column_name, slot, feature_name, (SELECT count(*)::INT FROM categories) AS width
FROM cells LEFT JOIN categories ON cells.column_name = categories.column_name
     AND cells.category IS NOT DISTINCT FROM categories.category"""

SCALER_FIT = f"WITH {ENCODED} FROM slots"

SCALER_APPLY = f"""
WITH {ENCODED}
SELECT id, side, list((x - mean) / CASE WHEN std = 0 THEN 1 ELSE std END ORDER BY slot) AS scaled
FROM split JOIN encoded USING (id) JOIN slots USING (slot) GROUP BY id, side"""

BASELINE_MODEL = f"""
WITH {SPLIT},
bands AS (SELECT experience AS band, count(*) AS n, avg(salary) AS mean FROM training GROUP BY ALL)
SELECT id, experience, coalesce(n, 0) AS support, salary AS actual,
       coalesce(mean, (SELECT avg(salary) FROM training)) AS predicted
FROM split LEFT JOIN bands ON experience IS NOT DISTINCT FROM band WHERE side = 'validation'"""

RUN_ALL_STAGES = f"""
WITH {TRIMMED},
held_out AS (
    SELECT salary_usd, {side()} AS side FROM trimmed WHERE salary_usd IS NOT NULL
    QUALIFY side = 'validation'
)
SELECT 'raw' AS stage, count(*) AS row_count, NULL::DOUBLE AS pay_sum FROM survey_responses
UNION ALL SELECT 'converted', count(*), sum(salary_usd) FROM converted
UNION ALL SELECT unnest(['trimmed', 'features']), count(*), sum(salary_usd) FROM trimmed
UNION ALL SELECT unnest(['predictions', 'residuals']), count(*), sum(salary_usd) FROM held_out"""
