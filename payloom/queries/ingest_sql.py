"""DuckDB reference SQL for the ingest queries."""

from payloom.queries.common_sql import (
    amount_sql,
    normalize_country_sql,
    sql_literal_list,
    present,
    strip_whitespace,
    union_all,
)
from payloom.queries.ingest import CATEGORICAL_QUESTIONS
from payloom.schemas import ANSWER_COLUMNS, QUESTION_HEADERS, RESPONSES

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^"\t][^\t]*|)\t'


def _cells(columns) -> str:
    return union_all(
        f"SELECT response_id, '{name}' AS column_name, {name}::VARCHAR AS raw,"
        f" {present('raw')} AS cell FROM survey_responses"
        for name in columns
    )


def _answer(position: int, name: str) -> str:
    return f"CASE WHEN status = 'ok' THEN {present(f'cells[{position}]')} END AS {name}"


SCANNED = f"""
split_records AS (
    SELECT *, record_text || chr(9) AS line,
           CASE WHEN regexp_full_match(line, '(?:{_FIELD_PATTERN})*') THEN [
               CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
               FOR f IN regexp_extract_all(line, '{_FIELD_PATTERN}')
           ] END AS cells
    FROM export_records
),
judged AS (
    SELECT *, CASE WHEN file_id NOT IN (
                        SELECT file_id FROM split_records
                        WHERE record_no = 0 AND cells = [{sql_literal_list(QUESTION_HEADERS.values())}]
                   ) THEN 'bad_header'
                   WHEN len(cells) <= 18 THEN 'ok' ELSE 'malformed' END AS status
    FROM split_records WHERE record_no > 0 AND record_text <> ''
),
scanned AS (
    SELECT file_id, record_no, status,
           {", ".join(_answer(position, name) for position, name in enumerate(ANSWER_COLUMNS, 1))}
    FROM judged
)"""

SCAN_TSV = f"WITH {SCANNED} FROM scanned"

STAGE_CSV_ROUNDTRIP = f"""
SELECT response_id, {", ".join(f"{present(name)} AS {name}" for name in ANSWER_COLUMNS)}
FROM survey_responses"""

INFER_COLUMN_TYPES = rf"""
WITH cells AS (SELECT *, {strip_whitespace("cell")} AS bare FROM ({_cells(RESPONSES.names)}))
SELECT column_name, count(cell) AS present,
       count(*) FILTER (regexp_full_match(bare, '[+-]?[0-9]{{1,18}}')) AS whole_cells,
       count(*) FILTER (regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_cells,
       CASE WHEN present = 0 THEN 'double' WHEN whole_cells = present THEN 'bigint'
            WHEN numeric_cells = present THEN 'double' ELSE 'string' END AS inferred_type,
       inferred_type = 'string' AS is_categorical
FROM cells GROUP BY column_name"""

NULL_PROFILE = f"""
SELECT coalesce(column_name, '*') AS column_name, count(*) AS cells,
       count(*) - count(raw) AS null_cells, count(*) - count(cell) AS missing_cells,
       missing_cells / count(*) AS missing_share
FROM ({_cells(ANSWER_COLUMNS)}) GROUP BY ROLLUP (column_name)"""

VALUE_COUNTS = f"""
SELECT column_name, cell AS answer, count(*) AS responses,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) AS answer_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM ({_cells(CATEGORICAL_QUESTIONS)}) WHERE cell IS NOT NULL GROUP BY column_name, cell"""

UNMAPPED_ANSWERS = f"""
WITH countries AS (
    SELECT response_id, 'country' AS question, {normalize_country_sql("country")} AS answer
    FROM survey_responses
), years AS (
    SELECT response_id, unnest(['education', 'experience']) AS question,
           unnest([{present("education")}, {present("years_field_experience")}]) AS answer
    FROM survey_responses
)
SELECT question, answer, count(*) AS responses, min(response_id) AS first_response_id
FROM (FROM countries ANTI JOIN answer_aliases USING (question, answer)
      UNION ALL FROM years ANTI JOIN answer_ordinals USING (question, answer))
WHERE answer IS NOT NULL GROUP BY ALL"""

UNPARSED_AMOUNTS = rf"""
SELECT column_name, regexp_replace(cell, '\p{{Nd}}+', '9', 'g') AS shape, count(*) AS responses,
       min(response_id) AS first_response_id, arg_min(cell, response_id) AS example
FROM ({_cells(["annual_salary", "other_comp"])})
WHERE cell IS NOT NULL AND {amount_sql("cell")} IS NULL GROUP BY ALL"""
