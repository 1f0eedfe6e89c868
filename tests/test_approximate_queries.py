"""Tests that sketch-based queries stay within their error bounds of the exact results."""

import pytest

from payloom.queries import cleaning, ingest, pay, streams, titles
from payloom.queries.common_sql import (
    CONVERTED_RESPONSES,
    present,
    strip_whitespace,
    title,
)
from payloom.schemas import ANSWER_COLUMNS
from tests.support import run_duckdb_sql, runs_query


def parametrize_datasets(query):
    """Parametrize a test to run ``query`` against each dataset fixture."""
    datasets = ("sample_dir", "awkward_dir", "empty_dir")
    cases = [
        pytest.param(name, marks=runs_query(query, tables=name)) for name in datasets
    ]
    return pytest.mark.parametrize("outcome", cases, indirect=True)


@pytest.fixture
def converted(outcome):
    sql = f"WITH {CONVERTED_RESPONSES} SELECT *, {title('job')} AS title FROM converted"
    return run_duckdb_sql(outcome.folder, sql).to_pandas()


def assert_near_quantile(estimate, values, quantile, rank_error):
    values = values.dropna()
    if values.empty:
        assert estimate is None
    else:
        assert (values < estimate).mean() <= quantile + rank_error
        assert (values <= estimate).mean() >= quantile - rank_error


@parametrize_datasets(cleaning.trim_survey_approx)
def test_approximate_trim(outcome, converted):
    result = outcome.rows.to_pandas()
    assert sorted(result.response_id) == sorted(converted.response_id)
    for lo, hi in set(zip(result.lo, result.hi, strict=True)):
        assert_near_quantile(lo, converted.salary_usd, 0.02, 0.001)
        assert_near_quantile(hi, converted.salary_usd, 0.98, 0.001)
    assert list(result.kept) == list(
        (result.lo < result.salary_usd) & (result.salary_usd < result.hi)
    )


@parametrize_datasets(pay.title_quantiles_approx)
def test_title_quartiles(outcome, converted):
    groups = converted.groupby("title").salary_usd
    rows = outcome.rows.to_pylist()
    expected_counts = {
        name: count for name, count in groups.count().items() if count > 2
    }
    assert {row["title"]: row["n"] for row in rows} == expected_counts
    for row in rows:
        salaries = groups.get_group(row["title"])
        for percentile in (25, 50, 75):
            assert_near_quantile(
                row[f"p{percentile}"], salaries, percentile / 100, 0.01
            )


@parametrize_datasets(streams.quantile_bounds_stream)
def test_streaming_quantiles(outcome, converted):
    rows = outcome.rows.to_pylist()
    assert sorted(row["pct"] for row in rows) == [2, 50, 98]
    for row in rows:
        assert row["n"] == converted.salary_usd.count()
        assert_near_quantile(
            row["estimate"], converted.salary_usd, row["pct"] / 100, 0.002
        )


@parametrize_datasets(titles.frequent_titles_approx)
def test_frequent_titles(outcome):
    sql = (
        f"SELECT {title('job_title')} AS title FROM survey_responses WHERE title <> ''"
    )
    counts = run_duckdb_sql(outcome.folder, sql).to_pandas().title.value_counts()
    total = counts.sum()
    result = outcome.rows.to_pandas()
    assert set(result.title) >= set(counts[counts >= 0.005 * total].index)
    for row in result.itertuples():
        assert row.n == total and counts[row.title] >= 0.004 * total
        assert abs(row.estimate - counts[row.title]) <= 0.001 * total


@parametrize_datasets(ingest.distinct_counts_approx)
def test_distinct_counts(outcome):
    result = outcome.rows.to_pandas()
    assert sorted(result.column_name) == sorted(ANSWER_COLUMNS)
    for row in result.itertuples():
        (exact,) = run_duckdb_sql(
            outcome.folder,
            f"""SELECT count(cell) AS cells, count(DISTINCT cell) AS raw,
                       count(DISTINCT {strip_whitespace("lower(cell)")}) AS tidy
                FROM (SELECT {present(row.column_name)} AS cell FROM survey_responses)""",
        ).to_pylist()
        assert row.present == exact["cells"]
        assert row.raw_distinct == pytest.approx(exact["raw"], rel=0.05, abs=2)
        assert row.tidy_distinct == pytest.approx(exact["tidy"], rel=0.05, abs=2)
