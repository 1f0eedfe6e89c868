"""Tests for batch job outputs and idempotency. All respondent data is synthetic."""

import json
import os
from dataclasses import replace
from datetime import date, datetime

import pandas as pd
import pytest

from payloom import schemas
from payloom.operators.currency import RateSnapshot
from payloom.operators.trimming import Limits
from payloom.plans.cleaning import run_cleaning, run_export_cleaning, run_trimming
from payloom.plans.quality import run_checks
from payloom.plans.upkeep import ConvertedStore
from payloom.queries.dataset import Dataset
from payloom.sources.files import read_json
from payloom.sources.tables import write_table
from tests.support import (
    column,
    create_dataframe,
    write_dataset,
)

RATE_LINE = {
    "line_no": 1,
    "rate_date": "2022-05-03",
    "usd": "1.0",
    "gbp": "1.25",
    "aud": "0.75",
}
RATES = RateSnapshot(date(2022, 5, 3), {"USD": 1.0, "GBP": 1.25, "HKD": None})


def read_csv_with_pandas(directory):
    return pd.concat(pd.read_csv(file) for file in directory.glob("*.csv"))


def test_cleaning_converts_salaries_assigns_ids_and_writes_report(spark, tmp_path):
    answers = [
        ("55,000", "GBP"),
        ("1", "Other"),
        ("100", "AUD/NZD"),
        ("100", "ZAR"),
        ("64k", "USD"),
        (None, None),
    ]
    responses = [
        {"response_id": 10 * index, "annual_salary": salary, "currency": currency}
        for index, (salary, currency) in enumerate(answers)
    ]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, {"survey_responses": responses[::-1], "fx_rates": [RATE_LINE]}
        ),
    )
    converted_path = f"{tmp_path}/converted"
    for _ in range(2):
        result = run_cleaning(
            spark,
            dataset.path("survey_responses"),
            dataset.path("fx_rates"),
            converted_path,
        )

    salaries_df = result.table.select("id", "currency", "salary_usd", "new_currency")
    assert sorted(salaries_df.collect()) == [
        (0, "GBP", 68750.0, "USD"),
        (2, "AUD", 75.0, "USD"),
        (3, "ZAR", 100.0, "ZAR"),
        (4, "USD", None, "USD"),
        (5, "nan", None, "nan"),
    ]
    assert (
        list(read_csv_with_pandas(tmp_path / "converted").columns)
        == schemas.CONVERTED.names
    )
    assert read_json(spark, f"{converted_path}/_report.json") == {
        "rows": 5,
        "missing_salaries": 1,
        "unparsed_salaries": 1,
        "rate_day": "2022-05-03",
    }

    for approximate in (False, True):
        trimmed_df = run_trimming(
            spark, converted_path, f"{tmp_path}/trimmed", approximate=approximate
        )
        assert column(trimmed_df, "id", "id") == [3]
    run_checks(
        spark,
        {"converted": converted_path, "trimmed": f"{tmp_path}/trimmed"},
        f"{tmp_path}/bad",
    )
    violations_df = spark.read.parquet(f"{tmp_path}/bad").select(
        "id", "stage", "broken_rules"
    )
    assert sorted(violations_df.collect()) == [
        (3, "trimmed", "salary_usd:above_min"),
        (4, "converted", "salary:not_null,salary_usd:not_null"),
        (5, "converted", "salary:not_null,salary_usd:not_null"),
    ]


def test_strict_amounts_and_positive_only_options(spark, tmp_path):
    salaries = ["-5", "0", "7", "9", "64k"]
    responses = [
        {"response_id": n, "annual_salary": salary} for n, salary in enumerate(salaries)
    ]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, {"survey_responses": responses, "fx_rates": [RATE_LINE]}
        ),
    )
    paths = (
        dataset.path("survey_responses"),
        dataset.path("fx_rates"),
        f"{tmp_path}/converted",
    )
    with pytest.raises(Exception, match="not an amount: 64k"):
        run_cleaning(spark, *paths, strict_amounts=True)
    run_cleaning(spark, *paths)
    for limits, expected_ids in (
        (Limits(), [0, 1, 2, 3, 4]),
        (Limits(positive_only=False), [1, 2]),
    ):
        trimmed_df = run_trimming(spark, paths[-1], f"{tmp_path}/trimmed", limits)
        assert column(trimmed_df, "id", "id") == expected_ids


def test_cleaning_raises_schema_error_naming_missing_column(spark, sample, tmp_path):
    write_table(sample.responses.drop("city"), f"{tmp_path}/responses")
    with pytest.raises(schemas.SchemaError, match="'city' is absent"):
        run_cleaning(
            spark, f"{tmp_path}/responses", sample.path("fx_rates"), f"{tmp_path}/out"
        )


def test_export_cleaning_quarantines_bad_records(spark, tmp_path):
    header = "\t".join(schemas.QUESTION_HEADERS.values())
    (export_dir := tmp_path / "exports").mkdir()
    (export_dir / "a.tsv").write_text(
        f'{header}\n\t\t\t"Open\n\t\t\t"Head\nChef"\t\t1,000\t\tGBP\n'
    )
    (export_dir / "b.tsv").write_text("Other\theader\n\t\t\tPilot\n")
    (export_dir / "c.tsv").write_text(f"{header}\n\n\t\t\tNurse\t\t5\t\tUSD")
    (tmp_path / "rates.csv").write_text("Date,USD,GBP\n2022-05-03,1.0,1.25\n")

    result = run_export_cleaning(
        spark,
        str(export_dir),
        f"{tmp_path}/rates.csv",
        f"{tmp_path}/out",
        f"{tmp_path}/bad",
    )
    assert sorted(result.table.select("id", "job", "salary_usd").collect()) == [
        (0, "Head\nChef", 1250.0),
        (1, "Nurse", 5.0),
    ]
    quarantined = sorted(spark.read.parquet(f"{tmp_path}/bad").collect())
    assert [(row.file_name[-5:], row.record_no, row.status) for row in quarantined] == [
        ("a.tsv", 1, "malformed"),
        ("b.tsv", 1, "bad_header"),
    ]


@pytest.fixture
def store(spark, tmp_path):
    responses = [
        {"response_id": response_id, "annual_salary": "100", "currency": currency}
        for response_id, currency in enumerate(["USD", "GBP", "HKD", "Other"])
    ]
    converted_store = ConvertedStore(spark, str(tmp_path))
    converted_store.load(create_dataframe(spark, schemas.RESPONSES, responses), RATES)
    return converted_store


def make_edits_df(spark, *edits):
    """Build an edits DataFrame from (edit id, response id, day of month, currency) tuples."""
    columns = ("edit_id", "response_id", "edited_at", "currency")
    rows = [
        (edit_id, response_id, datetime(2025, 7, day), currency)
        for edit_id, response_id, day, currency in edits
    ]
    return create_dataframe(
        spark,
        schemas.EDITS,
        [dict(zip(columns, row), annual_salary="8") for row in rows],
    )


def test_merge_ignores_stale_and_duplicate_edits(spark, store):
    latest_edits_df = make_edits_df(
        spark, (1, 0, 9, "Other"), (2, 1, 9, "USD"), (3, 3, 9, "GBP"), (4, 7, 9, "USD")
    )
    assert store.merge(latest_edits_df) == 4
    assert store.merge(make_edits_df(spark, (8, 0, 1, "USD"), (0, 1, 9, "GBP"))) == 0
    assert store.merge(latest_edits_df) == 0
    assert store.table.versions.require().number == 2
    assert sorted(
        store.read().select("response_id", "edit_id", "salary_usd").collect()
    ) == [
        (1, 2, 8.0),
        (2, None, None),
        (3, 3, 10.0),
        (7, 4, 8.0),
    ]


def test_repricing_persists_rates_and_is_idempotent(spark, store):
    new_rates = RateSnapshot(date(2022, 6, 1), {"USD": 1.0, "GBP": None, "HKD": 0.125})
    assert sorted(store.reprice(new_rates).collect()) == [
        (1, "GBP", 100, 125.0, None),
        (2, "HKD", 100, None, 12.5),
    ]
    assert store.reprice(new_rates).count() == 0
    assert (store.rates(), store.table.versions.require().number) == (new_rates, 2)
    store.merge(make_edits_df(spark, (1, 9, 1, "HKD")))
    assert column(store.read(), "salary_usd", "response_id") == [100.0, None, 12.5, 1.0]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""
