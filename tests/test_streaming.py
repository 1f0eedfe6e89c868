"""Test streaming query recovery after worst-case failures and restarts. All rows are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from payloom.operators.currency import RateSnapshot
from payloom.schemas import REQUESTS, RESPONSES
from payloom.streaming import requests, responses
from payloom.streaming.feed import Feed
from tests.support import column, create_dataframe

RATES = RateSnapshot(date(2025, 1, 1), {"USD": 1.0})


@pytest.fixture
def feed(tmp_path):
    return Feed(f"{tmp_path}/inbox", f"{tmp_path}/checkpoint")


def append_to_inbox(spark, source, schema, rows):
    create_dataframe(spark, schema, rows).write.mode("append").parquet(source.inbox)


def run_stream_with_crash(
    monkeypatch, target, attr_name, start_query, should_crash=lambda: True
):
    """Run a stream that crashes after ``target.attr_name`` returns, before the batch commits."""
    original = getattr(target, attr_name)

    def call_then_crash(*args):
        result = original(*args)
        if should_crash():
            raise RuntimeError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(target, attr_name, call_then_crash)
        start_query().awaitTermination()


def make_chef_responses(*pairs):
    return [
        {"job_title": "Chef", "industry": industry, "annual_salary": str(pay)}
        for industry, pay in pairs
    ]


def make_request_rows(*rows):
    return [
        {
            "request_id": request_id,
            "sent_at": datetime(2025, 7, day, 9),
            "payload": payload,
        }
        for request_id, day, payload in rows
    ]


FIRST_RESPONSE_BATCH = make_chef_responses(("Law", 10), ("Law", 10), ("Food", 20))
SECOND_RESPONSE_BATCH = make_chef_responses(("Food", 30), ("food", 30))
FIRST_REQUEST_BATCH = make_request_rows((1, 1, "{}"), (1, 1, "{}"), (2, 30, "["))
SECOND_REQUEST_BATCH = make_request_rows(
    (1, 1, "{}"), (3, 1, '{"senior": "x"}'), (4, 30, '{"senior": 0}')
)

JOBS = {
    "titles": (
        lambda spark, source, output_path: responses.start_title_statistics(
            spark, source, RATES, output_path
        ),
        (RESPONSES, FIRST_RESPONSE_BATCH, SECOND_RESPONSE_BATCH),
        ["title"],
        [("chef", 5, 20.0, pytest.approx(10.0))],
    ),
    "industries": (
        lambda spark, source, output_path: responses.start_top_industries(
            spark, source, output_path, 1
        ),
        (RESPONSES, FIRST_RESPONSE_BATCH, SECOND_RESPONSE_BATCH),
        ["industry"],
        [("food", 3, 1)],
    ),
    "quantiles": (
        lambda spark, source, output_path: responses.start_pay_quantiles(
            spark, source, RATES, output_path
        ),
        (RESPONSES, FIRST_RESPONSE_BATCH, SECOND_RESPONSE_BATCH),
        ["pct"],
        [(2, 5, 10.0), (50, 5, 20.0), (98, 5, 30.0)],
    ),
    "traffic": (
        requests.start_traffic_counts,
        (REQUESTS, FIRST_REQUEST_BATCH, SECOND_REQUEST_BATCH),
        ["sent_day", "sent_hour"],
        [(date(2025, 7, 1), 9, 4, 2, 0, 1, 1), (date(2025, 7, 30), 9, 2, 2, 1, 0, 1)],
    ),
}


def test_restart_reuses_initial_exchange_rates(spark, feed, tmp_path):
    output_path = f"{tmp_path}/converted"
    for response_id, rate in enumerate((1.25, 2.0)):
        response = {
            "response_id": response_id,
            "annual_salary": "100",
            "currency": "GBP",
        }
        append_to_inbox(spark, feed, RESPONSES, [response])
        rates = RateSnapshot(RATES.day, {"GBP": rate})
        responses.start_cleaning(spark, feed, rates, output_path).awaitTermination()
    assert column(spark.read.parquet(output_path), "salary_usd", "response_id") == [
        125.0,
        125.0,
    ]
