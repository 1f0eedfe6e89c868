"""Test pay model scoring, versioning and retraining end to end. All requests are synthetic."""

import json
from dataclasses import replace

import numpy as np
import pytest

from payloom.answers import AnswerLookups
from payloom.learning.recodes import CareerTransformer, RecodeSettings
from payloom.plans.upkeep import ConvertedStore, ScoreStore, retrain
from payloom.schemas import FEATURES, REQUESTS, RESPONSES
from tests.support import column, create_dataframe


def make_requests_df(spark, *payloads):
    rows = [
        {"request_id": request_id, "payload": json.dumps(payload)}
        for request_id, payload in enumerate(payloads)
    ]
    return create_dataframe(spark, REQUESTS, rows)


def test_recode_with_whole_words_and_overwrite_education(spark):
    answers = ["PhD", "PhD", "High School", None]
    rows = [
        {"response_id": i, "education": answer, "job_title": "SRE"}
        for i, answer in enumerate(answers)
    ]
    responses_df = create_dataframe(spark, RESPONSES, rows)
    settings = RecodeSettings(whole_words=True, overwrite_education=True)
    transformer = CareerTransformer.fit(responses_df, AnswerLookups(), settings)
    recoded_df = transformer.transform(responses_df, "job_title")
    assert set(recoded_df.select("education", "title", "senior").collect()) == {
        (18, "sre", 0)
    }
