"""Test that rescoring with a second model reuses the already parsed requests."""

from payloom.plans.upkeep import ConvertedStore, ScoreStore
from payloom.queries import serving
from tests.support import physical_plan


def test_rescoring_does_not_reparse_requests(spark, awkward_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(serving, "retrain", lambda *_, **__: None)
    for cls, method_name in (
        (ConvertedStore, "load"),
        (ConvertedStore, "merge"),
        (ScoreStore, "read"),
    ):
        monkeypatch.setattr(cls, method_name, lambda *_: None)
    monkeypatch.setattr(
        ScoreStore,
        "rescore",
        lambda _, requests_df, __: plans.append(physical_plan(requests_df)),
    )
    serving.retrain_and_rescore(spark, awkward_dir)
    assert len(plans) == 2 and not any("from_json" in plan for plan in plans)
