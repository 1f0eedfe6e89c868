"""Test that a model can be fitted ahead of its release and is only published afterwards."""

from unittest.mock import Mock

import pytest

from payloom.plans import upkeep


@pytest.fixture
def steps(monkeypatch):
    """Mock the fit, wait and publish steps and record their call order."""
    steps = Mock()
    monkeypatch.setattr(upkeep, "trim", Mock())
    monkeypatch.setattr(upkeep.PayModel, "fit", steps.fit)
    return steps


def test_retrain_fits_before_release_and_publishes_after(steps):
    upkeep.retrain(Mock(), Mock(publish=steps.publish), await_release=steps.wait)
    assert [name for name, *_ in steps.mock_calls] == ["fit", "wait", "publish"]


def test_retrain_does_not_publish_on_release_timeout(steps):
    with pytest.raises(TimeoutError):
        upkeep.retrain(Mock(), steps, await_release=Mock(side_effect=TimeoutError))
    steps.publish.assert_not_called()
