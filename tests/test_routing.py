"""Test that tree routing on rank-encoded feature codes matches routing on the raw codes."""

import numpy as np
import pytest

from payloom.learning import routing
from payloom.learning.routing import goes_right
from payloom.learning.trees import NODE_DTYPE, NULL_CODE, predict_tree


@pytest.mark.parametrize(("distinct", "width"), [(3, 1), (255, 1), (256, 2)])
@pytest.mark.parametrize("lowest", [NULL_CODE, -50])
def test_narrow_dtype_ranks_route_like_raw_codes(monkeypatch, distinct, width, lowest):
    codes = np.array([[lowest, *range(10, 10 * distinct, 10)]])
    item_sizes = set()

    def goes_right_spy(low, span, values):
        item_sizes.add(values.itemsize)
        return goes_right(low, span, values)

    monkeypatch.setattr(routing, "goes_right", goes_right_spy)
    stump = np.zeros(3, NODE_DTYPE)
    stump["number"], stump["left"], stump["value"] = [1, 2, 3], [1, 1, 2], [0, 0, 1]
    for low in np.array([[-99], [-50], [10], [15], [20], [9999]]):
        for span in (np.array([1]), NULL_CODE - low, NULL_CODE - low + 1):
            stump["low"][:1], stump["span"][:1] = low, span
            assert np.array_equal(
                predict_tree(stump, codes), goes_right(low, span, codes[0])
            )
    assert item_sizes == {width}
