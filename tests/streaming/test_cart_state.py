"""Tests that cart output is independent of event arrival order, duplicates and batching."""

from itertools import groupby, pairwise

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tillworks.streaming.cart_state import (
    ADD,
    COLUMNS,
    PURCHASE,
    REMOVE,
    compact,
    update_shard,
)

EXPIRY = 3
DEVICES = st.sampled_from([-(2**63), 0, 2**63 - 1])
ACTIONS = st.sampled_from([ADD, ADD, REMOVE, PURCHASE])
EVENTS = st.lists(
    st.tuples(DEVICES, st.integers(-9, 20), st.integers(0, 3), ACTIONS), min_size=1
)


class FakeGroupState:
    """In-memory test double for Spark's GroupState."""

    get = None
    watermark_ms = -1000

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def setTimeoutTimestamp(self, timeout_ms):
        assert timeout_ms >= self.watermark_ms


def reference_carts(events):
    for device, history in groupby(sorted(events), key=lambda event: event[0]):
        cart = set()
        for (_, _, ts, _, product, action), next_event in pairwise([*history, None]):
            cart = {ADD: cart | {product}, REMOVE: cart - {product}, PURCHASE: set()}[
                action
            ]
            if cart and (next_event is None or next_event[2] - ts > EXPIRY):
                yield device, ts, sorted(cart)
                cart = set()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(EVENTS, st.randoms(), st.integers(1, 5))
def test_carts_match_reference_for_any_batching(raw_events, rng, n_batches):
    events = [
        (device, ts, ts, n, *rest) for n, (device, ts, *rest) in enumerate(raw_events)
    ]
    shuffled_events = rng.sample(events * 2, 2 * len(events))
    state = FakeGroupState()
    for batch in filter(len, np.array_split(np.array(shuffled_events), n_batches)):
        pdf = pd.DataFrame(compact(batch, EXPIRY), columns=COLUMNS)
        assert not list(update_shard((0,), [pdf], state, EXPIRY))

    state.watermark_ms = 1000
    actual = [
        (device, ts, products.tolist())
        for pdf in update_shard((0,), [], state, EXPIRY)
        for device, ts, products in pdf.itertuples(index=False)
    ]
    assert actual == list(reference_carts(events))
    assert not state.exists
