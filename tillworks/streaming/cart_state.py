"""State management for abandoned cart detection. These functions run in Python workers.

Cart events are stored as rows of an integer matrix. A *session* is a sequence of a device's events
with no gap longer than the expiry. Late events can extend or merge sessions but never split one, so
a session can be compacted immediately to the events that determine its cart: the last purchase and
each product's last event after it. The ``since`` column preserves the session start time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from tillworks.operators.chunks import to_chunks

COLUMNS = ["device_id", "since", "at", "event_id", "product_id", "action"]
DEVICE, SINCE, AT, EVENT, PRODUCT, ACTION = range(len(COLUMNS))
ADD, REMOVE, PURCHASE = range(3)

STATE_SCHEMA = "events BINARY"
OUTPUT_SCHEMA = "device_id BIGINT, last_event_at BIGINT, product_ids ARRAY<BIGINT>"


def update_shard(
    shard: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState, expiry: int
) -> Iterator[pd.DataFrame]:
    """Merge new events into a shard's state and emit carts that expired before the watermark."""
    events = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(COLUMNS)
    )
    for new_events in to_chunks(frames, COLUMNS):
        events = compact(np.concatenate([events, new_events]), expiry)

    is_session_end = _is_run_end(events[:, [DEVICE, SINCE]])
    last_event_at = events[is_session_end, AT][
        np.cumsum(is_session_end) - is_session_end
    ]
    expires_at_ms = (last_event_at + expiry) // 1000
    is_open = expires_at_ms >= state.getCurrentWatermarkMs()
    if is_open.any():
        state.update((events[is_open].astype("<i8").tobytes(),))
        state.setTimeoutTimestamp(int(expires_at_ms[is_open].min()))
    else:
        state.remove()

    is_abandoned = ~is_open & (events[:, ACTION] == ADD)
    if is_abandoned.any():
        yield _group_into_carts(
            np.column_stack([events[:, DEVICE], last_event_at, events[:, PRODUCT]])[
                is_abandoned
            ]
        )


def compact(events: np.ndarray, expiry: int) -> np.ndarray:
    """Return the events that determine each cart, sorted and tagged with their session start."""
    events = events[np.lexsort((events[:, SINCE], events[:, DEVICE]))]
    # With start and end times sorted independently, a gap appears as a start past the previous end.
    end_times = events[np.lexsort((events[:, AT], events[:, DEVICE])), AT]
    is_new_device = events[1:, DEVICE] != events[:-1, DEVICE]
    is_session_start = np.append(
        True, is_new_device | (events[1:, SINCE] - end_times[:-1] > expiry)
    )
    session_ids = np.cumsum(is_session_start) - 1
    events[:, SINCE] = events[is_session_start, SINCE][session_ids]
    events = events[np.lexsort((events[:, EVENT], events[:, AT], session_ids))]

    row_idx = np.arange(len(events))
    is_purchase = events[:, ACTION] == PURCHASE
    last_purchase_idx = np.zeros(session_ids[-1] + 1, dtype=np.int64)
    np.maximum.at(last_purchase_idx, session_ids[is_purchase], row_idx[is_purchase])

    dedup_keys = np.column_stack([events[:, PRODUCT], is_purchase, session_ids])
    key_order = np.lexsort(dedup_keys.T)
    is_latest = np.empty(len(events), dtype=bool)
    is_latest[key_order] = _is_run_end(dedup_keys[key_order])
    return events[is_latest & (row_idx >= last_purchase_idx[session_ids])]


def _group_into_carts(items: np.ndarray) -> pd.DataFrame:
    """Group (device, last event time, product) rows into one row per cart."""
    items = items[np.lexsort(items.T[::-1])]
    cart_end_idx = np.flatnonzero(_is_run_end(items[:, :2]))
    return pd.DataFrame(
        {
            "device_id": items[cart_end_idx, 0],
            "last_event_at": items[cart_end_idx, 1],
            "product_ids": np.split(items[:, 2].copy(), cart_end_idx[:-1] + 1),
        }
    )


def _is_run_end(rows: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the last row of each run of equal rows."""
    return np.append((rows[1:] != rows[:-1]).any(axis=1), True)
