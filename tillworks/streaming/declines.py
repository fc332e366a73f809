"""Raise alerts for cards with a burst of declines as soon as the burst is detectable."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillworks.functions.times import epoch_micros, from_epoch_micros
from tillworks.operators.chunks import to_chunks
from tillworks.plans.payments.velocity import BURST_DECLINES, BURST_WINDOW
from tillworks.session import get_shuffle_partitions
from tillworks.sources.folders import Folder
from tillworks.streaming.event_time import INSTANT_COLUMN, with_instant, with_watermark
from tillworks.streaming.payments import (
    MAX_NOTICE_DELAY,
    deduplicate_notice_stream,
    is_overdue,
)
from tillworks.streaming.runner import run_available_now, refresh_table

# Slots are grouped into shards that share state, amortizing the high cost of each Python call.
SHARDS_PER_PARTITION = 32

_BURST_WINDOW_MICROS = BURST_WINDOW // timedelta(microseconds=1)
_MAX_DELAY_MICROS = MAX_NOTICE_DELAY // timedelta(microseconds=1)
_DECLINE_COLUMNS = ["paid", "received", "payment_id"]
_ALERT_COLUMNS = ["payment_id", "card_ref", "paid_at", "raised_at"]
_PAID_TIME_KEY = itemgetter(0)
_ALERTS_AT_ONCE = 10_000

# (card_ref, slot start in epoch microseconds)
_SlotKey = tuple[str, int]


def decline_bursts(notices: DataFrame, out_dir: str) -> DataFrame:
    """Return an alert for each decline that is at least its card's fifth within ten minutes.

    ``raised_at`` is the time by which both the decline and five declines in its window had arrived,
    so a late decline can trigger alerts for others. State is kept per slot, a ten-minute time
    bucket for one card. A slot stores at most ten declines regardless of the number of attempts,
    and is evicted once any further notice for it would be overdue.
    """
    columns = ["payment_id", "card_ref", "kind", "paid_at", "received_at"]
    payment_feed, sink = deduplicate_notice_stream(
        notices, ~is_overdue(), f"{out_dir}/card_payments", columns
    )
    run_available_now(notices.sparkSession, sink)

    is_decline = (F.col("kind") == "decline") & F.col("card_ref").isNotNull()
    slot_start = F.col("paid") - F.pmod("paid", _BURST_WINDOW_MICROS)
    n_shards = _resolve_shard_count(notices.sparkSession, f"{out_dir}/decline_bursts")
    alerts = (
        with_watermark(
            with_instant(payment_feed.stream(), "received_at", is_decline), timedelta(0)
        )
        .withColumns(
            {"paid": epoch_micros("paid_at"), "received": epoch_micros("received_at")}
        )
        .withColumn(
            "slot", F.explode(F.array(slot_start, slot_start + _BURST_WINDOW_MICROS))
        )
        .select("card_ref", "slot", INSTANT_COLUMN, *_DECLINE_COLUMNS)
        # Include the slot in the hash to spread a hot key (a card under attack) across shards.
        .withColumn("shard", F.pmod(F.xxhash64("card_ref", "slot"), n_shards))
        .groupBy("shard")
        .applyInPandasWithState(
            _update_shard,
            "payment_id BIGINT, card_ref STRING, paid_at BIGINT, raised_at BIGINT",
            "slots ARRAY<STRUCT<card_ref: STRING, start: BIGINT, declines: ARRAY<ARRAY<BIGINT>>>>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumns(
            {name: from_epoch_micros(name) for name in ("paid_at", "raised_at")}
        )
    )
    return refresh_table(alerts, f"{out_dir}/decline_bursts")


def _resolve_shard_count(spark: SparkSession, path: str) -> int:
    """Return the shard count. Like the state partition count, it is fixed by the first run."""
    directory = Folder(spark, path)
    if not directory.holds("n_shards"):
        directory.publish_text(
            "n_shards", str(SHARDS_PER_PARTITION * get_shuffle_partitions(spark))
        )
    return int(directory.read_text("n_shards"))


def _update_shard(
    key: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_slots = state.get[0] if state.exists else []
    declines_by_slot = {
        (card_ref, start): declines for card_ref, start, declines in stored_slots
    }
    new_declines = _group_by_slot(frames)
    alerts = []
    now_micros = state.getCurrentWatermarkMs() * 1000
    for card_ref, start in list(new_declines):
        slot = _SlotState(start, declines_by_slot.get((card_ref, start), []))
        for decline in _iter_in_arrival_order(
            np.concatenate(new_declines.pop((card_ref, start)))
        ):
            alerts += [
                (payment_id, card_ref, *timestamps)
                for payment_id, *timestamps in slot.add(decline)
            ]
            if len(alerts) >= _ALERTS_AT_ONCE:
                yield pd.DataFrame(alerts, columns=_ALERT_COLUMNS)
                alerts = []
            # Subsequent batches have later arrival times, so slots can close ahead of the watermark.
            now_micros = max(now_micros, decline[1])
        declines_by_slot[card_ref, start] = slot.kept()
    if alerts:
        yield pd.DataFrame(alerts, columns=_ALERT_COLUMNS)
    _save_open_slots(state, declines_by_slot, now_micros)


def _group_by_slot(frames: Iterable[pd.DataFrame]) -> dict[_SlotKey, list[np.ndarray]]:
    """Group declines by slot, with one matrix per input frame that has rows for the slot."""
    declines_by_slot = defaultdict(list)
    for frame in filter(len, frames):
        [declines], indices_by_slot = to_chunks([frame], _DECLINE_COLUMNS), defaultdict(
            list
        )
        for row_idx, slot_key in enumerate(zip(frame["card_ref"], frame["slot"])):
            indices_by_slot[slot_key].append(row_idx)
        for slot_key, indices in indices_by_slot.items():
            declines_by_slot[slot_key].append(declines[indices])
    return declines_by_slot


def _iter_in_arrival_order(declines: np.ndarray) -> Iterator[list[int]]:
    order = declines[:, 1].argsort()
    for offset in range(0, len(order), _ALERTS_AT_ONCE):
        yield from declines[order[offset : offset + _ALERTS_AT_ONCE]].tolist()


def _save_open_slots(
    state: GroupState, kept: dict[_SlotKey, list[list[int]]], now_micros: int
) -> None:
    """Save the slots still open at ``now_micros`` and set the timeout to their earliest expiry."""
    ttl_micros = _BURST_WINDOW_MICROS + _MAX_DELAY_MICROS
    open_slots = [
        (card_ref, start, rows)
        for (card_ref, start), rows in kept.items()
        if start + ttl_micros > now_micros
    ]
    if open_slots:
        state.update((open_slots,))
        state.setTimeoutTimestamp(
            (min(start for _, start, _ in open_slots) + ttl_micros) // 1000
        )
    else:
        state.remove()


class _SlotState:
    """The declines that can still affect alerts in one card's ten-minute slot from ``start``.

    Every window ending in the slot spans ``start``. Whether a window reaches the threshold
    therefore depends only on the few declines closest to ``start`` on either side, and only those
    can still be awaiting an alert.
    """

    def __init__(self, start: int, kept: list[list[int]]):
        self._start, kept = start, sorted(kept)
        n_before = bisect_left(kept, start, key=_PAID_TIME_KEY)
        self._before = kept[:n_before]
        self._own = kept[n_before:]
        self._waiting = [
            decline for decline in self._own if not self._is_in_burst(decline)
        ]

    def kept(self) -> list[list[int]]:
        """Return the declines needed to restore this slot in a later batch."""
        return self._before + self._own

    def add(self, decline: list[int]) -> list[tuple[int, int, int]]:
        """Add the next decline to arrive; return new alerts as (payment_id, paid_at, raised_at)."""
        if _PAID_TIME_KEY(decline) < self._start:
            insort(self._before, decline)
            del self._before[:-BURST_DECLINES]
        else:
            insort(self._own, decline)
            del self._own[BURST_DECLINES:]
            self._waiting.append(decline)
        triggered = list(filter(self._is_in_burst, self._waiting))
        self._waiting = [
            pending for pending in self._waiting if pending not in triggered
        ]
        return [
            (payment_id, paid_at, max(received_at, decline[1]))
            for paid_at, received_at, payment_id in triggered
        ]

    def _is_in_burst(self, decline: list[int]) -> bool:
        n_before_window = bisect_left(
            self._before,
            _PAID_TIME_KEY(decline) - _BURST_WINDOW_MICROS,
            key=_PAID_TIME_KEY,
        )
        n_in_slot = bisect_right(self._own, _PAID_TIME_KEY(decline), key=_PAID_TIME_KEY)
        return len(self._before) - n_before_window + n_in_slot >= BURST_DECLINES
