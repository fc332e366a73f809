"""Check streaming jobs against brute-force results on edge-case data, restarting between batches."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_json import carrier_scan, reference_parcel_states
from tests.support.tables import (
    earliest_payment_notices,
    create_df,
    deduplicate_rows,
    write_tables,
)
from tillworks.plans.payments.velocity import card_velocity
from tillworks.session import settings_applied
from tillworks.sources.feeds import Feed
from tillworks.sources.store import StoredTable
from tillworks.streaming.carts import abandoned_carts
from tillworks.streaming.declines import SHARDS_PER_PARTITION, decline_bursts
from tillworks.streaming.payments import purchase_payments, unique_payments
from tillworks.streaming.traffic import (
    device_sessions,
    hourly_counts,
    sliding_category_views,
)
from tillworks.streaming.upserts import current_accounts, parcel_status

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
# Arrival-time cutoffs for the input batches, chosen where the edge-case data is densest.
BATCH_CUTOFFS = [datetime(2024, 3, 9, 17, 30), datetime(2024, 3, 10, 3), datetime.max]


@pytest.fixture
def replay(spark, tmp_path):
    """Run a job after each input batch, simulating a crash before the first run's last commit."""

    def run(job, *static_dfs, cutoffs=BATCH_CUTOFFS, close=True, **tables):
        feeds = {
            name: Feed.of_rows(spark, f"{tmp_path}/feeds/{name}", name)
            for name in tables
        }
        for start, end in zip([datetime.min, *cutoffs], cutoffs):
            for name, feed in feeds.items():
                arrival_col = "placed_at" if name == "purchases" else "received_at"
                batch = [row for row in tables[name] if start <= row[arrival_col] < end]
                feed.deliver(create_df(spark, name, batch))
                if close and end == cutoffs[-1]:
                    feed.close()
            result = job(
                *(feed.stream() for feed in feeds.values()), *static_dfs, str(tmp_path)
            )
            if end == cutoffs[0] != cutoffs[-1]:
                delete_last_commits(tmp_path)
        return result

    return run


@pytest.fixture(scope="module")
def timely(odd_rows):
    events = [
        row
        for row in deduplicate_rows(odd_rows["shop_events"], "event_id")
        if is_on_time(row)
    ]
    return sorted(
        events, key=lambda row: (row["device_id"], row["event_time"], row["event_id"])
    )


def is_on_time(event):
    return -10 * MINUTE <= event["received_at"] - event["event_time"] <= 2 * HOUR


def delete_last_commits(out_dir):
    """Delete the latest commit of each checkpoint so its query reruns the last batch on restart."""
    for commits_dir in out_dir.glob("*/checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ]:
            path.unlink(missing_ok=True)


def sessionize(events, gap):
    """Split events, sorted by device and time, into per-device sessions by inactivity gap."""
    sessions = []
    for event in events:
        previous = sessions[-1][-1] if sessions else {"device_id": None}
        is_new_device = previous["device_id"] != event["device_id"]
        if is_new_device or event["event_time"] - previous["event_time"] > gap:
            sessions.append([])
        sessions[-1].append(event)
    return sessions


def count_state_rows(spark, checkpoint, **options):
    return (
        spark.read.format("statestore").options(**options).load(str(checkpoint)).count()
    )


def test_hourly_counts(spark, replay, odd_rows, timely, tmp_path):
    hourly_events = defaultdict(list)
    for event in timely:
        hour = event["event_time"].replace(minute=0, second=0, microsecond=0)
        hourly_events[hour, event["event_type"]].append(event)
    expected = [
        (
            *key,
            len(events),
            sum(event["account_id"] is not None for event in events),
            max({event["load_ms"] for event in events} - {None}, default=None),
        )
        for key, events in hourly_events.items()
    ]
    assert_same_rows(
        replay(hourly_counts, shop_events=odd_rows["shop_events"]), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/untimely_events/data").select("event_id"),
        [
            (event["event_id"],)
            for event in odd_rows["shop_events"]
            if not is_on_time(event)
        ],
    )
    for operator in range(2):
        assert (
            count_state_rows(
                spark, tmp_path / "hourly_counts/checkpoint", operatorId=operator
            )
            == 0
        )


def test_hourly_counts_emits_finalized_windows_while_feed_is_open(
    spark, replay, tmp_path
):
    times = [datetime(2024, 1, 1, hour, 30) for hour in (1, 3, 5)]
    events = [
        {"event_id": event_id, "event_time": time, "received_at": time}
        for event_id, time in enumerate(times)
    ]
    result = replay(
        hourly_counts, cutoffs=[datetime.max], close=False, shop_events=events
    )
    assert collect_rows(result) == [(datetime(2024, 1, 1, 1), None, 1, 0, None)]
    checkpoint = tmp_path / "hourly_counts/checkpoint"
    assert (
        sum(
            count_state_rows(spark, checkpoint, operatorId=operator)
            for operator in range(2)
        )
        == 2
    )


def test_sliding_category_views(spark, replay, odd_rows, timely):
    categories = {row["product_id"]: row["category_id"] for row in odd_rows["products"]}
    windows = defaultdict(Counter)
    for event in timely:
        if event["event_type"] in ("product_view", "add_to_cart"):
            time = event["event_time"]
            slide_start = time.replace(
                minute=time.minute // 15 * 15, second=0, microsecond=0
            )
            for offset in range(4):
                key = (
                    slide_start - 15 * offset * MINUTE,
                    categories.get(event["product_id"]),
                )
                windows[key][event["event_type"]] += 1
    products = create_df(spark, "products", odd_rows["products"])
    assert_same_rows(
        replay(sliding_category_views, products, shop_events=odd_rows["shop_events"]),
        [
            (*key, counts["product_view"], counts["add_to_cart"])
            for key, counts in windows.items()
        ],
    )


def test_device_sessions(spark, replay, odd_rows, timely, tmp_path):
    expected = [
        (
            session[0]["device_id"],
            session[0]["event_time"],
            session[-1]["event_time"],
            len(session),
            sum(event["event_type"] == "purchase" for event in session),
        )
        for session in sessionize(timely, 30 * MINUTE)
    ]
    assert_same_rows(
        replay(device_sessions, shop_events=odd_rows["shop_events"]), expected
    )
    assert count_state_rows(spark, tmp_path / "device_sessions/checkpoint") == 0


def test_event_at_max_allowed_lateness_merges_sessions(replay):
    noon = datetime(2024, 1, 1, 12)
    late_arrival = noon + 2 * HOUR
    just_before = late_arrival - timedelta.resolution
    rows = [
        (1, noon - 30 * MINUTE, noon),
        (1, noon + 30 * MINUTE, noon + HOUR),
        (2, just_before + 10 * MINUTE, just_before),
        (1, noon, late_arrival),
    ]
    events = [
        {
            "event_id": event_id,
            "device_id": device,
            "event_time": time,
            "received_at": arrival,
        }
        for event_id, (device, time, arrival) in enumerate(rows)
    ]
    result = replay(
        device_sessions, cutoffs=[late_arrival, datetime.max], shop_events=events
    )
    assert collect_rows(result.filter("device_id = 1")) == [
        (1, rows[0][1], rows[1][1], 3, 0)
    ]


def test_sessions_use_one_state_lookup_per_event(replay, monkeypatch):
    queries = []
    original_start = DataStreamWriter.start

    def start_and_record(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record)
    noon = datetime(2024, 1, 1, 12)
    times = {"event_time": noon, "received_at": noon}
    events = [{"event_id": event_id, "device_id": 1} | times for event_id in range(100)]
    result = replay(device_sessions, cutoffs=[datetime.max], shop_events=events)
    assert collect_rows(result) == [(1, noon, noon, 100, 0)]
    state_ops = [
        op for batch in queries[0].recentProgress for op in batch.stateOperators
    ]
    event_state_ops = [op for op in state_ops if op.operatorName == "stateStoreSave"]
    assert sum(op.customMetrics["rocksdbGetCount"] for op in event_state_ops) == 100


def test_sessions_keep_null_devices_and_deduplicate_across_batches(spark, tmp_path):
    noon = datetime(2024, 1, 1, 12)
    rows = [
        (1, 1, "purchase", noon),
        (2, 1, None, noon),
        (3, None, None, noon),
        (4, 1, None, None),
    ]
    events = [
        {"event_id": event_id, "device_id": device, "event_type": event_type}
        | {"event_time": time, "received_at": noon}
        for event_id, device, event_type, time in rows
    ]
    feed = Feed.of_rows(spark, f"{tmp_path}/feed", "shop_events")
    for batch in [[], events + events]:
        feed.deliver(create_df(spark, "shop_events", batch))
        assert device_sessions(feed.stream(), str(tmp_path)).isEmpty()
    feed.deliver(create_df(spark, "shop_events", events))
    feed.close()
    result = device_sessions(feed.stream(), str(tmp_path))
    assert_same_rows(result, [(1, noon, noon, 2, 1), (None, noon, noon, 1, 0)])


def test_abandoned_carts(spark, replay, odd_rows, timely, tmp_path):
    cart_events = [
        event
        for event in timely
        if event["event_type"] == "purchase"
        or event["event_type"] in ("add_to_cart", "remove_from_cart")
        and event["product_id"] is not None
    ]
    expected = []
    for session in sessionize(cart_events, 2 * HOUR):
        cart = set()
        for event in session:
            if event["event_type"] == "purchase":
                cart.clear()
            elif event["event_type"] == "add_to_cart":
                cart.add(event["product_id"])
            else:
                cart.discard(event["product_id"])
        if cart:
            expected.append(
                (session[0]["device_id"], session[-1]["event_time"], sorted(cart))
            )
    assert_same_rows(
        replay(abandoned_carts, shop_events=odd_rows["shop_events"]), expected
    )
    assert count_state_rows(spark, tmp_path / "abandoned_carts/checkpoint") == 0


def test_cart_state_survives_restart_with_different_shuffle_partitions(spark, tmp_path):
    feed = Feed.of_rows(spark, f"{tmp_path}/feed", "shop_events")
    for product_id, n_partitions in enumerate(["2", "3"]):
        time = datetime(2024, 1, 1, hour=product_id)
        base_event = {
            "event_time": time,
            "received_at": time,
            "event_type": "add_to_cart",
        }
        events = [
            base_event
            | {"event_id": 2 * n + product_id, "device_id": n, "product_id": product_id}
            for n in range(50)
        ]
        feed.deliver(create_df(spark, "shop_events", events))
        if product_id:
            feed.close()
        with settings_applied(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            result = abandoned_carts(feed.stream(), str(tmp_path))
    assert_same_rows(result, [(n, time, [0, 1]) for n in range(50)])


def test_unique_payments(spark, replay, odd_rows, tmp_path):
    notices = odd_rows["payments"]
    overdue = [
        row for row in notices if row["received_at"] - row["paid_at"] > 72 * HOUR
    ]
    result = replay(unique_payments, payments=notices)
    expected = earliest_payment_notices(row for row in notices if row not in overdue)
    assert_same_rows(
        result, [tuple(row[name] for name in result.columns) for row in expected]
    )
    side_output = spark.read.parquet(f"{tmp_path}/overdue_payments/data")
    assert_same_rows(side_output, create_df(spark, "payments", overdue))


def test_purchase_payments(spark, replay, odd_rows, tmp_path):
    captures = earliest_payment_notices(
        row
        for row in odd_rows["payments"]
        if row["kind"] == "capture"
        and timedelta(0) <= row["received_at"] - row["paid_at"] <= 2 * HOUR
    )
    expected = []
    for purchase in odd_rows["purchases"]:
        matches = [
            (row["payment_id"], row["paid_at"], row["amount_cents"])
            for row in captures
            if row["purchase_id"] == purchase["purchase_id"]
            and timedelta(0) <= row["paid_at"] - purchase["placed_at"] <= HOUR
        ]
        for match in matches or [(None, None, None)]:
            expected.append((purchase["purchase_id"], purchase["placed_at"], *match))
    result = replay(
        purchase_payments,
        purchases=odd_rows["purchases"],
        payments=odd_rows["payments"],
    )
    assert_same_rows(result, expected)
    for side in ["left", "right"]:
        assert (
            count_state_rows(
                spark, tmp_path / "purchase_payments/checkpoint", joinSide=side
            )
            == 0
        )


def test_decline_bursts_raises_all_alerts_on_time_for_hot_key(replay):
    rng, n = np.random.default_rng(2), 400_000
    start = datetime(2024, 3, 9, 16)
    ms = timedelta(milliseconds=1)
    paid = np.sort(rng.integers(1_200_000, size=n))
    # The earliest declines arrive last, so that alerts have to wait for them.
    received = paid + rng.integers(600_000, size=n) + 3_600_000 * (np.arange(n) < 300)
    notices = [
        {"payment_id": i, "kind": "decline", "card_ref": "a"}
        | {"paid_at": start + paid_ms * ms, "received_at": start + received_ms * ms}
        for i, (paid_ms, received_ms) in enumerate(
            zip(paid.tolist(), received.tolist())
        )
    ]
    cutoffs = [
        start + 9 * MINUTE,
        start + 21 * MINUTE,
        start + 65 * MINUTE,
        datetime.max,
    ]
    alerts = sorted(
        collect_rows(replay(decline_bursts, cutoffs=cutoffs, payments=notices))
    )
    window_starts = paid.searchsorted(paid - 600_000)
    window_ends = paid.searchsorted(paid, "right")
    assert [alert[0] for alert in alerts] == np.flatnonzero(
        window_ends - window_starts >= 5
    ).tolist()
    for i, _, _, raised_at in alerts[:2000] + alerts[::400]:
        fifth_arrival = np.partition(received[window_starts[i] : window_ends[i]], 4)[4]
        assert raised_at == start + int(max(received[i], fifth_arrival)) * ms


def test_decline_bursts_matches_batch_card_velocity(spark, replay, tmp_path):
    rng, declines = random.Random(1), []
    for payment_id in range(60):
        paid_at = datetime(2024, 3, 9, 16) + rng.randrange(60) * MINUTE
        times = {
            "paid_at": paid_at,
            "received_at": paid_at + rng.choice([0, 0, 5, 70]) * HOUR,
        }
        card = rng.choice(["a", "a", "A", None])
        declines.append(
            {"payment_id": payment_id, "kind": "decline", "card_ref": card, **times}
        )
    notices = declines + [
        row | {"received_at": row["received_at"] + 9 * HOUR} for row in declines
    ]

    expected = []
    for current in declines:
        window = sorted(
            row["received_at"]
            for row in declines
            if row["card_ref"] == current["card_ref"] is not None
            and current["paid_at"] - 10 * MINUTE <= row["paid_at"] <= current["paid_at"]
        )
        if len(window) >= 5:
            raised_at = max(current["received_at"], window[4])
            expected.append(
                (
                    current["payment_id"],
                    current["card_ref"],
                    current["paid_at"],
                    raised_at,
                )
            )
    assert_same_rows(replay(decline_bursts, payments=notices), expected)
    assert count_state_rows(spark, tmp_path / "decline_bursts/checkpoint") == 0
    bursts = card_velocity(spark, write_tables(tmp_path, payments=notices)).filter(
        "is_burst"
    )
    assert expected
    assert_same_rows(bursts.select("payment_id"), [row[:1] for row in expected])


def decline(payment_id, card, paid_at, delay=timedelta(0), **overrides):
    """Build a synthetic declined-payment notice."""
    times = {"paid_at": paid_at, "received_at": paid_at and paid_at + delay}
    return (
        {"payment_id": payment_id, "kind": "decline", "card_ref": card}
        | times
        | overrides
    )


def test_card_state_is_sharded_and_survives_shuffle_partition_change(spark, tmp_path):
    noon, cards = datetime(2024, 1, 1, 12), range(500)
    feed = Feed.of_rows(spark, f"{tmp_path}/feed", "payments")
    for attempts, n_partitions in [(range(4), "2"), ([4], "3")]:
        notices = [
            decline(5 * card + n, str(card), noon + n * MINUTE)
            for card in cards
            for n in attempts
        ]
        feed.deliver(create_df(spark, "payments", notices))
        with settings_applied(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            result = decline_bursts(feed.stream(), str(tmp_path))
    alert_time = noon + 4 * MINUTE
    assert_same_rows(
        result, [(5 * card + 4, str(card), alert_time, alert_time) for card in cards]
    )
    assert (
        count_state_rows(spark, tmp_path / "decline_bursts/checkpoint")
        <= 2 * SHARDS_PER_PARTITION
    )


def test_decline_state_is_retained_until_max_lateness_then_evicted(
    spark, replay, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillworks.streaming.declines.SHARDS_PER_PARTITION", 1)
    paid_at = datetime(2024, 1, 1, 12, 10) - timedelta.resolution
    deadline = paid_at + 72 * HOUR
    after_deadline = paid_at + 73 * HOUR
    notices = [
        *(decline(n, "late", paid_at) for n in range(4)),
        *(decline(n, str(n), deadline - timedelta.resolution) for n in range(10, 60)),
        decline(4, "late", paid_at, 72 * HOUR),
        decline(5, "other", after_deadline),
    ]
    cutoffs = [deadline, after_deadline, datetime.max]
    result = replay(decline_bursts, cutoffs=cutoffs, close=False, payments=notices)
    assert_same_rows(result, [(n, "late", paid_at, deadline) for n in range(5)])
    state = spark.read.format("statestore").load(
        f"{tmp_path}/decline_bursts/checkpoint"
    )
    cards = state.selectExpr("explode(value.groupState.slots.card_ref)").distinct()
    assert_same_rows(cards, [("other",), *((str(n),) for n in range(10, 60))])


def test_invalid_and_duplicate_notices_do_not_trigger_bursts(spark, tmp_path):
    noon, large_id = datetime(2024, 1, 1, 12), 2**62
    cards = ["a", "a\0", "a\0b", "", None]
    notices = [
        *(
            decline(4 * i + n, card, noon)
            for i, card in enumerate(cards)
            for n in range(4)
        ),
        decline(0, "a", noon),
        decline(1, "a", noon, HOUR),
        decline(20, None, noon),
        decline(21, "a", None),
        decline(22, "a", noon, kind=None),
        decline(23, "a", noon, 73 * HOUR),
        decline(24, "a", noon, kind="capture"),
        decline(24, "a", noon, MINUTE),
        decline(large_id + 1, "", noon + 10 * MINUTE),
    ]
    feed = Feed.of_rows(spark, f"{tmp_path}/feed", "payments")
    assert decline_bursts(feed.stream(), str(tmp_path)).isEmpty()
    feed.deliver(create_df(spark, "payments", notices))
    alert = (large_id + 1, "", noon + 10 * MINUTE, noon + 10 * MINUTE)
    assert_same_rows(decline_bursts(feed.stream(), str(tmp_path)), [alert])


def test_current_accounts(spark, replay, odd_rows):
    def get_profile(row):
        return row["email"], row["country"], row["tier"]

    expected = {
        row["account_id"]: (*get_profile(row), False, None, None)
        for row in odd_rows["accounts"]
    }
    updates = odd_rows["account_updates"]
    for row in sorted(updates, key=lambda row: (row["changed_at"], row["change_id"])):
        values = (
            (None, None, None, True) if row["op"] == "D" else (*get_profile(row), False)
        )
        expected[row["account_id"]] = (*values, row["change_id"], row["changed_at"])
    snapshot = create_df(spark, "accounts", odd_rows["accounts"])
    result = replay(current_accounts, snapshot, account_updates=updates)
    assert_same_rows(
        result, [(account_id, *values) for account_id, values in expected.items()]
    )


def test_parcel_status(spark, odd_rows, tmp_path):
    lines = [
        row["raw_line"]
        for row in odd_rows["carrier_feed"]
        if ".jsonl" in row["file_name"]
    ]
    feed = Feed.of_lines(spark, f"{tmp_path}/inbox")
    assert parcel_status(feed.stream(), str(tmp_path)).isEmpty()
    for file_index in range(3):
        (tmp_path / "inbox" / f"{file_index}.jsonl").write_text(
            "\n".join(lines[file_index::3])
        )
        result = parcel_status(feed.stream(), str(tmp_path))
        delete_last_commits(tmp_path)

    assert_same_rows(result, reference_parcel_states(lines))
    rejected = [
        (line, reason) for line in lines if line and (reason := carrier_scan(line)[-1])
    ]
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/parcel_quarantine").read(), rejected
    )
