import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, deduplicate_rows, read_table_rows
from tillworks.operators import matching
from tillworks.plans.marketing.offers import assign_stock_offers

PAIRS_SCHEMA = "turn INT, a INT, b INT, room_a INT, room_b INT"
CAPACITY_COLUMNS = {"a": "room_a", "b": "room_b"}


def reference_offers(data_dir):
    levels = Counter()
    stock = Counter()
    views = defaultdict(list)
    moves = deduplicate_rows(read_table_rows(data_dir, "stock_moves"), "move_id")
    for move in sorted(moves, key=lambda move: (move["moved_at"], move["move_id"])):
        stock_key = (move["warehouse"], move["product_id"])
        units = move["units"]
        delta_by_kind = {
            "receipt": units,
            "pick": -units,
            "count": units - levels[stock_key],
        }
        levels[stock_key] += delta_by_kind.get(move["kind"], 0)
    for (_, product), level in levels.items():
        stock[product] += max(level, 0)

    for event in deduplicate_rows(read_table_rows(data_dir, "shop_events"), "event_id"):
        pair = event["account_id"], event["product_id"]
        if event["event_type"] == "product_view" and None not in pair:
            views[pair].append(event["received_at"])
    valid_purchases = [
        row
        for row in read_table_rows(data_dir, "purchases")
        if row["status"] != "cancelled"
    ]
    account_by_purchase = {
        row["purchase_id"]: row["account_id"] for row in valid_purchases
    }
    for line in read_table_rows(data_dir, "purchase_lines"):
        if line["quantity"] > 0:
            views.pop(
                (account_by_purchase.get(line["purchase_id"]), line["product_id"]), None
            )

    n_offers = Counter()
    for account, product in sorted(
        views,
        key=lambda pair: (-len(views[pair]), datetime.max - max(views[pair]), pair),
    ):
        if n_offers[account] < 3 and stock[product] > 0:
            n_offers[account] += 1
            stock[product] -= 1
            view_times = views[account, product]
            yield account, n_offers[account], product, len(view_times), max(view_times)


def test_offers_match_sequential_greedy_reference(spark, any_dir):
    expected = list(reference_offers(any_dir))
    assert expected
    assert_same_rows(assign_stock_offers(spark, any_dir), expected)


def test_greedy_matching_allocates_capacity_in_priority_order(spark):
    rng = random.Random(1)
    used = Counter()
    expected = []
    edges = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(15)) for _ in range(300)
    ]
    pairs = [
        (priority, a, b, 1 + a % 3, b % 7) for priority, (a, b) in enumerate(edges)
    ]
    for priority, a, b, capacity_a, capacity_b in pairs:
        if used["a", a] < capacity_a and used["b", b] < capacity_b:
            used.update([("a", a), ("b", b)])
            expected.append((priority, a, b))
    matched_df = matching.greedy_matching(
        create_df(spark, PAIRS_SCHEMA, pairs), CAPACITY_COLUMNS, ["turn"]
    )
    assert_same_rows(matched_df, expected)


@pytest.mark.parametrize(
    "length, most_chained", [(5000, matching.MAX_CHAINED_PAIRS), (10, 0)]
)
def test_greedy_matching_terminates_on_dependency_chain(
    spark, monkeypatch, length, most_chained
):
    monkeypatch.setattr(matching, "MAX_CHAINED_PAIRS", most_chained)
    pairs = [
        (priority, priority // 2, (priority + 1) // 2, 1, 1)
        for priority in range(length)
    ]
    matched_df = matching.greedy_matching(
        create_df(spark, PAIRS_SCHEMA, pairs), CAPACITY_COLUMNS, ["turn"]
    )
    assert_same_rows(matched_df, [pair[:3] for pair in pairs[::2]])
