"""Generate small synthetic source tables that cover edge cases within their key constraints.

Nullable columns are often null. Keys are skewed, with one value taking a third of the rows. IDs
include zero, negatives and values too large to represent exactly as a double. Timestamps fall on a
ten-minute grid or one microsecond off it, to produce ties and hit every boundary, and span a
daylight saving transition.
"""

import random
from datetime import datetime, timedelta

from tests.support import odd_text

START = datetime(2024, 3, 9)
MICROSECOND = timedelta(microseconds=1)
EVENT_TYPES = [
    *["product_view", "add_to_cart", "search"] * 3,
    *[
        "page_view",
        "remove_from_cart",
        "checkout",
        "purchase",
        "error",
        "Purchase",
        "",
        None,
    ],
]
AMOUNTS = [
    0.005,
    -0.005,
    1.005,
    2.675,
    0.0,
    17.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
]


def ids(count: int) -> list[int]:
    """Return ``count`` distinct IDs, starting with the edge-case values."""
    return [1, 0, -3, 2**62 + 1, 2**62 + 2, *range(2, count - 3)][:count]


class RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def key(self, count: int, nulls: float = 0.0) -> int | None:
        if self.random() < nulls:
            return None
        return 1 if self.random() < 1 / 3 else self.choice(ids(count))

    def time(self, days: int = 3, since: datetime = START) -> datetime:
        grid_time = since + timedelta(minutes=10 * self.randrange(144 * days))
        return grid_time + self.pick(0, 0, 0, 0, 0, 1, -1) * MICROSECOND

    def delay(self, *minutes: int) -> timedelta:
        return (
            timedelta(minutes=self.choice(minutes))
            + self.pick(0, 0, 0, 1, -1) * MICROSECOND
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        self.shuffle(with_duplicates)
        return with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = RandomDataGenerator(seed)
    purchases = [_random_purchase(rng, purchase_id) for purchase_id in ids(150)]
    lines = {
        ".csv": odd_text.CSV_LINES,
        ".jsonl": odd_text.JSON_LINES,
        ".CSV": ["ignored"],
    }
    feed = [(f"scans{suffix}", line) for suffix in lines for line in lines[suffix] * 2]
    return {
        "shop_events": rng.with_copies(
            [_random_event(rng, event_id) for event_id in ids(1500)]
        ),
        "accounts": [_random_account(rng, account_id) for account_id in ids(40)],
        "account_updates": rng.with_copies(
            [_random_account_update(rng, change_id) for change_id in ids(150)]
        ),
        "categories": [
            {
                "category_id": category_id,
                "parent_id": rng.key(24, 0.1),
                "name": rng.pick("a", ""),
            }
            for category_id in ids(20)
        ],
        "products": [_random_product(rng, product_id) for product_id in ids(60)],
        "price_changes": [_random_price(rng, price_id) for price_id in ids(250)],
        "promotions": [_random_promotion(rng, promo_id) for promo_id in ids(180)],
        "purchases": purchases,
        "purchase_lines": [
            _random_purchase_line(rng, line_no) for line_no in range(900)
        ],
        "payments": rng.with_copies(_random_payments(rng, purchases)),
        "stock_moves": rng.with_copies(
            [_random_stock_move(rng, move_id) for move_id in ids(400)]
        ),
        "carrier_feed": [
            {
                "line_id": line_id,
                "file_name": name,
                "received_at": rng.time(),
                "raw_line": line,
            }
            for line_id, (name, line) in enumerate(feed)
        ],
        "events": rng.with_copies([_random_telemetry(rng) for _ in range(300)]),
        **_random_order_tables(rng),
        "shipments": rng.with_copies(
            [_random_shipping_label(rng, shipment_id) for shipment_id in ids(200)]
        ),
    }


def _random_event(rng: RandomDataGenerator, event_id: int) -> dict:
    time = rng.time(
        rng.pick(2, 2, 2, 35), since=rng.pick(*[START] * 9, datetime(2024, 2, 29))
    )
    experiments = [
        {
            "name": rng.pick("a", "A", None),
            "arm": rng.pick("control", "treatment", "Control", None),
        }
        for _ in range(rng.pick(*[0] * 9, 1, 2))
    ]
    client = {
        "platform": rng.pick("app", "App", None),
        "version": rng.pick("1", "", None),
        "country": rng.pick("NA", "de", None),
    }
    return {
        "event_id": event_id,
        "event_time": (
            time if rng.random() < 0.99 else rng.time(1, datetime(1969, 12, 31, 12))
        ),
        "received_at": time + rng.delay(0, 0, 10, 60, 120, -10, 30 * 1440),
        "device_id": rng.key(rng.pick(8, 80)),
        "account_id": rng.key(60, nulls=0.9),
        "event_type": rng.choice(EVENT_TYPES),
        "product_id": rng.key(rng.pick(6, 70), nulls=0.15),
        "url": None if rng.random() < 0.1 else f"/p{rng.choice(odd_text.QUERIES)}",
        "load_ms": rng.pick(
            None, -1, 0, 2**31 - 1, *(rng.randrange(50) for _ in range(6))
        ),
        "client": rng.pick(client, client, None),
        "experiments": rng.pick(experiments, [*experiments, None], None),
        "props": rng.choice(odd_text.PROPS),
    }


def _random_account(rng: RandomDataGenerator, account_id: int) -> dict:
    return {
        "account_id": account_id,
        "email": rng.pick(None, *odd_text.EMAILS),
        "country": rng.pick("NA", None),
        "tier": rng.pick("gold", None),
        "time_zone": rng.choice(odd_text.TIME_ZONES),
        "referred_by": rng.pick(
            account_id, *(rng.key(50, nulls=0.1) for _ in range(9))
        ),
        "created_at": START + timedelta(hours=rng.randrange(10)),
    }


def _random_account_update(rng: RandomDataGenerator, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "account_id": rng.key(50),
        "op": rng.pick("I", "U", "U", "D", "d"),
        "changed_at": START + timedelta(hours=rng.randrange(40)),
        "received_at": rng.time(60, datetime(2024, 1, 15)),
        "email": rng.pick("", None),
        "country": rng.pick("NA", None),
        "tier": rng.pick("gold", None, None),
    }


def _random_product(rng: RandomDataGenerator, product_id: int) -> dict:
    sizes = [None, 0, -1, 1, 100, 100, 250, 250, 501, 1000, 2**31 - 1]
    box = {
        name: rng.choice(sizes)
        for name in ["length_mm", "width_mm", "height_mm", "weight_g"]
    }
    tags = rng.choices([" Red", "red ", "É", "z", "\uffff", None, *odd_text.TEXTS], k=5)
    return {
        "product_id": product_id,
        "title": rng.choice(odd_text.TEXTS),
        "brand": rng.pick(None, *odd_text.TEXTS),
        "category_id": rng.pick(1, rng.key(24, nulls=0.2)),
        "tags": rng.pick(tags, tags, [], [None], None),
        "box": rng.pick(box, box, box, None),
        "description": rng.pick(None, 'long "text"\n' * 9000, *odd_text.TEXTS),
        "listed_at": rng.pick(
            rng.time(), datetime(2024, 3, 10, 2, 30), datetime(1900, 1, 1)
        ),
    }


def _random_price(rng: RandomDataGenerator, price_id: int) -> dict:
    boundary_dates = [
        datetime(2023, 12, 1),
        datetime(2024, 1, 1),
        START,
        datetime(2024, 4, 1),
    ]
    return {
        "price_id": price_id,
        "product_id": rng.key(65),
        "valid_from": rng.pick(rng.time(), rng.time(30), rng.choice(boundary_dates)),
        "price_cents": rng.pick(
            None, 0, -5, 1, 3, 4, 5, 79, 80, 81, 99, 100, 101, 125, 126
        ),
    }


def _random_promotion(rng: RandomDataGenerator, promo_id: int) -> dict:
    start = rng.time(days=rng.pick(3, 30))
    end = start + rng.delay(-10, 0, 10, 10, 30, 60, 600, 6000)
    return {
        "promo_id": promo_id,
        "product_id": rng.key(20),
        "starts_at": start,
        "ends_at": None if rng.random() < 0.03 else end,
        "percent_off": rng.pick(0, 10, 10, 50),
    }


def _random_purchase(rng: RandomDataGenerator, purchase_id: int) -> dict:
    return {
        "purchase_id": purchase_id,
        "placed_at": rng.pick(
            rng.time(2), rng.time(10), rng.time(60, datetime(2024, 2, 1))
        ),
        "account_id": rng.key(50, nulls=0.2),
        "device_id": rng.key(90, nulls=0.3),
        "channel": rng.pick("web", "Web", None),
        "status": rng.pick(
            "completed", "completed", "open", "returned", "cancelled", "Cancelled"
        ),
        "ship_country": rng.pick("NA", "", None),
        "total_cents": rng.pick(0, -100, 100, 100, 200, 2**40),
    }


def _random_purchase_line(rng: RandomDataGenerator, line_no: int) -> dict:
    return {
        "purchase_id": rng.key(160),
        "line_no": line_no,
        "product_id": rng.key(rng.pick(6, 6, 70), nulls=0.05),
        "quantity": rng.pick(-1, 0, 1, 1, 1, 1, 2, 2, 2**31 - 1),
        "unit_cents": rng.pick(0, -100, 100, 100),
    }


def _random_payments(rng: RandomDataGenerator, purchases: list[dict]) -> list[dict]:
    """Generate payment notices with conflicting duplicates, which the provider does not rule out."""
    notices = {}
    for _ in range(500):
        purchase = rng.pick(purchases[0], *rng.choices(purchases, k=2))
        paid_at = purchase["placed_at"] + rng.delay(-10, 0, 0, 10, 20, 60, 1440)
        notice = {
            "payment_id": rng.choice(ids(600)),
            "purchase_id": rng.pick(*[purchase["purchase_id"]] * 8, None, 999),
            "paid_at": paid_at,
            "received_at": paid_at + rng.delay(0, 0, 10, 120, 3 * 1440),
            "kind": rng.pick(
                "capture", "capture", "decline", "decline", "refund", "Capture"
            ),
            "pay_method": rng.pick("card", "", None),
            "amount_cents": rng.pick(0, -100, 100, 100, 200),
            "card_ref": rng.pick("c1", "c1", "c1", "C1", "", None),
            "card_country": rng.pick("NA", None),
            "chargeback": rng.pick(0, 1, 2, None),
        }
        notices[notice["payment_id"], notice["received_at"]] = notice
    return list(notices.values())


def _random_stock_move(rng: RandomDataGenerator, move_id: int) -> dict:
    return {
        "move_id": move_id,
        "moved_at": rng.time(days=1),
        "warehouse": rng.pick("north", "north", "North"),
        "product_id": rng.key(rng.pick(6, 40)),
        "kind": rng.pick("receipt", "receipt", "pick", "pick", "pick", "count", "Pick"),
        "units": rng.pick(-(2**31), 0, 1, 1, 1, 2, 2, 3, 7),
        "unit_cost_cents": rng.pick(None, 0, 250),
        "purchase_id": rng.key(8, nulls=0.3),
    }


def _random_shipping_label(rng: RandomDataGenerator, shipment_id: int) -> dict:
    return {
        "shipment_id": shipment_id,
        "purchase_id": rng.key(160, 0.1),
        "tracking_no": rng.pick("J3", " J3 ", "J3", "j3", "J1", "J2", "", " ", None),
        "labelled_at": rng.time(),
    }


def _random_telemetry(rng: RandomDataGenerator) -> dict:
    return {
        "event_id": rng.key(200),
        "ts": rng.pick(
            None, rng.time(2), rng.time(2), rng.time(1, datetime(1969, 12, 31, 12))
        ),
        "user_id": rng.key(9, nulls=0.2),
        "event_type": rng.pick("error", "Error", None),
        "value": rng.choice(AMOUNTS),
    }


def _random_order_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def make_order(key: int) -> dict:
        return {
            "o_orderkey": key,
            "o_custkey": rng.key(35, nulls=0.1),
            "o_orderstatus": rng.pick("F", "F", "O", "o", None),
            "o_totalprice": rng.choice(AMOUNTS),
            "o_orderdate": rng.pick(rng.time(), None),
            "o_orderpriority": rng.pick("1-URGENT", "1-URGENT ", None),
        }

    def make_line_item() -> dict:
        amount_cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
        return {
            "l_orderkey": rng.key(220),
            "l_partkey": rng.key(20, nulls=0.2),
            "l_returnflag": rng.pick("R", "r", None),
            "l_linestatus": rng.pick("F", None),
            **{name: rng.choice(AMOUNTS) for name in amount_cols},
        }

    return {
        "region": [{"r_regionkey": key, "r_name": f"region {key}"} for key in range(3)],
        "nation": [
            {"n_nationkey": key, "n_name": f"nation {key}", "n_regionkey": key % 4}
            for key in range(6)
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_name": rng.pick("", None),
                "c_nationkey": rng.pick(None, *range(7)),
            }
            for key in ids(30)
        ],
        "orders": [make_order(key) for key in ids(200)],
        "lineitem": rng.with_copies([make_line_item() for _ in range(700)]),
    }
