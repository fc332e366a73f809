"""Factories for building synthetic rows of the shop tables."""

from datetime import datetime, timedelta

MONDAY = datetime(2024, 1, 1)


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=number)


def minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after ``MONDAY``."""
    return MONDAY + timedelta(minutes=number)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names. Short rows omit the trailing columns."""
    return [dict(zip(columns.split(), row)) for row in rows]


def events(columns: str, *rows: tuple) -> list[dict]:
    """Build events with IDs from 0, each emitted twice. Defaults to device 1 on ``MONDAY``."""
    defaults = {"device_id": 1, "event_time": MONDAY, "received_at": MONDAY}
    return [
        defaults | {"event_id": i} | row for i, row in enumerate(table(columns, *rows))
    ] * 2


def purchase(number: int, day_offset: float, **overrides) -> dict:
    """Build an open purchase placed ``day_offset`` days after ``MONDAY``."""
    return {
        "purchase_id": number,
        "placed_at": day(day_offset),
        "status": "open",
        "total_cents": 0,
    } | overrides


def make_sales_tables(*rows: tuple[float, int, int]) -> dict[str, list[dict]]:
    """Build single-unit purchases and their lines from (day, product, price) tuples."""
    lines = (
        (number, 1, product, cents) for number, (_, product, cents) in enumerate(rows)
    )
    return {
        "purchases": [
            purchase(number, day_offset)
            for number, (day_offset, _, _) in enumerate(rows)
        ],
        "purchase_lines": table("purchase_id quantity product_id unit_cents", *lines),
    }


def make_basket_tables(*baskets: list[int]) -> dict[str, list[dict]]:
    """Build purchases and their lines, with one purchase per list of product IDs."""
    lines = (
        (number, 1, product)
        for number, basket in enumerate(baskets)
        for product in basket
    )
    return {
        "purchases": [purchase(number, 0) for number in range(len(baskets))],
        "purchase_lines": table("purchase_id quantity product_id", *lines),
    }


def make_stock_moves(*rows: tuple) -> list[dict]:
    """Build product 1 stock moves, IDs from 0, from (day, warehouse, kind, units, cost, purchase)."""
    columns = ["warehouse", "kind", "units", "unit_cost_cents", "purchase_id"]
    return [
        {
            "move_id": number,
            "product_id": 1,
            "moved_at": day(day_offset),
            **dict(zip(columns, values)),
        }
        for number, (day_offset, *values) in enumerate(rows)
    ]
