from datetime import date

from tests.support.compare import assert_same_rows
from tests.support.shop_rows import day, make_stock_moves, table


def test_refund_exposure_applies_older_cohort_rates_to_recent_sales(run):
    transactions = [
        (1, "capture", 1000, 0),
        (1, "refund", 100, 8),
        (1, "refund", 50, 15),
        (2, "capture", 3000, 7),
        (2, "refund", 700, 16),
        (3, "capture", 2000, 14),
        # Refunds without a capture and payments in the incomplete last week are excluded.
        (4, "refund", 999, 15),
        (3, "refund", 999, 21),
        (5, "capture", 999, 22),
    ]
    payments = table(
        "payment_id purchase_id kind amount_cents paid_at received_at",
        *(
            (i, *fields, day(offset), day(offset))
            for i, (*fields, offset) in enumerate(transactions)
        ),
    )
    assert_same_rows(
        run("refund_exposure", payments=payments * 2),
        [
            (None, date(2024, 1, 1), 1000, 150, 0.0),
            (None, date(2024, 1, 8), 3000, 700, 3000 * 50 / 1000),
            (None, date(2024, 1, 15), 2000, 0, 2000 * (800 / 4000 + 50 / 1000)),
        ],
    )


def test_lead_time_is_measured_from_low_stock_to_next_receipt(run):
    north_moves = [
        (0, "receipt", 10),
        (1, "pick", 6),
        (2, "pick", 3),
        (2.5, "receipt", 0),
        (3, "receipt", 20),
        (4, "count", 2),
        (5, "receipt", 10),
        (6, "pick", 9),
        (7, "pick", 8),
    ]
    moves = make_stock_moves(
        *((offset, "north", *move) for offset, *move in north_moves),
        (0, "south", "receipt", 3),
    )
    assert_same_rows(
        run("restock_lead_times", stock_moves=moves * 2),
        [("north", 1, 2, 36.0, 48.0, 3, day(6))],
    )
