"""Tests for the sales, stock and payment reports using small, hand-computed examples."""

from datetime import datetime

from tests.support.compare import assert_same_rows
from tests.support.shop_rows import (
    MONDAY,
    make_basket_tables,
    day,
    make_stock_moves,
    purchase,
    make_sales_tables,
    table,
)


def test_pair_rules_have_directional_confidence_and_symmetric_lift(run):
    result = run(
        "basket_pair_rules",
        **make_basket_tables([1, 2], [1, 2], [1, 2, 2, 3], [1], [3]),
    )
    assert_same_rows(result, [(1, 2, 3, 0.75, 1.25), (2, 1, 3, 1.0, 1.25)])


def test_frequent_itemsets_require_min_support_of_five_baskets(run):
    result = run(
        "frequent_product_sets",
        **make_basket_tables(*[[3, 2, 1]] * 5, *[[1, 2, 4, 4]] * 4),
    )
    assert_same_rows(
        result, [([1, 2], 2, 9), ([1, 3], 2, 5), ([2, 3], 2, 5), ([1, 2, 3], 3, 5)]
    )


def test_top_products_breaks_ties_by_lowest_product_id(run):
    result = run(
        "top_products_per_category",
        products=table("product_id", *zip(range(1, 5))),
        **make_sales_tables(
            (0, 1, 100), (0, 2, 90), (6, 2, 90), (0, 3, 100), (0, 4, 100), (0, 9, 999)
        ),
    )
    ranked_rows = [(1, 2, 2, 180), (2, 1, 1, 100), (3, 3, 1, 100)]
    assert_same_rows(result, [(MONDAY.date(), None, *row) for row in ranked_rows])


def test_moving_revenue_window_uses_day_range_not_row_count(run):
    sales_tables = make_sales_tables((0, 1, 1), (6, 1, 10), (7, 1, 100), (20, 1, 1000))
    assert_same_rows(
        run("product_moving_revenue", **sales_tables),
        [
            (1, day(0).date(), 1, 1, 1, 0),
            (1, day(6).date(), 10, 11, 11, 0),
            (1, day(7).date(), 100, 110, 111, 1),
            (1, day(20).date(), 1000, 1000, 1111, 0),
        ],
    )


def test_abc_class_includes_product_that_reaches_cumulative_threshold(run):
    result = run(
        "product_abc_classes",
        **make_sales_tables((0, 1, 5), (0, 2, 40), (0, 3, 40), (0, 4, 15)),
    )
    assert_same_rows(
        result,
        [
            (2, 40, 1, 40, "A"),
            (3, 40, 2, 80, "A"),
            (4, 15, 3, 95, "B"),
            (1, 5, 4, 100, "C"),
        ],
    )


def test_local_hours_skip_daylight_saving_gap(run):
    before_dst = datetime(2024, 3, 10, 6, 30)
    after_dst = datetime(2024, 3, 10, 7, 30)
    result = run(
        "purchases_by_local_hour",
        accounts=table("account_id time_zone", (1, "America/New_York"), (2, "CET")),
        purchases=[
            purchase(1, 0, account_id=1, placed_at=before_dst, total_cents=10),
            purchase(2, 0, account_id=1, placed_at=after_dst, total_cents=20),
            purchase(3, 0, account_id=2, placed_at=before_dst, total_cents=30),
            purchase(4, 0, placed_at=before_dst, total_cents=40),
        ],
    )
    new_york_rows = [
        ("America/New_York", 7, 1, 1, 10),
        ("America/New_York", 7, 3, 1, 20),
    ]
    assert_same_rows(result, [*new_york_rows, ("UTC", 7, 6, 2, 70)])


def test_revenue_rolls_up_to_ancestors_without_double_counting_cycles(run):
    result = run(
        "category_tree_revenue",
        categories=table(
            "category_id parent_id", (1, None), (2, 1), (3, 2), (4, 5), (5, 4)
        ),
        products=table("product_id category_id", (1, 2), (2, 4), (3, 99)),
        **make_sales_tables((0, 1, 100), (0, 2, 30), (0, 3, 7)),
    )
    assert_same_rows(
        result,
        [(1, 3, 1, 100), (2, 2, 1, 100), (3, 1, 0, 0), (4, 2, 1, 30), (5, 2, 1, 30)],
    )


def test_stock_count_resets_running_balance(run):
    stock_moves = make_stock_moves(
        (3, "a", "pick", 1),
        (0, "a", "receipt", 5),
        (1, "a", "pick", 7),
        (1, "a", "count", 4),
    )
    assert_same_rows(
        run("running_stock_balance", stock_moves=stock_moves * 2),
        [
            (1, "a", 1, 5, None),
            (2, "a", 1, -2, None),
            (3, "a", 1, 4, 6),
            (0, "a", 1, 3, None),
        ],
    )


def test_reports_duplicate_and_missing_picks(run):
    result = run(
        "sold_and_picked_bags",
        purchases=[purchase(8, 0)],
        purchase_lines=table(
            "purchase_id product_id quantity", (8, 1, 2), (8, 1, 3), (8, 1, 3)
        ),
        stock_moves=make_stock_moves(
            (0, "a", "pick", 2, None, 8), (1, "a", "pick", 2, None, 8)
        )
        * 2,
    )
    not_picked = [("not_picked", 8, 1, 3)] * 2
    assert_same_rows(result, [("matched", 8, 1, 2), ("not_sold", 8, 1, 2), *not_picked])


def test_payment_reconciliation_covers_every_outcome(run):
    payments = table(
        "payment_id purchase_id kind amount_cents received_at",
        (1, 1, "capture", 50, day(0)),
        (1, 1, "capture", 50, day(1)),
        (2, 2, "decline", 50, day(0)),
        (3, 3, "capture", 50, day(0)),
        (4, 3, "refund", 20, day(0)),
        (5, 4, "capture", 50, day(0)),
        (6, 9, "capture", 5, day(0)),
    )
    purchases = [purchase(purchase_id, 0, total_cents=50) for purchase_id in (1, 2, 3)]
    returned_purchase = purchase(4, 0, total_cents=50, status="returned")
    assert_same_rows(
        run(
            "reconcile_payments",
            payments=payments,
            purchases=[*purchases, returned_purchase],
        ),
        [
            (1, 1, 50, 50, "settled"),
            (2, 0, 0, 50, "unpaid"),
            (3, 2, 30, 50, "underpaid"),
            (4, 1, 50, 0, "overpaid"),
            (9, 1, 5, None, "unknown_purchase"),
        ],
    )


def test_each_grouping_set_counts_every_payment_attempt_once(run):
    payments = table(
        "payment_id received_at paid_at kind amount_cents pay_method card_country",
        (1, day(0), day(0), "capture", 50, "card", "DE"),
        (1, day(1), day(0), "capture", 50, "card", "DE"),
        (2, day(6), day(6), "decline", 70, "card"),
        (3, day(6), day(6), "refund", 20, "card", "DE"),
    )
    assert_same_rows(
        run("payment_subtotals", payments=payments),
        [
            ("week_method", MONDAY.date(), "card", None, 2, 1, 50, 0.5),
            ("card_country", None, None, "DE", 1, 1, 50, 1.0),
            ("card_country", None, None, None, 1, 0, 0, 0.0),
            ("total", None, None, None, 2, 1, 50, 0.5),
        ],
    )
