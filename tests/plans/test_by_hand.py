"""Small hand-computed cases and reconciliation checks, independent of any reference SQL."""

from collections import Counter
from datetime import date

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shop_rows import MONDAY, day, make_stock_moves, purchase
from tests.support.tables import deduplicate_rows
from tillworks.plans.registry import discover_batch_jobs

JOBS = discover_batch_jobs()


def test_linear_attribution_preserves_total_credit_across_many_touchpoints(run):
    touchpoint = {"device_id": 1, "event_time": MONDAY, "url": "/?utm_source=mail"}
    result = run(
        "linear_attribution",
        shop_events=[
            touchpoint | {"event_id": event_id} for event_id in range(200_000)
        ],
        purchases=[
            purchase(1, 7, device_id=1, total_cents=399),
            purchase(2, 8, device_id=1, total_cents=5000),
        ],
    )
    assert_same_rows(result, [(MONDAY.date(), "mail", 200_000, 399.0)])


def test_property_census_reports_every_key_of_wide_event(run):
    props = "{" + "".join(f'"k{i}":1,' for i in range(20_000)) + '"k0":"last"}'
    result = run(
        "event_property_census", shop_events=[{"event_id": 1, "props": props}] * 2
    )
    expected = [(f"k{i}", "number" if i else "string", 1) for i in range(20_000)]
    assert_same_rows(result.select("prop_key", "json_type", "n_events"), expected)


def test_uplift_compares_units_per_day(run):
    result = run(
        "promotion_uplift",
        promotions=[
            {"promo_id": 1, "product_id": 1, "starts_at": day(8), "percent_off": 5}
        ],
        purchases=[purchase(1, 0), purchase(2, 9)],
        purchase_lines=[
            {"purchase_id": n, "product_id": 1, "quantity": 4 * n} for n in (1, 2)
        ],
    )
    assert_same_rows(result, [(1, 2.0, 8, 4, (8 / 2) / (4 / 8))])


def test_margin_costs_picked_units_and_ageing_reports_remaining_stock(run):
    ledger = make_stock_moves(
        (0, "a", "receipt", 2, 100),
        (1, "a", "pick", 4),
        (7, "a", "receipt", 5, 130),
        (8, "b", "pick", 1),
    )
    line = {"purchase_id": 1, "product_id": 1, "quantity": 5, "unit_cents": 200}
    sales_tables = {"purchases": [purchase(1, 0)], "purchase_lines": [line]}
    margin = run("product_gross_margin", stock_moves=ledger, **sales_tables)
    assert_same_rows(margin, [(1, 5, 1000, 5, 1, 460, 540, 0.54)])
    assert_same_rows(run("stock_ageing"), [("a", date(2024, 1, 8), 1, 3, 390, 0)])
    assert_same_rows(run("stock_out_periods"), [(1, "a", 1, day(1), day(7))])


def test_replenishment_transfers_surplus_to_largest_shortfall_before_purchasing(run):
    ledger = make_stock_moves(
        (0, "a", "receipt", 99),
        (2, "a", "pick", 50),
        (3, "a", "count", 8),
        (3, "a", "pick", 1),
        (30, "b", "pick", 3),
        (30, "c", "pick", 5),
    )
    assert_same_rows(
        run("plan_stock_replenishment", stock_moves=ledger * 2),
        [("a", 1, 7, 1, 6, 0, 0), ("b", 1, 0, 3, 0, 1, 2), ("c", 1, 0, 5, 0, 5, 0)],
    )


def test_buyer_profiles_only_use_data_received_before_snapshot(run):
    late_fields = {"received_at": day(7), "purchase_id": 1, "account_id": 5}
    result = run(
        "build_buyer_profiles",
        purchases=[
            purchase(1, 0, account_id=5, total_cents=900),
            purchase(2, 21, account_id=6),
        ],
        payments=[
            late_fields
            | {"payment_id": 1, "kind": "refund", "paid_at": day(1), "amount_cents": 70}
        ],
        shop_events=[
            late_fields
            | {"event_type": "product_view", "event_time": day(2), "product_id": 1}
        ],
        products=[{"product_id": 1, "category_id": 3}],
    )
    assert_same_rows(
        result,
        [
            (date(2024, 1, 8), 5, 1, 7, 900, 0, 0, None),
            (date(2024, 1, 29), 5, 1, 28, 900, 70, 1, 3),
            (date(2024, 1, 29), 6, 1, 7, 0, 0, 0, None),
        ],
    )


def test_allocations_reconcile_with_picked_units_and_margin_costs(
    spark, odd_rows, odd_dir
):
    ledger = deduplicate_rows(odd_rows["stock_moves"], "move_id")
    picks = {
        row["move_id"]: row
        for row in ledger
        if row["kind"] == "pick" and row["units"] > 0
    }
    units, costs = Counter(), Counter()
    for pick_id, _, n_units, cents in collect_rows(
        JOBS["fifo_stock_allocation"](spark, odd_dir)
    ):
        units[pick_id] += n_units
        costs[picks[pick_id]["product_id"]] += cents or 0
    assert units == {pick_id: row["units"] for pick_id, row in picks.items()}
    margins = JOBS["product_gross_margin"](spark, odd_dir).select(
        "product_id", "cost_cents"
    )
    assert Counter(dict(collect_rows(margins))) == costs


def test_every_level_of_the_rollup_has_the_same_totals(spark, odd_rows, odd_dir):
    billed_cents = [
        row["total_cents"]
        for row in odd_rows["purchases"]
        if row["status"] != "cancelled"
    ]
    levels = JOBS["revenue_rollup"](spark, odd_dir).groupBy("detail")
    expected = [(detail, len(billed_cents), sum(billed_cents)) for detail in range(4)]
    assert_same_rows(levels.sum("n_purchases", "revenue_cents"), expected)


@pytest.mark.parametrize(
    "name, n_windows", [("hourly_event_totals", 1), ("sliding_error_rate", 4)]
)
def test_timestamped_events_fall_into_expected_number_of_windows(
    spark, odd_rows, odd_dir, name, n_windows
):
    n_timestamped = sum(row["ts"] is not None for row in odd_rows["events"])
    assert collect_rows(JOBS[name](spark, odd_dir).groupBy().sum("n_events")) == [
        (n_windows * n_timestamped,)
    ]
