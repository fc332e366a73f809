"""Test the account reports against small, hand-computed examples."""

from tests.support.compare import assert_same_rows
from tests.support.shop_rows import MONDAY, day, purchase, table


def make_purchases(*rows):
    """Build purchase rows from (account ID, day offset, total cents) tuples."""
    return [
        purchase(purchase_id, day_offset, account_id=account_id, total_cents=cents)
        for purchase_id, (account_id, day_offset, cents) in enumerate(rows)
    ]


def test_retention_counts_distinct_buyers_per_calendar_week(run):
    purchases = make_purchases(
        (1, 0, 1), (2, 6, 2), (2, 7, 4), (2, 8, 8), (None, 0, 16)
    )
    assert_same_rows(
        run("cohort_retention", purchases=purchases),
        [(MONDAY.date(), 0, 2, 2, 3, 1.0), (MONDAY.date(), 1, 2, 1, 12, 0.5)],
    )


def test_repeat_purchase_curve_censors_recent_buyers(run):
    purchases = make_purchases(
        (1, 0, 0), (1, 2, 0), (2, 0, 0), (2, 10, 0), (3, 0, 0), (4, 7, 0)
    )
    assert_same_rows(
        run("repeat_purchase_curve", purchases=purchases),
        [(None, 2, 4, 1, 1 / 4), (None, 10, 2, 1, 1 - 3 / 4 * 1 / 2)],
    )


def test_spend_ties_share_rank_but_not_row_number(run):
    purchases = make_purchases((1, 0, 10), (2, 0, 30), (3, 0, 20), (3, 1, 10))
    assert_same_rows(
        run("account_spend_ranks", purchases=purchases),
        [
            (2, 30, 1, 1, 1, 0.0, 1, 30),
            (3, 30, 2, 1, 1, 0.0, 2, 60),
            (1, 10, 3, 3, 2, 1.0, 3, 70),
        ],
    )


def test_revenue_is_attributed_to_tier_at_purchase_time(run):
    upgrade = table(
        "change_id account_id op changed_at tier", (1, 1, "U", day(2), "gold")
    )
    result = run(
        "revenue_by_tier",
        accounts=table("account_id tier created_at", (1, "basic", day(-9))),
        account_updates=upgrade,
        purchases=make_purchases((1, 1, 1), (1, 2, 2), (1, 3, 4), (None, 3, 8)),
    )
    tier_totals = [("basic", 1, 1, 1), ("gold", 2, 1, 6), (None, 1, 0, 8)]
    assert_same_rows(result, [(MONDAY.date(), *totals) for totals in tier_totals])


def test_timeline_breaks_timestamp_ties_by_source(run):
    result = run(
        "account_timeline",
        purchases=make_purchases((7, 0, 50), (None, 0, 60)),
        account_updates=table("change_id account_id op changed_at", (9, 7, "U", MONDAY))
        * 2,
        payments=table(
            "payment_id purchase_id paid_at received_at kind amount_cents",
            (3, 0, MONDAY, day(0), "capture", 50),
            (3, 0, MONDAY, day(1), "capture", 50),
            (4, 1, MONDAY, day(0), "capture", 60),
        ),
    )
    assert_same_rows(
        result,
        [
            ("change", 9, 7, 1, MONDAY, "U", None),
            ("payment", 3, 7, 2, MONDAY, "capture", 50),
            ("purchase", 0, 7, 3, MONDAY, "open", 50),
        ],
    )


def test_duplicate_emails_resolve_to_oldest_account(run):
    # These email addresses are synthetic.
    accounts = table(
        "account_id created_at email",
        (1, day(1), "ab@example.com"),
        (2, day(0), " AB+shop@Example.com "),
        (3, day(0), "a.b@example.com"),
        (4, day(0), "+x@example.com"),
        (5, day(0), "+y@example.com"),
    )
    expected = [(1, "ab@example.com", 2, 2), (2, "ab@example.com", 2, 2)]
    assert_same_rows(run("duplicate_email_accounts", accounts=accounts), expected)


def test_referral_chain_ending_in_cycle_has_no_root(run):
    accounts = table("account_id referred_by", (1, 99), (2, 1), (3, 2), (4, 4), (5, 4))
    rooted_rows = [(1, 1, 0, 3, False), (2, 1, 1, 3, False), (3, 1, 2, 3, False)]
    cyclic_rows = [(4, None, None, None, True), (5, None, None, None, True)]
    assert_same_rows(
        run("referral_roots", accounts=accounts), rooted_rows + cyclic_rows
    )
