"""Tests for the price, promotion and listing reports using small, hand-computed examples."""

from tests.support.compare import assert_same_rows
from tests.support.shop_rows import MONDAY, day, events, table

PRICE_COLUMNS = "price_id product_id valid_from price_cents"
PROMOTIONS = table(
    "promo_id product_id starts_at ends_at percent_off",
    (1, 1, day(0), day(4), 10),
    (2, 1, day(1), day(2), 10),
    (3, 1, day(4), day(5), 20),
    (4, 1, day(7), day(5), 90),
    (5, 1, day(8), None, 5),
)


def view_events(*days):
    rows = (("product_view", 1, day(offset)) for offset in days)
    return events("event_type product_id event_time", *rows)


def test_price_as_of_join_applies_corrections_and_withdrawals_but_not_future_prices(
    run,
):
    prices = table(
        PRICE_COLUMNS, (8, 1, day(1), 100), (9, 1, day(1), 110), (2, 1, day(2), None)
    )
    assert_same_rows(
        run("price_at_view", shop_events=view_events(0, 1, 3), price_changes=prices),
        [
            (0, 1, day(0), None, None, None),
            (1, 1, day(1), 9, day(1), 110),
            (2, 1, day(3), 2, day(2), None),
        ],
    )


def test_promotion_interval_includes_start_and_excludes_end(run):
    assert_same_rows(
        run(
            "promotion_views",
            shop_events=view_events(1, 4, 6, 900),
            promotions=PROMOTIONS,
        ),
        [
            (0, 1, 1, 10, True),
            (0, 2, 1, 10, False),
            (1, 3, 1, 20, True),
            (3, 5, 1, 5, True),
        ],
    )


def test_merges_nested_and_adjacent_promotion_intervals(run):
    expected = [(1, day(0), day(5), 3, 20), (1, day(8), None, 1, 5)]
    assert_same_rows(run("promotion_coverage", promotions=PROMOTIONS), expected)


def test_alternatives_are_at_most_20_percent_cheaper(run):
    prices = {1: 100, 2: 80, 3: 80, 4: 79, 5: None}
    result = run(
        "cheaper_alternatives",
        products=table("product_id category_id", *((product, 6) for product in prices)),
        price_changes=table(
            PRICE_COLUMNS, *((n, n, MONDAY, cents) for n, cents in prices.items())
        ),
    )
    tied = [(2, 6, 80, 1, 4, 79), (3, 6, 80, 1, 4, 79)]
    assert_same_rows(result, [(1, 6, 100, 2, 2, 80), *tied, (4, 6, 79, 0, None, None)])


def test_light_bulky_box_is_billed_by_volumetric_weight(run):
    box = {"length_mm": 200, "width_mm": 200, "height_mm": 100, "weight_g": 300}
    products = table(
        "product_id listed_at title tags box",
        (1, day(6), " Café Mug, 2×! ", [" Tea", "tea", None, "", "Cup"], box),
        (2, day(7), "?"),
    )
    assert_same_rows(
        run("product_listing_fields", products=products),
        [
            (1, "café-mug-2", ["cup", "tea"], 4000.0, 1000, MONDAY.date()),
            (2, "", [], None, None, day(7).date()),
        ],
    )
