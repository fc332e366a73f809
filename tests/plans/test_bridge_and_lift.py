import random
from datetime import date

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shop_rows import day, events, purchase, make_sales_tables, table
from tillworks.plans.sales.bridge import revenue_bridge


def exposure_events(*exposures: tuple[int, str]) -> list[dict]:
    """Build day-30 exposure events for one experiment from (device ID, arm) pairs."""
    rows = (
        (device, day(30), [{"name": "banner", "arm": arm}]) for device, arm in exposures
    )
    return events("device_id event_time experiments", *rows)


def orders(*rows: tuple[int, float, int]) -> list[dict]:
    """Build purchase rows from (device ID, day offset, amount in cents) tuples."""
    return [
        purchase(purchase_id, day_offset, device_id=device, total_cents=cents)
        for purchase_id, (device, day_offset, cents) in enumerate(rows)
    ]


def test_bridge_decomposes_revenue_change_into_components(run):
    january = [(0, 1, 100), (0, 2, 300), (0, 3, 50), (0, None, 7)]
    february = [
        (31, 1, 110),
        (31, 1, 110),
        (31, 1, 110),
        (31, 2, 300),
        (31, 4, 70),
        (31, None, 9),
    ]
    products = table(
        "product_id category_id", *((product, 8) for product in range(1, 5))
    )
    assert_same_rows(
        run(
            "revenue_bridge",
            products=products,
            **make_sales_tables(*january, *february),
        ),
        [
            (date(2024, 2, 1), 8, 450, 70, -50, 400, -200, 30, 700),
            (date(2024, 2, 1), None, 7, 0, 0, 0, 0, 2, 9),
        ],
    )


def test_bridge_reports_all_revenue_as_lost_in_month_without_sales(run):
    assert_same_rows(
        run(
            "revenue_bridge",
            products=[],
            **make_sales_tables((0, 1, 100), (60, 1, 120)),
        ),
        [
            (date(2024, 2, 1), None, 100, 0, -100, 0, 0, 0, 0),
            (date(2024, 3, 1), None, 0, 120, 0, 0, 0, 0, 120),
        ],
    )


def test_bridge_components_sum_exactly_to_revenue(spark, any_dir):
    rows = collect_rows(revenue_bridge(spark, any_dir))
    assert rows and all(
        sum(components) == revenue for _, _, *components, revenue in rows
    )


def test_lift_uses_four_week_window_and_excludes_multi_arm_devices(run):
    exposures = exposure_events(
        (1, "control"), (2, "treatment"), (3, "control"), (3, "treatment")
    )
    purchases = orders(
        (1, 1, 999), (1, 30, 100), (2, 57.5, 250), (2, 58, 999), (3, 31, 999)
    )
    assert_same_rows(
        run("experiment_revenue_lift", shop_events=exposures, purchases=purchases),
        [("banner", 1, 1, 0.0, 100.0, 150.0, 150.0, None)],
    )


def test_pre_period_adjustment_recovers_lift_from_noisy_data(run):
    rng, purchases = random.Random(5), []
    for device in range(400):
        baseline = rng.randrange(1000, 50_000)
        lift = 100 * (device % 2)
        purchases += [
            (device, 20, baseline),
            (device, 40, baseline + lift + rng.randrange(200)),
        ]
    exposures = exposure_events(
        *((device, ["control", "treatment"][device % 2]) for device in range(400))
    )
    result = run(
        "experiment_revenue_lift", shop_events=exposures, purchases=orders(*purchases)
    ).first()
    assert result.standard_error < 10
    assert (
        abs(result.lift_cents - 100)
        < 3 * result.standard_error
        < abs(result.raw_lift_cents - 100)
    )
