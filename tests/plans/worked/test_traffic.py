"""Tests for the traffic and marketing reports using small, hand-computed examples."""

from math import sqrt

from tests.support.compare import assert_same_rows
from tests.support.shop_rows import MONDAY, day, events, minute, purchase, table


def test_event_sequence_orders_by_event_time_then_id(run):
    event_rows = events(
        "event_time event_type account_id device_id",
        (minute(5), "c"),
        (minute(0), "a"),
        (minute(0), "b", 7),
        (minute(1), "d", None, 2),
    )
    assert_same_rows(
        run("device_event_sequence", shop_events=event_rows),
        [
            (1, 1, 1, None, "b", None, None),
            (2, 1, 2, "a", "c", 0, 7),
            (0, 1, 3, "b", None, 300_000_000, 7),
            (3, 2, 1, None, None, None, None),
        ],
    )


def test_gap_of_exactly_30_minutes_continues_session(run):
    event_rows = events(
        "event_time url account_id product_id event_type",
        (minute(0), None, 7, 1, "product_view"),
        (minute(30), "/b", None, 1, "purchase"),
        (minute(61), "/c"),
    )
    assert_same_rows(
        run("device_sessions", shop_events=event_rows),
        [
            (1, 1, minute(0), minute(30), 2, 1, None, 7, True),
            (1, 2, minute(61), minute(61), 1, 0, "/c", None, False),
        ],
    )


def test_concurrent_sessions_span_midnight_and_exclude_adjacent_sessions(run):
    starts = [(1, 0), (2, 30), (3, 1430), (4, 1435), (4, 1436)]
    event_rows = events(
        "device_id event_time", *((device, minute(t)) for device, t in starts)
    )
    assert_same_rows(
        run("peak_concurrent_sessions", shop_events=event_rows),
        [(MONDAY.date(), 2, minute(1435)), (day(1).date(), 2, day(1))],
    )


def test_event_paths_overlap_skip_null_types_and_stop_at_session_gap(run):
    times = map(minute, [0, 10, 20, 30, 40, 50, 60, 91])
    event_rows = events("event_time event_type", *zip(times, [*"abcab", None, *"de"]))
    shares = {"abc": 0.5, "abd": 0.5, "bca": 1.0, "cab": 1.0}
    expected = [(*path, 1, 1, share) for path, share in shares.items()]
    assert_same_rows(run("common_event_paths", shop_events=event_rows), expected)


def test_funnel_counts_ordered_steps_within_one_day_of_first_view(run):
    histories = [
        {0: "product_view", 1: "add_to_cart", 2: "checkout", 1440: "purchase"},
        {0: "product_view", 1: "checkout", 2: "add_to_cart", 3: "purchase"},
        {0: "product_view", 600: "product_view", 1441: "add_to_cart"},
    ]
    steps = [
        (n, minute(t), step)
        for n, history in enumerate(histories)
        for t, step in history.items()
    ]
    event_rows = events("device_id event_time event_type", *steps)
    assert_same_rows(
        run("purchase_funnel", shop_events=event_rows), [(MONDAY.date(), 3, 2, 1, 1)]
    )


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_devices(run):
    web_client = {"platform": "web", "country": "DE"}
    event_rows = events("event_type account_id client", ("a", 7, web_client), ("a",))
    assert_same_rows(
        run("audience_cube", shop_events=event_rows).filter(
            "omitted IN (0, 3, 5, 6, 7)"
        ),
        [
            (0, "web", "DE", "a", 1, 1, 1),
            (0, None, None, "a", 1, 1, 0),
            (3, "web", None, None, 1, 1, 1),
            (3, None, None, None, 1, 1, 0),
            (5, None, "DE", None, 1, 1, 1),
            (5, None, None, None, 1, 1, 0),
            (6, None, None, "a", 2, 1, 1),
            (7, None, None, None, 2, 1, 1),
        ],
    )


def test_rolling_counts_drop_devices_after_7_and_28_days(run):
    visits = [(1, day(0)), (2, day(6)), (3, day(7)), (3, day(27)), (3, day(28))]
    assert_same_rows(
        run(
            "rolling_active_devices",
            shop_events=events("device_id event_time", *visits),
        ),
        [
            (day(0).date(), 1, 1, 1, 1),
            (day(6).date(), 1, 2, 2, 1),
            (day(7).date(), 1, 2, 3, 1),
            (day(27).date(), 1, 1, 3, 0),
            (day(28).date(), 1, 1, 2, 0),
        ],
    )


def test_crawler_detection_requires_18_active_hours_in_one_day(run):
    hours = [
        *((1, hour) for hour in [*range(18), 30]),
        *((2, hour) for hour in range(7, 41)),
    ]
    event_rows = events(
        "device_id event_time", *((device, minute(60 * hour)) for device, hour in hours)
    )
    assert_same_rows(
        run("crawler_devices", shop_events=event_rows), [(1, MONDAY.date(), 1, 19, 0)]
    )


def test_pivot_fills_zeros_and_returns_null_rate_without_views(run):
    event_rows = events(
        "product_id event_time event_type",
        (1, day(0), "product_view"),
        (1, day(0), "search"),
        (1, day(6), "add_to_cart"),
        (1, day(6), "add_to_cart"),
        (1, day(7), "remove_from_cart"),
    )
    assert_same_rows(
        run("product_event_pivot", shop_events=event_rows),
        [(1, MONDAY.date(), 1, 2, 0, 2.0), (1, day(7).date(), 0, 0, 1, None)],
    )


def test_load_percentiles_interpolate_and_skip_invalid_times(run):
    event_rows = events("load_ms", *zip([100, 200, 600, -1, None]))
    assert_same_rows(
        run("load_time_percentiles", shop_events=event_rows),
        [(MONDAY.date(), None, 3, 200.0, 560.0, 592.0, 300.0, sqrt(70_000))],
    )


def test_lateness_is_negative_when_source_clock_is_ahead(run):
    payments = table(
        "paid_at received_at", (minute(1), minute(0)), (minute(0), minute(9))
    )
    assert_same_rows(
        run("feed_lateness", payments=payments, shop_events=[], account_updates=[]),
        [("payments", MONDAY.date(), 2, -60.0, 240.0, 510.0, 534.0, 540.0)],
    )


def test_anomaly_requires_deviation_above_six_from_constant_baseline(run):
    one_am = day(14).replace(hour=1)
    event_rows = events(
        "received_at", *zip([*map(day, range(14)), *[day(14)] * 8, *[one_am] * 6])
    )
    assert_same_rows(
        run("traffic_anomalies", shop_events=event_rows),
        [(None, day(14), 8, 1.0, 0.0, True), (None, one_am, 6, 0.0, 0.0, False)],
    )


def test_profile_breaks_ties_lexicographically_and_measures_length_in_code_points(run):
    event_rows = events("load_ms url", (9, ""), (10, "é😀"), (9,), (10,), ())
    profile_df = run("profile_event_columns", shop_events=event_rows)
    assert_same_rows(
        profile_df.filter("column_name IN ('load_ms', 'url', 'props')"),
        [
            ("load_ms", 10, 2, 2, 9, 10, "10", 4),
            ("url", 10, 6, 2, 0, 2, "", 2),
            ("props", 10, 10, 0, None, None, None, None),
        ],
    )


def test_viewed_product_with_cancelled_purchase_is_viewed_only(run):
    views = [("product_view", 7, 1), ("product_view", 7, 2), ("product_view", None, 3)]
    result = run(
        "viewed_and_bought_sets",
        shop_events=events("event_type account_id product_id", *views),
        purchases=[
            purchase(1, 0, account_id=7),
            purchase(2, 0, account_id=7, status="cancelled"),
        ],
        purchase_lines=table(
            "purchase_id product_id quantity", (1, 1, 1), (1, 3, 1), (2, 2, 1)
        ),
    )
    assert_same_rows(
        result, [(7, 1, "both"), (7, 2, "viewed_only"), (7, 3, "bought_only")]
    )


def test_utm_parameters_are_url_decoded_unless_malformed(run):
    urls = [
        "/?utm_source=News+Letter&utm_campaign=%C3%89t%C3%A9",
        "/?utm_campaign=été&utm_source=news%20letter&utm_source=second",
        "/?utm_source=A+%2",
        "/#?utm_source=fragment",
        "/?utm_source=",
    ]
    assert_same_rows(
        run("campaign_landings", shop_events=events("url", *zip(urls))),
        [
            (MONDAY.date(), "news letter", "été", 2, 1),
            (MONDAY.date(), "a+%2", None, 1, 1),
        ],
    )


def test_last_touch_attribution_matches_device_or_account_within_seven_days(run):
    result = run(
        "last_touch_attribution",
        shop_events=events(
            "event_time url device_id account_id",
            (day(0), "/?utm_source=Mail", 1),
            (day(1), "/?utm_source=ads", 2, 7),
        ),
        purchases=[
            purchase(1, 7, device_id=1),
            purchase(2, 7, device_id=1, account_id=7),
            purchase(3, 7.001, device_id=1),
        ],
    )
    expected = [
        (1, 0, 0, day(0), "mail"),
        (2, 0, 1, day(1), "ads"),
        (3, 0, None, None, None),
    ]
    assert_same_rows(result, expected)


def test_experiment_excludes_devices_in_both_arms_and_pre_exposure_purchases(run):
    arms = {"control": [1, 2, 5], "treatment": [3, 4, 5]}
    exposures = [
        (n, day(1), None, [{"name": "x", "arm": arm}])
        for arm in arms
        for n in arms[arm]
    ]
    purchases = [
        (1, day(0), "purchase"),
        (3, day(1), "purchase"),
        (5, day(2), "purchase"),
    ]
    event_rows = events(
        "device_id event_time event_type experiments", *exposures, *purchases
    )
    expected = [("x", 1, 2, 2, 0, 1, 0.5 / sqrt(0.25 * 0.75))]
    assert_same_rows(run("experiment_readout", shop_events=event_rows), expected)
