"""Test that models beat simple baselines on holdout data, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import write_tables
from tillworks.plans.catalogue.promotions import promotion_uplift
from tillworks.plans.models.chargebacks import chargeback_scores
from tillworks.plans.models.demand import category_demand_forecast
from tillworks.plans.models.elasticity import category_price_elasticity
from tillworks.plans.models.recommendations import product_recommendations
from tillworks.plans.models.segments import account_clusters

SCORING_START = datetime(2024, 3, 1)
HOLDOUT_START = date(2024, 3, 18)

SALES_SQL = """
    SELECT account_id, product_id, category_id, placed_at::DATE, quantity
    FROM purchase_lines JOIN purchases USING (purchase_id) JOIN products USING (product_id)
    WHERE quantity > 0 AND status <> 'cancelled'
"""
LATER_CAPTURES_SQL = """
    SELECT payment_id, chargeback FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
        AND kind = 'capture' AND paid_at >= '2024-03-01'
"""
BUYERS_SQL = """
    SELECT account_id, count(*), sum(total_cents)::BIGINT,
           max(max(placed_at::DATE)) OVER () - max(placed_at::DATE)
    FROM purchases
    WHERE account_id IS NOT NULL AND status <> 'cancelled'
    GROUP BY account_id
"""


def test_chargeback_risk_meets_holdout_auc_threshold(spark, sample_dir, tmp_path):
    scores = collect_rows(chargeback_scores(spark, sample_dir("sf0.1"), str(tmp_path)))
    negatives, positives = (
        np.array([risk for _, risk, label in scores if label == n]) for n in (0, 1)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.72
    assert len(list(tmp_path.glob("chargeback_models/*/metadata"))) == 1


def test_chargeback_risk_ignores_holdout_labels(spark, odd_rows, odd_dir, tmp_path):
    scores = collect_rows(chargeback_scores(spark, odd_dir))
    assert_same_rows(
        [(key, label) for key, _, label in scores], run_sql(LATER_CAPTURES_SQL, odd_dir)
    )
    assert all(0 <= risk <= 1 for _, risk, _ in scores)

    relabelled = [
        payment | {"chargeback": 1} if payment["paid_at"] >= SCORING_START else payment
        for payment in odd_rows["payments"]
    ]
    data_dir = write_tables(
        tmp_path, payments=relabelled, purchases=odd_rows["purchases"]
    )
    rescored = {
        key: risk for key, risk, _ in collect_rows(chargeback_scores(spark, data_dir))
    }
    assert rescored == pytest.approx({key: risk for key, risk, _ in scores})


@pytest.mark.parametrize("label", [0, 1, None])
def test_chargeback_risk_with_single_class_or_no_labels(
    spark, odd_rows, tmp_path, label
):
    payments = [payment | {"chargeback": label} for payment in odd_rows["payments"]]
    data_dir = write_tables(tmp_path, payments=payments, purchases=[])
    scores = collect_rows(chargeback_scores(spark, data_dir))
    assert {risk for _, risk, _ in scores} == {0.5 if label is None else label}


def _purchases_by_account(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for account, product, _, day, _ in collect_rows(run_sql(SALES_SQL, data_dir)):
        if account is not None:
            (train if day < HOLDOUT_START else holdout)[account].add(product)
    return train, holdout


def _run_and_check_recommendations(spark, data_dir, train):
    recommended = defaultdict(dict)
    for account, rank, product in collect_rows(
        product_recommendations(spark, data_dir)
    ):
        recommended[account][product] = rank
    assert set(recommended) <= set(train)
    all_products = set().union(*train.values())
    for account, products in train.items():
        candidates = all_products - products
        assert set(recommended[account]) <= candidates
        assert sorted(recommended[account].values()) == list(
            range(1, min(len(candidates), 10) + 1)
        )
    return recommended


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train, holdout = _purchases_by_account(sample_dir("sf0.1"))
    recommended = _run_and_check_recommendations(spark, sample_dir("sf0.1"), train)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    for account, products in train.items():
        baseline = islice(
            (product for product in best_sellers if product not in products), 10
        )
        hits += not holdout[account].isdisjoint(recommended[account])
        baseline_hits += not holdout[account].isdisjoint(baseline)
    assert hits > 1.15 * baseline_hits


def test_recommendations_fill_top_ten_unless_candidates_run_out(
    spark, odd_rows, tiny_slices, tmp_path
):
    purchase = {
        "purchase_id": 900,
        "account_id": 900,
        "placed_at": SCORING_START,
        "status": "open",
    }
    lines_for_most_products = [
        {
            "purchase_id": 900,
            "line_no": line_no,
            "product_id": row["product_id"],
            "quantity": 1,
        }
        for line_no, row in enumerate(odd_rows["products"][3:])
    ]
    data_dir = write_tables(
        tmp_path,
        products=odd_rows["products"],
        purchases=[*odd_rows["purchases"], purchase],
        purchase_lines=odd_rows["purchase_lines"] + lines_for_most_products,
    )
    train, _ = _purchases_by_account(data_dir)
    recommended = _run_and_check_recommendations(spark, data_dir, train)
    assert (
        min(map(len, recommended.values())) < 10 == max(map(len, recommended.values()))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_ordered_by_spend(spark, sample_dir, scale):
    result = collect_rows(account_clusters(spark, sample_dir(scale)))
    assert_same_rows(
        [row[:4] for row in result], run_sql(BUYERS_SQL, sample_dir(scale))
    )

    log_features = np.log1p(np.maximum([row[1:4] for row in result], 0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row[4] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (
        centroids[0, 1] == centroids[:, 1].min()
        and centroids[4, 1] == centroids[:, 1].max()
    )


def test_segments_handle_edge_cases(spark, odd_dir):
    result = collect_rows(account_clusters(spark, odd_dir))
    assert_same_rows([row[:4] for row in result], run_sql(BUYERS_SQL, odd_dir))
    assert {row[4] for row in result} <= set(range(5))


def test_identical_buyers_share_a_segment(spark, tmp_path):
    purchase = {"placed_at": SCORING_START, "status": "open", "total_cents": 7}
    purchases = [purchase | {"purchase_id": n, "account_id": n} for n in range(9)]
    result = account_clusters(spark, write_tables(tmp_path, purchases=purchases))
    assert_same_rows(result, [(n, 1, 7, 0, 0) for n in range(9)])


def _run_and_check_forecast(spark, data_dir, start):
    demand = Counter()
    for _, _, category, day, quantity in collect_rows(run_sql(SALES_SQL, data_dir)):
        demand[category, (day - start).days] += quantity
    train_categories = {
        category for category, day in demand if day < 0 and category is not None
    }
    forecast = collect_rows(category_demand_forecast(spark, data_dir, start))
    result = [
        (category, (day - start).days, *units) for category, day, *units in forecast
    ]
    expected = [
        (category, day, demand[category, day])
        for category in train_categories
        for day in range(14)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row[3] < float("inf") for row in result)
    return result, demand


@pytest.mark.parametrize("weeks_earlier", [0, 4])
def test_forecast_beats_mean_and_seasonal_naive_baselines(
    spark, sample_dir, weeks_earlier
):
    start = HOLDOUT_START - timedelta(weeks=weeks_earlier)
    result, demand = _run_and_check_forecast(spark, sample_dir("sf0.1"), start)
    squared_errors = np.zeros(3)
    for category, day, actual, forecast in result:
        recent_mean = sum(demand[category, offset] for offset in range(-28, 0)) / 28
        squared_errors += (
            np.array([forecast, recent_mean, demand[category, day % 7 - 7]]) - actual
        ) ** 2
    assert squared_errors[0] < squared_errors[1:].min()


def test_forecast_ignores_bulk_orders(spark, tmp_path):
    """Forty categories sell two units a day, with a large spike in one and a smaller one in all."""
    quantities = {
        (days_ago, product): 2 for days_ago in range(1, 57) for product in range(40)
    }
    quantities |= {(50, 0): 100_000} | {(5, product): 20 for product in range(40)}
    start = datetime.combine(HOLDOUT_START, datetime.min.time())
    data_dir = write_tables(
        tmp_path,
        products=[
            {"product_id": product, "category_id": product} for product in range(40)
        ],
        purchases=[
            {
                "purchase_id": days_ago,
                "placed_at": start - timedelta(days_ago),
                "status": "open",
            }
            for days_ago in range(1, 57)
        ],
        purchase_lines=[
            {"purchase_id": days_ago, "product_id": product, "quantity": quantity}
            for (days_ago, product), quantity in quantities.items()
        ],
    )
    forecast = [
        row[3] for row in collect_rows(category_demand_forecast(spark, data_dir))
    ]
    assert forecast == pytest.approx([2] * 40 * 14, rel=0.05)


def test_forecast_handles_edge_cases(spark, odd_dir):
    assert _run_and_check_forecast(spark, odd_dir, HOLDOUT_START)[0]


def test_elasticity_uses_within_product_price_changes(spark, tmp_path):
    """Both products sell about 20% less at a 10% higher price; the pricier one sells far more."""
    days = [datetime(2024, 1, 1), datetime(2024, 1, 2)]
    sales = [(1, 0, 95, 11), (1, 1, 105, 9), (2, 0, 950, 110), (2, 1, 1050, 90)]
    data_dir = write_tables(
        tmp_path,
        products=[{"product_id": product, "category_id": 7} for product in (1, 2)],
        purchases=[
            {"purchase_id": n, "placed_at": days[n], "status": "open"} for n in (0, 1)
        ],
        price_changes=[
            {
                "price_id": price,
                "product_id": product,
                "valid_from": days[n],
                "price_cents": price,
            }
            for product, n, price, _ in sales
        ],
        purchase_lines=[
            {"purchase_id": n, "product_id": product, "quantity": units}
            for product, n, _, units in sales
        ],
    )
    result = category_price_elasticity(
        spark, data_dir, (days[0].date(), days[1].date())
    )
    assert collect_rows(result) == [(7, 2, 220, pytest.approx(-2, abs=0.01))]


@pytest.mark.parametrize("job", [product_recommendations, category_demand_forecast])
def test_holdout_purchases_do_not_leak(spark, odd_rows, odd_dir, tmp_path, job):
    train_rows = [
        row for row in odd_rows["purchases"] if row["placed_at"].date() < HOLDOUT_START
    ]
    data_dir = write_tables(tmp_path, **odd_rows | {"purchases": train_rows})
    train_only_df, full_df = (
        job(spark, path).drop("actual_units") for path in (data_dir, odd_dir)
    )
    assert_same_rows(train_only_df, full_df)


def forecast_total(spark, base_dir, daily_units):
    """Return the total two-week forecast for one category, given its daily sales history."""
    start = datetime(2024, 3, 18)
    day_offsets = range(len(daily_units), 0, -1)
    data_dir = write_tables(
        base_dir,
        products=[{"product_id": 1, "category_id": 1}],
        purchases=[
            {
                "purchase_id": days_ago,
                "placed_at": start - timedelta(days_ago),
                "status": "open",
            }
            for days_ago in day_offsets
        ],
        purchase_lines=[
            {"purchase_id": days_ago, "product_id": 1, "quantity": units}
            for days_ago, units in zip(day_offsets, daily_units)
        ],
    )
    return sum(
        row[3] for row in collect_rows(category_demand_forecast(spark, data_dir))
    )


def test_forecast_reflects_old_demand_but_ignores_isolated_sale(spark, tmp_path):
    assert forecast_total(spark, tmp_path, [10] * 365) == pytest.approx(140)
    assert abs(forecast_total(spark, tmp_path, [25] * 275 + [10] * 90) - 140) > 5
    assert forecast_total(
        spark, tmp_path, [1] + [0] * 900 + [1000] * 60
    ) == pytest.approx(14_000, 0.05)


def test_forecast_is_stable_with_one_more_day_of_history(spark, tmp_path):
    rising_units = list(range(10, 122, 4))
    total_27d, total_28d = (
        forecast_total(spark, tmp_path, rising_units[-n:]) for n in (27, 28)
    )
    assert total_27d == pytest.approx(total_28d, rel=0.03) and total_28d > 14 * 100


@pytest.mark.parametrize("job", [promotion_uplift, category_price_elasticity])
def test_results_do_not_depend_on_the_year(spark, odd_rows, odd_dir, tmp_path, job):
    def shift_timestamp(value):
        return value + timedelta(weeks=52) if isinstance(value, datetime) else value

    shifted_tables = {
        name: [
            {column: shift_timestamp(value) for column, value in row.items()}
            for row in rows
        ]
        for name, rows in odd_rows.items()
    }
    expected = collect_rows(job(spark, odd_dir))
    assert expected
    assert_same_rows(job(spark, write_tables(tmp_path, **shifted_tables)), expected)
