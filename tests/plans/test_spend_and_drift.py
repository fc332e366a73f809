from datetime import date, datetime

import numpy as np

from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.shop_rows import purchase
from tests.support.tables import read_table_rows
from tillworks.plans.models.spend import buyer_spend_forecast

SPEND_SQL = """
SELECT account_id, sum(total_cents) FILTER (placed_at < '2024-03-04')::BIGINT AS history_cents,
       sum(if(placed_at >= '2024-03-04', total_cents, 0))::BIGINT AS actual_cents
FROM purchases
WHERE account_id IS NOT NULL AND total_cents > 0 AND status != 'cancelled'
      AND placed_at < '2024-04-01'
GROUP BY account_id
HAVING history_cents IS NOT NULL
"""


def test_every_buyer_with_history_gets_finite_forecast(spark, any_dir):
    result = buyer_spend_forecast(spark, any_dir)
    assert assert_matches_sql(result.drop("forecast_cents"), SPEND_SQL, any_dir)
    assert all(1 <= row[-1] < float("inf") for row in collect_rows(result))


def test_forecast_beats_past_spend_and_mean_baselines(spark, sample_dir):
    rows = collect_rows(buyer_spend_forecast(spark, sample_dir("sf0.1")))
    _, history, actual, forecast = map(np.array, zip(*rows))

    def deviance(predicted):
        return (
            actual * np.log(np.maximum(actual, 1) / predicted) - actual + predicted
        ).sum()

    baseline = np.maximum(history * 4 / 9, 1)
    assert deviance(forecast) < 0.85 * min(
        deviance(baseline), deviance(baseline.mean())
    )


def test_forecast_ignores_holdout_purchases_and_is_lowest_for_dormant_buyers(
    run, sample_dir
):
    rows = read_table_rows(sample_dir("sf0.01"), "purchases")
    rows += [purchase(-i, -400, account_id=-i, total_cents=10_000) for i in range(1, 9)]
    train_rows = [row for row in rows if row["placed_at"] < datetime(2024, 3, 4)]
    forecasts = [
        collect_rows(
            run("buyer_spend_forecast", purchases=purchases)[
                "account_id", "forecast_cents"
            ]
        )
        for purchases in (rows, train_rows)
    ]
    assert_same_rows(*forecasts)
    assert min(forecasts[0], key=lambda row: row[1])[0] < 0


def test_drift_is_measured_against_previous_four_weeks(run):
    specs = [
        (0, 1, "web"),
        (1, 3, "web"),
        (28, 2, "web"),
        (29, 4, "Web"),
        (34, 4, None),
    ]
    specs.append((63, 9, "too late for a baseline"))
    rows = [
        purchase(offset, offset, total_cents=cents, channel=channel)
        for offset, cents, channel in specs
    ]
    week_and_counts = date(2024, 1, 29), 3, 2
    assert_same_rows(
        run("weekly_drift_report", purchases=rows, shop_events=[]),
        [
            ("total_cents", *week_and_counts, 0.0, 0.0, 2 / 3),
            ("channel", *week_and_counts, 1 / 3, 0.0, 0.5),
            ("ship_country", *week_and_counts, 1.0, 1.0, None),
        ],
    )
