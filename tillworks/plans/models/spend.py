"""Spend forecast for existing buyers: expected purchase count times average order value.

Most buyers have only one or two purchases, too few to estimate either reliably. Both estimates are
therefore shrunk towards the population, with less shrinkage for buyers with more history: the rate
by empirical Bayes (Robbins, 1956), and the order value by credibility weighting (Buhlmann, 1967).
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero
from tillworks.functions.times import date_literal, day_of, start_of_day
from tillworks.plans.views import read_account_purchases
from tillworks.sources.workspace import materialize_with_metrics

FORECAST_START = date(2024, 3, 4)
HORIZON_DAYS = 28
# Purchase rates are estimated from this many days before the forecast start.
LOOKBACK_DAYS = 182
# Rate grid size and EM iteration count. Stopping early keeps the mixture weights smooth.
RATE_LEVELS, FIT_STEPS = 400, 50
# Maximum weight of the population mean order value, measured in a buyer's own purchases.
MAX_PRIOR_PURCHASES = 20


def buyer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each buyer's forecast and actual spend for the ``horizon_days`` from ``start``.

    The forecast uses only purchases before ``start``; buyers without any are omitted.
    Cancelled and free purchases are excluded. Forecasts are floored at one cent.
    """
    total_cents = F.col("total_cents")
    age_days = F.datediff(date_literal(start), day_of("placed_at"))
    buyers, metrics = materialize_with_metrics(
        read_account_purchases(spark, data_dir)
        .where(
            (total_cents > 0)
            & (F.col("placed_at") < start_of_day(start + timedelta(horizon_days)))
        )
        .groupBy("account_id")
        .agg(
            F.sum(F.when(age_days > 0, total_cents)).alias("history_cents"),
            sum_or_zero(F.when(age_days <= 0, total_cents)).alias("actual_cents"),
            F.var_samp(F.when(age_days > 0, total_cents)).alias("variance"),
            F.count_if(age_days > 0).alias("n_ever"),
            F.count_if(age_days.between(1, LOOKBACK_DAYS)).alias("n_recent"),
            F.max(age_days).alias("days_known"),
        )
        .where("n_ever > 0")
        .withColumn("is_new", F.col("days_known") <= LOOKBACK_DAYS),
        n_days=F.least(F.max("days_known"), F.lit(LOOKBACK_DAYS)),
    )
    forecast = (
        F.col("rate") * horizon_days / metrics["n_days"] * _smoothed_order_value(buyers)
    )
    return buyers.join(_estimate_purchase_rates(buyers), ["is_new", "n_recent"]).select(
        "account_id",
        "history_cents",
        "actual_cents",
        F.greatest(forecast, F.lit(1.0)).alias("forecast_cents"),
    )


def _estimate_purchase_rates(buyers: DataFrame) -> DataFrame:
    """Estimate the expected purchases per observation period for each cohort and observed count.

    The histogram is safe to collect: N purchases yield at most about sqrt(2N) distinct counts.
    """
    histogram = buyers.groupBy("is_new", "n_recent").count().toArrow().to_pandas()
    histogram = histogram.sort_values("n_recent", ignore_index=True).assign(rate=0.0)
    for is_new, cohort in histogram.groupby("is_new"):
        histogram.loc[cohort.index, "rate"] = _fit_posterior_rates(cohort, is_new)
    return buyers.sparkSession.createDataFrame(pa.table(histogram))


def _fit_posterior_rates(cohort: pd.DataFrame, is_new: bool) -> np.ndarray:
    """Fit a Poisson mixture by expectation-maximisation; return each count's posterior mean rate."""
    counts = cohort["n_recent"].to_numpy()
    n_buyers = cohort["count"].to_numpy()
    rate_grid = np.geomspace(0.05, 2 * counts.max() + 2, RATE_LEVELS)
    # New buyers are only observed once they purchase, so their likelihood is zero-truncated.
    likelihood = (
        np.outer(counts, np.log(rate_grid))
        - rate_grid
        - is_new * np.log(-np.expm1(-rate_grid))
    )
    likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
    weights = np.minimum(rate_grid, 1)
    for _ in range(FIT_STEPS):
        posterior = likelihood * weights / (likelihood @ weights)[:, None]
        weights = n_buyers @ posterior
    return posterior @ rate_grid


def _smoothed_order_value(buyers: DataFrame) -> Column:
    buyer_mean = F.col("history_cents") / F.col("n_ever")
    moments = buyers.agg(
        F.avg(buyer_mean),
        F.var_pop(buyer_mean),
        F.avg("variance"),
        F.avg(1 / F.col("n_ever")),
    )
    prior_mean, var_of_means, within_var, mean_inverse_count = (
        value or 0 for value in moments.first()
    )
    between_var = max(
        var_of_means - within_var * mean_inverse_count, within_var / MAX_PRIOR_PURCHASES
    )
    prior_weight = within_var / between_var if within_var else MAX_PRIOR_PURCHASES
    return (F.col("history_cents") + prior_weight * prior_mean) / (
        F.col("n_ever") + prior_weight
    )
