"""Two-week forecast of daily demand per category, for purchase planning.

Most categories have too few sales to estimate their own trend or weekly seasonality, so the
forecast is top-down:

    total units that day  x  category share  x  category weekday factor

All history is used, with exponentially decaying weights. The trend, share and weekday factor are
each shrunk towards a stable prior, with less shrinkage as more data is available. Throughout,
``day`` is the offset from the first forecast day.
"""

from datetime import date

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import array_median, sum_or_zero
from tillworks.functions.times import date_literal, day_of
from tillworks.plans.views import read_sold_lines
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize

FORECAST_START = date(2024, 3, 18)
HORIZON_WEEKS = 2
HALF_LIFE_DAYS = 84
RECENT_WEEKS = 2
# Prior strengths: the volumes at which a category's recent level and weekday pattern get 50% weight.
LEVEL_PRIOR_UNITS = 400
WEEKDAY_PRIOR_UNITS = 10_000
# Ridge penalty on the slope, in squared days: halves the trend at about three weeks of history.
SLOPE_PRIOR = 800
FIT_STEPS = 3
# A day above this multiple of the rolling median plus this margin is an outlier, e.g. a bulk order.
SPIKE_FACTOR = 3
SPIKE_MARGIN_UNITS = 20


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily units per category for the two weeks from ``start``.

    The model is fitted only on demand before ``start``, so the comparison is out of sample.
    """
    demand = materialize(_aggregate_daily_demand(spark, data_dir, start))
    history = _replace_spikes(demand.filter(F.col("day") < 0))
    daily_totals = _collect_total_daily_units(history)
    return (
        _aggregate_category_stats(history)
        .withColumn("day", F.explode(F.lit(list(range(7 * HORIZON_WEEKS)))))
        .join(demand, ["category_id", "day"], "left")
        .select(
            "category_id",
            F.date_add(date_literal(start), F.col("day")).alias("forecast_day"),
            F.zeroifnull("units").alias("actual_units"),
            _forecast_units(daily_totals).alias("forecast_units"),
        )
    )


def _aggregate_daily_demand(
    spark: SparkSession, data_dir: str, start: date
) -> DataFrame:
    return (
        read_sold_lines(spark, data_dir)
        .groupBy(
            "product_id",
            F.datediff(day_of("placed_at"), date_literal(start)).alias("day"),
        )
        .agg(F.sum("quantity").alias("units"))
        .join(
            read_table(spark, data_dir, "products").dropna(subset="category_id"),
            "product_id",
        )
        .groupBy("category_id", "day")
        .agg(F.sum("units").alias("units"))
    )


def _replace_spikes(history: DataFrame) -> DataFrame:
    """Replace spikes with the centred rolling median, preserving sustained increases."""
    # Window partitions are small: at most one row per category and calendar day.
    window = Window.partitionBy("category_id").orderBy("day").rowsBetween(-3, 3)
    units = F.col("units")
    median = array_median("nearby")
    return history.withColumn("nearby", F.collect_list(units).over(window)).withColumn(
        "units", F.when(_is_spike(units, median), median).otherwise(units)
    )


def _is_spike(
    units: Column | np.ndarray, median: Column | np.ndarray
) -> Column | np.ndarray:
    return units > SPIKE_FACTOR * median + SPIKE_MARGIN_UNITS


def _decay_weight(day: Column | np.ndarray) -> Column | np.ndarray:
    return 2 ** (day / HALF_LIFE_DAYS)


def _collect_total_daily_units(history: DataFrame) -> np.ndarray:
    """Collect total units across categories for every day since the first sale, oldest first."""
    # Safe to collect: at most one row per calendar day.
    days, units = (
        c.to_numpy() for c in history.groupBy("day").sum("units").toArrow().columns
    )
    daily_totals = np.zeros(-days.min(initial=-1))
    daily_totals[days] = units
    return daily_totals


def _aggregate_category_stats(history: DataFrame) -> DataFrame:
    """Sum each category's decay-weighted units into ``total``, ``recent`` and ``by_weekday``."""
    day = F.col("day")

    def sum_weighted_units(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("units") * _decay_weight(day)))

    return history.groupBy("category_id").agg(
        sum_weighted_units(F.lit(True)).alias("total"),
        sum_weighted_units(day >= -7 * RECENT_WEEKS).alias("recent"),
        F.array(*(sum_weighted_units(F.pmod(day, 7) == n) for n in range(7))).alias(
            "by_weekday"
        ),
    )


def _forecast_units(daily_totals: np.ndarray) -> Column:
    """Build the expression for a category's forecast units on ``day`` from its statistics."""
    days = np.arange(-len(daily_totals), 0)
    weighted = daily_totals * _decay_weight(days)
    day = F.col("day")
    total = F.col("total")
    grand_total = float(weighted.sum()) or 1.0
    expected_recent = total * (float(weighted[-7 * RECENT_WEEKS :].sum()) / grand_total)
    level_factor = (F.col("recent") + LEVEL_PRIOR_UNITS) / (
        expected_recent + LEVEL_PRIOR_UNITS
    )

    prior_share = F.lit((np.bincount(days % 7, weighted, 7) / grand_total).tolist())[
        day % 7
    ]
    smoothed_units = F.col("by_weekday")[day % 7] + WEEKDAY_PRIOR_UNITS * prior_share
    weekday_factor = F.coalesce(
        F.try_divide(smoothed_units, (total + WEEKDAY_PRIOR_UNITS) * prior_share),
        F.lit(1.0),
    )
    return (
        F.lit(_forecast_total_daily_units(daily_totals).tolist())[day]
        * (total / grand_total * level_factor)
        * weekday_factor
    )


def _forecast_total_daily_units(daily_totals: np.ndarray) -> np.ndarray:
    """Extrapolate a linear trend with multiplicative weekly seasonality, fitted alternately."""
    # A spike spread across many categories is only detectable in the total.
    median = np.median(
        sliding_window_view(np.pad(daily_totals, 3, "reflect"), 7), axis=1
    )
    daily_totals, days = np.where(
        _is_spike(daily_totals, median), median, daily_totals
    ), np.arange(-len(daily_totals), 0)
    # Down-weight zero-sales days after an isolated early sale, when the shop was not yet trading.
    ramp_up = np.minimum((np.cumsum(daily_totals) + 1) / (daily_totals.max() + 1), 1)
    weights = _decay_weight(days) * ramp_up
    seasonality = np.ones(7)
    for _ in range(FIT_STEPS):
        regressors = seasonality[days % 7] * np.stack([np.ones(len(days)), days])
        gram_matrix = regressors * weights @ regressors.T + np.diag([0, SLOPE_PRIOR])
        level, slope = np.linalg.solve(gram_matrix, regressors * weights @ daily_totals)
        trend = np.maximum(level + slope * days, 0)
        actual, expected = (
            np.bincount(days % 7, weights * units, 7) + 1
            for units in (daily_totals, trend)
        )
        seasonality = actual / expected
    forecast_days = np.arange(7 * HORIZON_WEEKS)
    return np.maximum(level + slope * forecast_days, 0) * seasonality[forecast_days % 7]
