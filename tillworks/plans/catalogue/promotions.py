"""Promotion coverage, exposure and sales uplift.

A promotion is active from ``starts_at`` (inclusive) to ``ends_at`` (exclusive), and is open-ended
if ``ends_at`` is null. Promotions with ``ends_at <= starts_at`` are ignored.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.times import MICROS_PER_DAY, micros_between, start_of_day
from tillworks.operators.intervals import interval_join, label_contiguous_periods
from tillworks.plans.views import (
    get_sales_date_range,
    shop_events,
    read_sold_lines,
    deduplicate_events,
)
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize


def promotion_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product view to every promotion active at view time, to measure exposure.

    ``is_best`` flags the largest discount for each view, with ties going to the lowest promotion id.
    """
    views = deduplicate_events(
        shop_events(spark, data_dir, "product_view"), "product_id", "event_time"
    )
    promotions = read_table(spark, data_dir, "promotions")
    discount_window = Window.partitionBy("event_id").orderBy(
        F.desc("percent_off"), "promo_id"
    )
    return (
        interval_join(
            views, promotions, ["product_id"], "event_time", "starts_at", "ends_at"
        )
        .select("event_id", "promo_id", "product_id", "percent_off")
        .withColumn("is_best", F.row_number().over(discount_window) == 1)
    )


def promotion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's contiguous discount periods, to identify always-discounted products.

    Overlapping or adjacent promotions are merged. ``period_end`` is null for an open-ended period.
    """
    promotions = read_table(spark, data_dir, "promotions")
    is_bounded = F.every(F.col("ends_at").isNotNull())
    return (
        label_contiguous_periods(
            promotions, ["product_id"], "starts_at", "ends_at", "promo_id"
        )
        .groupBy("product_id", "period_start")
        .agg(
            F.when(is_bounded, F.max("ends_at")).alias("period_end"),
            F.count("*").alias("n_promotions"),
            F.max("percent_off").alias("max_percent_off"),
        )
    )


def promotion_uplift(
    spark: SparkSession, data_dir: str, period: tuple[date, date] | None = None
) -> DataFrame:
    """Compare each promoted product's sales rate during and outside its promotions.

    ``uplift`` is the ratio of the two rates, and is null for a product that sold only on promotion.
    It does not control for confounders, so it flags promotions to investigate but is not causal.
    ``period`` is an inclusive date range that defaults to the dates of the first and last sale.
    """
    period = period or get_sales_date_range(spark, data_dir)
    first_day = period[0]
    end_day = period[1] + timedelta(days=1)
    start = start_of_day(first_day)
    end = start_of_day(end_day)
    promo_periods = materialize(
        promotion_coverage(spark, data_dir)
        .select(
            "product_id", F.greatest("period_start", start), F.least("period_end", end)
        )
        .toDF("product_id", "since", "until")
        .filter(F.col("since") < F.col("until"))
    )
    lines = (
        read_sold_lines(spark, data_dir)
        .filter((F.col("placed_at") >= start) & (F.col("placed_at") < end))
        .select("product_id", "placed_at", "quantity")
    )
    promoted_lines = interval_join(
        lines, promo_periods, ["product_id"], "placed_at", "since", "until"
    )

    promoted_days = F.col("promoted_days")
    promoted_units = F.zeroifnull("promoted_units")
    baseline_days = (end_day - first_day).days - promoted_days
    baseline_units = F.zeroifnull("all_units") - promoted_units
    return (
        promo_periods.groupBy("product_id")
        .agg(
            (F.sum(micros_between("since", "until")) / MICROS_PER_DAY).alias(
                "promoted_days"
            )
        )
        .join(_units(promoted_lines, "promoted_units"), "product_id", "left")
        .join(_units(lines, "all_units"), "product_id", "left")
        .select(
            "product_id",
            "promoted_days",
            promoted_units.alias("promoted_units"),
            baseline_units.alias("other_units"),
            F.try_divide(
                promoted_units * baseline_days, baseline_units * promoted_days
            ).alias("uplift"),
        )
    )


def _units(lines: DataFrame, output_col: str) -> DataFrame:
    return lines.groupBy("product_id").agg(F.sum("quantity").alias(output_col))
