"""Audience size and reach, by device and account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero
from tillworks.functions.times import day_of, month_of, week_of
from tillworks.operators.cubes import distinct_cube
from tillworks.operators.profiling import heavy_hitters
from tillworks.operators.rolling import rolling_distinct
from tillworks.plans.views import shop_events, deduplicate_events
from tillworks.sources.store import StoredTable
from tillworks.sources.workspace import resolve_output_dir

# A HyperLogLog sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
# Flag a device as a bot at this many active hours in one day, which is implausible for a human.
CRAWLER_HOURS = 18


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube event counts and exact distinct devices and accounts by platform, country and event type.

    Distinct counts are not additive, so dashboards need every subtotal precomputed. ``omitted`` is
    the grouping id, a bitmask of rolled-up dimensions: 4 for platform, 2 for country, 1 for type.
    """
    dimensions = ["platform", "country", "event_type"]
    events = shop_events(spark, data_dir).select(
        "*", "client.platform", "client.country"
    )
    # Event counts are additive, so pre-aggregate at the finest grain before cubing.
    event_counts = (
        deduplicate_events(events, *dimensions)
        .groupBy(*dimensions)
        .count()
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("omitted"),
            F.sum("count").alias("n_events"),
        )
    )
    device_counts = distinct_cube(events, dimensions, "device_id", "n_devices")
    account_counts = distinct_cube(events, dimensions, "account_id", "n_accounts")
    return (
        event_counts.unionByName(device_counts, allowMissingColumns=True)
        .unionByName(account_counts, allowMissingColumns=True)
        .groupBy("omitted", *dimensions)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ["n_events", "n_devices", "n_accounts"]
            )
        )
    )


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily counts of new devices and of active devices over 1, 7 and 28 days.

    The ratios between these counts measure audience stickiness. Days without events have no row.
    """
    activity = shop_events(spark, data_dir).withColumn(
        "event_day", day_of("event_time")
    )
    window_days = {"active_1d": 1, "active_7d": 7, "active_28d": 28}
    counts = rolling_distinct(activity, "device_id", "event_day", window_days)
    return counts.withColumnRenamed("n_new", "new_devices")


def approx_device_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily HLL sketches and estimate distinct devices per country by day, week and month.

    Sketches are mergeable, so reach for any other period can be computed without rescanning the log.
    """
    sketch_table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/device_sketches"
    )
    sketch_table.replace(
        shop_events(spark, data_dir)
        .groupBy(day_of("event_time").alias("event_day"), "client.country")
        .agg(F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))
    )
    return estimate_reach_from_sketches(sketch_table.read())


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct devices per country by day, week and month."""
    day = F.col("event_day")
    period_starts = {"day": day, "week": week_of(day), "month": month_of(day)}
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select(F.inline(F.array(*periods)), "country", "devices")
        .groupBy("grain", "period_start", "country")
        .agg(
            F.count("*").alias("n_days"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the devices, accounts and products that dominate raw traffic, such as crawlers.

    A value is returned if it makes up at least ``min_share`` of its column's non-null values,
    including duplicate events. The sketch is only used to select candidates, so counts are exact.
    """
    columns = ["device_id", "account_id", "product_id"]
    frequent_values = heavy_hitters(shop_events(spark, data_dir), columns, min_share)
    return frequent_values.withColumnsRenamed(
        {"value": "id_value", "n_rows": "approx_count"}
    )


def crawler_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely crawlers by their active hours per day, so traffic reports can exclude them.

    ``n_events`` and ``n_purchases`` cover a device's full history; a flagged device with purchases
    is more likely a reseller bot than a crawler.
    """
    events = deduplicate_events(
        shop_events(spark, data_dir), "device_id", "event_time", "event_type"
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("event_time"))
    is_flagged = F.bit_count("hours") >= CRAWLER_HOURS
    return (
        events.groupBy("device_id", day_of("event_time").alias("event_day"))
        .agg(
            F.bit_or(hour_bit).alias("hours"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
        )
        .groupBy("device_id")
        .agg(
            F.min(F.when(is_flagged, F.col("event_day"))).alias("first_flagged_day"),
            F.count_if(is_flagged).alias("n_flagged_days"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_purchases").alias("n_purchases"),
        )
        .filter(F.col("n_flagged_days") > 0)
    )
