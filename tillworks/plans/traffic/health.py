"""Page load performance and traffic anomaly detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import array_median
from tillworks.functions.times import day_of, truncate_to_hour
from tillworks.operators.percentiles import describe_exact
from tillworks.plans.views import shop_events, deduplicate_events
from tillworks.sources.workspace import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HISTORY_DAYS = 14
# Anomaly threshold, in median absolute deviations (MAD) from the historical median.
ANOMALY_DEVIATIONS = 6


def load_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles, mean and standard deviation of load time per day and platform.

    Performance targets are reported against these. A negative load time means "not measured".
    """
    event_day = day_of("event_time").alias("event_day")
    page_loads = deduplicate_events(
        _read_events_with_load_time(spark, data_dir),
        event_day,
        "client.platform",
        "load_ms",
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return describe_exact(
        page_loads, ["event_day", "platform"], "load_ms", percentiles
    ).select(
        "event_day",
        "platform",
        F.col("n").alias("n_loads"),
        *percentiles,
        F.col("mean").alias("mean_ms"),
        F.col("stddev").alias("stddev_ms"),
    )


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load time quantiles per platform and client version, to catch release regressions.

    This takes one pass over the raw log, without deduplication, and is cheap enough to run often.
    """
    percentiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    quantiles = F.percentile_approx(
        "load_ms", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        _read_events_with_load_time(spark, data_dir)
        .groupBy("client.platform", F.col("client.version").alias("client_version"))
        .agg(
            F.count("*").alias("n_loads"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous hourly event counts per country against the same hour of the prior two weeks.

    Events are bucketed by arrival time. Hours without events count as 0, so outages are detected.
    The median and median absolute deviation are used because they are robust to earlier spikes.
    """
    hour_start = truncate_to_hour("received_at").alias("hour_start")
    hourly_counts = (
        deduplicate_events(shop_events(spark, data_dir), "client.country", hour_start)
        .groupBy("country", "hour_start")
        .agg(F.count("*").alias("n_events"))
    )
    # Each window partition has one row per calendar day.
    same_hour_window = Window.partitionBy("country", F.hour("hour_start")).orderBy(
        "hour_start"
    )
    history = F.collect_list("n_events").over(
        same_hour_window.rowsBetween(-HISTORY_DAYS, -1)
    )
    median = F.col("median_events")
    median_abs_deviation = array_median(
        F.transform("history", lambda n_events: F.abs(n_events - median))
    )
    threshold = ANOMALY_DEVIATIONS * F.greatest("median_deviation", F.lit(1))
    return (
        _fill_missing_hours(hourly_counts)
        .withColumn("history", history)
        .filter(F.size("history") == HISTORY_DAYS)
        .withColumn("median_events", array_median("history"))
        .withColumn("median_deviation", median_abs_deviation)
        .withColumn("is_anomaly", F.abs(F.col("n_events") - median) > threshold)
        .drop("history")
    )


def _read_events_with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_events(spark, data_dir).filter(F.col("load_ms") >= 0)


def _fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    hourly_counts = materialize(hourly_counts)
    first_hour = hourly_counts.agg(F.min("hour_start")).scalar()
    time_span = hourly_counts.agg(F.max("hour_start") - F.min("hour_start")).scalar()
    offsets = F.sequence(F.lit(0), time_span.cast("interval hour").cast("int"))
    zero_counts = (
        hourly_counts.select("country")
        .distinct()
        .withColumn("offset", F.explode(offsets))
        .select("country", first_hour + F.col("offset") * timedelta(hours=1), F.lit(0))
    )
    grouped = hourly_counts.union(zero_counts).groupBy("country", "hour_start")
    return grouped.agg(F.sum("n_events").alias("n_events"))
