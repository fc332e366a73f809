"""Arrival delay statistics for each feed, used to choose watermark thresholds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import seconds_between, week_of
from tillworks.operators.percentiles import describe_exact
from tillworks.sources.tables import read_table

# Maps each feed to its event-time column.
FEED_TIME_COLUMNS = {
    "shop_events": "event_time",
    "payments": "paid_at",
    "account_updates": "changed_at",
}


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of arrival delay in whole seconds, by feed and arrival week.

    All delivered rows are counted, including duplicates. A negative delay indicates clock skew.
    """
    delays = (
        read_table(spark, data_dir, feed).select(
            F.lit(feed).alias("feed"),
            week_of("received_at").alias("week_start"),
            seconds_between(event_time_col, "received_at").alias("delay"),
        )
        for feed, event_time_col in FEED_TIME_COLUMNS.items()
    )
    group_keys = ["feed", "week_start"]
    percentiles = {
        "min_s": 0.0,
        "p50_s": 0.5,
        "p95_s": 0.95,
        "p99_s": 0.99,
        "max_s": 1.0,
    }
    delay_stats = describe_exact(
        reduce(DataFrame.union, delays), group_keys, "delay", percentiles
    )
    return delay_stats.select(*group_keys, F.col("n").alias("n_rows"), *percentiles)
