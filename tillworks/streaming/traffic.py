"""Window and session aggregations over shop events. Each result is written once, when final."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import from_instant
from tillworks.plans.views import SESSION_GAP
from tillworks.session import settings_applied
from tillworks.sources.feeds import END_OF_FEED
from tillworks.streaming.event_time import (
    INSTANT_COLUMN,
    is_on_time,
    deduplicate_on_time_events,
)
from tillworks.streaming.runner import refresh_table, build_table_sink

# Merge events into partial sessions before the shuffle so that a crawler cannot skew one task.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# Tracking row counts for progress reports costs a RocksDB lookup before every write or delete.
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def hourly_counts(events: DataFrame, out_dir: str) -> DataFrame:
    """Return event counts, signed-in counts and max load time per event-time hour and event type.

    Events outside the allowed delay are written to the side output ``untimely_events``.
    """
    counts = (
        deduplicate_on_time_events(events, "event_type", "account_id", "load_ms")
        .groupBy(F.window(INSTANT_COLUMN, "1 hour"), "event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.count("account_id").alias("n_signed_in"),
            F.max("load_ms").alias("max_load_ms"),
        )
    )
    untimely_sink = build_table_sink(
        events.filter(~is_on_time()).drop(END_OF_FEED), f"{out_dir}/untimely_events"
    )
    return refresh_table(
        _flatten_window_start(counts, "hour_start"),
        f"{out_dir}/hourly_counts",
        untimely_sink,
    )


def sliding_category_views(
    events: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Count views and cart additions per category in one-hour windows sliding every 15 minutes.

    ``products`` is a static table. Events for unknown products are counted under a null category.
    """
    is_view, is_add = (
        F.col("event_type") == name for name in ["product_view", "add_to_cart"]
    )
    # Streaming joins have no skew handling, so pre-aggregate by product to keep best sellers from
    # becoming hot keys.
    product_counts = (
        deduplicate_on_time_events(
            events, "event_type", "product_id", keep=is_view | is_add
        )
        .groupBy(F.window(INSTANT_COLUMN, "15 minutes"), "product_id")
        .agg(F.count_if(is_view).alias("n_views"), F.count_if(is_add).alias("n_adds"))
    )
    category_counts = (
        product_counts.join(
            products.select("product_id", "category_id"), "product_id", "left"
        )
        .groupBy(F.window("window", "1 hour", "15 minutes"), "category_id")
        .agg(F.sum("n_views").alias("n_views"), F.sum("n_adds").alias("n_adds"))
    )
    return refresh_table(
        _flatten_window_start(category_counts, "window_start"),
        f"{out_dir}/category_views",
    )


def device_sessions(events: DataFrame, out_dir: str) -> DataFrame:
    """Return each device's completed sessions. A late event may extend a session or merge two."""
    gap_duration = f"{int(SESSION_GAP.total_seconds())} seconds"
    sessions = (
        deduplicate_on_time_events(events, "device_id", "event_time", "event_type")
        .groupBy("device_id", F.session_window(INSTANT_COLUMN, gap_duration))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
        )
        .drop("session_window")
    )
    spark = events.sparkSession
    row_tracking_settings = {
        _TRACK_STATE_ROWS_KEY: spark.conf.get(_TRACK_STATE_ROWS_KEY, "false")
    }
    with settings_applied(spark, _LOCAL_SESSION_MERGE_SETTINGS | row_tracking_settings):
        return refresh_table(sessions, f"{out_dir}/device_sessions")


def _flatten_window_start(windowed_df: DataFrame, output_col: str) -> DataFrame:
    return windowed_df.select(from_instant("window.start").alias(output_col), "*").drop(
        "window"
    )
