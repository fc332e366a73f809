"""Per-device event sequences, sessions and funnels. Duplicate events are counted once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.times import day_of, epoch_micros, micros_between
from tillworks.operators.sequencing import (
    Sequencer,
    following,
    last_non_null,
    preceding,
    running_count,
)
from tillworks.operators.sessions import daily_peak_concurrency, summarize_sessions
from tillworks.plans.views import (
    EVENT_ORDER,
    SESSION_GAP,
    scan_device_history,
    shop_events,
)

# Event types in funnel order, mapped to their output count columns.
FUNNEL_STEPS = {
    "product_view": "n_viewed",
    "add_to_cart": "n_carted",
    "checkout": "n_checked_out",
    "purchase": "n_purchased",
}
FUNNEL_WINDOW = timedelta(hours=24)


def device_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's per-device sequence number, adjacent event types and last known account.

    These columns let downstream queries analyze what led to an event without sorting again, and
    attribute events after a sign-out to an account.
    """
    gap = micros_between("prev_time", "event_time").alias("gap_micros")
    return scan_device_history(
        shop_events(spark, data_dir),
        "event_type",
        "account_id",
        seq_no=running_count(),
        prev_type=preceding("event_type"),
        next_type=following("event_type"),
        prev_time=preceding("event_time"),
        last_account_id=last_non_null("account_id"),
    ).select(
        "event_id",
        "device_id",
        "seq_no",
        "prev_type",
        "next_type",
        gap,
        "last_account_id",
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its time range, activity counts, entry URL and purchase flag.

    A session ends only when its device is idle for longer than the session gap, so it can span
    days. Its ``account_id`` is the last account signed in during the session.
    """
    is_purchase = F.col("event_type").eqNullSafe("purchase").alias("is_purchase")
    events = shop_events(spark, data_dir).select(
        "device_id", *EVENT_ORDER, "account_id", "product_id", "url", is_purchase
    )
    signed_in_at = F.when(F.col("account_id").isNotNull(), F.struct(*EVENT_ORDER))
    aggregates = [
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("n_events"),
        F.count_distinct("product_id").alias("n_products"),
        F.max(F.when(F.col("starts_session"), F.col("url"))).alias("entry_url"),
        F.max_by("account_id", signed_in_at).alias("account_id"),
        F.bool_or("is_purchase").alias("has_purchase"),
    ]
    return summarize_sessions(
        events, ["device_id"], EVENT_ORDER, SESSION_GAP, aggregates
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrent sessions, for capacity planning.

    A session stays open for the session gap after its last event. ``peak_at`` is the earliest time
    in the day at which the peak is reached.
    """
    events = shop_events(spark, data_dir)
    peaks = daily_peak_concurrency(events, ["device_id"], "event_time", SESSION_GAP)
    return peaks.withColumnsRenamed({"day": "active_day", "peak": "peak_sessions"})


def common_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sequences of three consecutive event types within a session, for path analysis.

    ``next_share`` is the conditional probability of the third step given the first two. Events
    with a null type are skipped.
    """
    events = shop_events(spark, data_dir).filter(F.col("event_type").isNotNull())
    step = F.struct("event_type", "event_time")
    event_time = F.col("event_time")
    paths = (
        scan_device_history(
            events, "event_type", before=preceding(step), after=following(step)
        )
        .filter(F.col("before.event_time") >= event_time - SESSION_GAP)
        .filter(F.col("after.event_time") <= event_time + SESSION_GAP)
        .groupBy(
            F.col("before.event_type").alias("step_1"),
            F.col("event_type").alias("step_2"),
            F.col("after.event_type").alias("step_3"),
        )
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_distinct("device_id").alias("n_devices"),
        )
    )
    # Each window partition has at most one row per event type.
    prefix_total = F.sum("n_occurrences").over(Window.partitionBy("step_1", "step_2"))
    return paths.withColumn("next_share", F.col("n_occurrences") / prefix_total)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day that convert from first product view to cart, checkout and purchase.

    The steps must occur in that order and within 24 hours of the view. Each device's history is
    scanned in reverse, so that every step collects the timestamps of the subsequent steps.
    """
    entry_type, *later_types = FUNNEL_STEPS
    event_type = F.col("event_type")
    events = shop_events(spark, data_dir, *FUNNEL_STEPS)
    # A single aggregation deduplicates events and keeps only the first view per device and day.
    steps = (
        events.groupBy(
            "device_id",
            "event_type",
            day_of("event_time").alias("entry_day"),
            F.when(event_type != entry_type, F.col("event_id")),
        )
        .agg(F.min(F.struct("event_time", "event_id")).alias("first"))
        .select("device_id", "event_type", "entry_day", "first.*")
    )

    def build_step_times(step_type: str) -> Column:
        return F.when(
            event_type == step_type,
            F.array_prepend(later_step_times, F.col("event_time")),
        )

    stages, later_step_times = [], F.array().cast("array<timestamp_ntz>")
    for step_type in reversed(later_types):
        stages.append({step_type: last_non_null(build_step_times(step_type))})
        later_step_times = F.coalesce(step_type, F.array())

    reverse_sort_keys = {
        "time_back": -epoch_micros("event_time"),
        "id_back": F.bitwise_not("event_id"),
    }
    deadline = F.col("event_time") + FUNNEL_WINDOW
    return (
        Sequencer(
            events.withColumns(reverse_sort_keys),
            ["device_id"],
            list(reverse_sort_keys),
        )
        .scan(steps.withColumns(reverse_sort_keys), *stages)
        .filter(event_type == entry_type)
        .withColumn("times", build_step_times(entry_type))
        .groupBy("entry_day")
        .agg(
            *(
                F.count_if(F.get("times", index) <= deadline).alias(name)
                for index, name in enumerate(FUNNEL_STEPS.values())
            )
        )
    )
