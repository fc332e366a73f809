"""Event-time helpers for watermarking without dropping rows.

Which rows a watermark drops depends on micro-batch boundaries. Each job therefore decides whether
a row is on time from the row's own timestamps, and uses a watermark delay long enough that no
on-time row is treated as late. The watermark then only evicts state, and results are deterministic.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import to_instant
from tillworks.sources.feeds import END_OF_FEED, is_end_of_feed

# Timestamp column used for watermarks and time windows.
INSTANT_COLUMN = "instant"

# A shop event is on time if its event time is within these bounds of its arrival time.
MAX_DELAY = timedelta(hours=2)
MAX_CLOCK_SKEW = timedelta(minutes=10)
EVENT_WATERMARK_DELAY = MAX_DELAY + MAX_CLOCK_SKEW

# Epoch seconds of a sentinel timestamp far beyond the year 9999.
_MAX_EPOCH_SECONDS = 10**12


def is_on_time() -> Column:
    """Return whether a shop event is within the allowed delay and clock skew."""
    received_at = F.col("received_at")
    return F.col("event_time").between(
        received_at - MAX_DELAY, received_at + MAX_CLOCK_SKEW
    )


def with_instant(df: DataFrame, time_col: str, keep: Column | bool = True) -> DataFrame:
    """Filter ``df`` by ``keep`` and add ``INSTANT_COLUMN``, derived from ``time_col``.

    The end-of-feed marker always passes the filter and is assigned the maximum timestamp.
    """
    is_end = is_end_of_feed(df)
    instant = F.when(is_end, _max_timestamp()).otherwise(to_instant(time_col))
    return (
        df.filter(is_end | keep).withColumn(INSTANT_COLUMN, instant).drop(END_OF_FEED)
    )


def with_watermark(df: DataFrame, max_lateness: timedelta) -> DataFrame:
    """Add a watermark on ``INSTANT_COLUMN`` for rows at most ``max_lateness`` out of order."""
    # Add one second because a row exactly on the watermark would count as late.
    delay = f"{int(max_lateness.total_seconds()) + 1} seconds"
    return df.withWatermark(INSTANT_COLUMN, delay).filter(
        F.col(INSTANT_COLUMN) < _max_timestamp()
    )


def deduplicate_on_time_events(
    events: DataFrame, *columns: str, keep: Column | bool = True
) -> DataFrame:
    """Return deduplicated, watermarked on-time shop events with ``INSTANT_COLUMN`` and ``columns``.

    An event is emitted when the watermark reaches it, before any window containing it closes.
    """
    on_time_events = with_instant(events, "event_time", is_on_time() & keep)
    watermarked = with_watermark(
        on_time_events.select("event_id", INSTANT_COLUMN, *columns),
        EVENT_WATERMARK_DELAY,
    )
    # Unlike dropDuplicates, this merges duplicates before the shuffle, so they cannot cause skew.
    return watermarked.groupBy(*watermarked.columns).count().drop("count")


def _max_timestamp() -> Column:
    return F.timestamp_seconds(F.lit(_MAX_EPOCH_SECONDS))
