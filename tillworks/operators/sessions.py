"""Sessionization and peak concurrency from event timestamps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.times import day_of, start_of_day
from tillworks.operators.ranking import keep_first
from tillworks.operators.sequencing import (
    Sequencer,
    preceding,
    running_count,
    running_sum,
)
from tillworks.sources.workspace import materialize_with_count


def summarize_sessions(
    events: DataFrame,
    key: Sequence[str],
    order: tuple[str, str],
    gap: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row per key and ``session_no``; inactivity longer than ``gap`` ends a session.

    ``order`` names the event timestamp and ID columns. Duplicate events are counted once. The
    aggregates may use the column ``starts_session``, which is true for a session's first event.
    """
    time_col = order[0]
    is_session_start = F.coalesce(
        F.col(time_col) - gap > F.col("_previous"), F.lit(True)
    )

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        flagged = sessionized.withColumn("starts_session", is_session_start)
        return flagged.groupBy(*key, "session_no").agg(*aggregates)

    return Sequencer(events, key, order).scan(
        events,
        {"_previous": preceding(time_col)},
        {"session_no": running_count(is_session_start)},
        distinct=True,
        finish=aggregate_sessions,
    )


def daily_peak_concurrency(
    events: DataFrame, key: Sequence[str], time_col: str, timeout: timedelta
) -> DataFrame:
    """Return each ``day``'s ``peak`` count of concurrently active keys, first hit at ``peak_at``.

    An event keeps its key active from its timestamp until ``timeout`` later, exclusive.
    """
    if not timedelta(seconds=1) <= timeout <= timedelta(hours=12):
        raise ValueError("linger must be between one second and twelve hours")
    start, end = F.col("start"), F.col("end")
    next_midnight = start_of_day(F.date_add(day_of(start), 1))
    # Count a span that crosses midnight again on the next day, so that days are independent.
    span_deltas = F.array(
        _concurrency_delta(start, 1),
        _concurrency_delta(F.when(end > next_midnight, next_midnight), 1),
        _concurrency_delta(F.when(end != next_midnight, end), -1),
    )
    deltas, n_deltas = materialize_with_count(
        _active_spans(events, key, time_col, timeout)
        .select(F.inline(span_deltas))
        .dropna()
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", day_of("at"))
    )
    concurrency = Sequencer(deltas, ["day"], ["at"], n_deltas).scan(
        deltas, {"peak": running_sum("change")}
    )
    candidates = concurrency.select("day", "peak", F.col("at").alias("peak_at"))
    return keep_first(candidates, ["day"], [F.desc("peak"), "peak_at"])


def _active_spans(
    events: DataFrame, key: Sequence[str], time_col: str, timeout: timedelta
) -> DataFrame:
    """Return disjoint spans covering each key's active time, each shorter than twice ``timeout``.

    Events in a time bucket no longer than ``timeout`` form one continuous span, so the window
    function processes only one row per bucket, even for a hot key.
    """
    buckets = events.groupBy(
        *key, F.window(time_col, f"{int(timeout.total_seconds())} seconds")
    ).agg(F.min(time_col).alias("start"), F.max(time_col).alias("last"))
    next_start = F.lead("start").over(Window.partitionBy(*key).orderBy("start"))
    return buckets.select(
        "start", F.least(F.col("last") + timeout, next_start).alias("end")
    )


def _concurrency_delta(timestamp: Column, delta: int) -> Column:
    return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"))
