"""Incrementally maintain a daily activity table from the event log.

Distinct counts are not additive, so each increment is first pre-aggregated to one row per day,
device and account and stored partitioned by day. The affected days are then recomputed from those
partitions alone, without rescanning the log.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import (
    EPOCH,
    MICROS_PER_DAY,
    day_of,
    epoch_micros,
    from_epoch_micros,
    start_of_day,
)
from tillworks.operators.ranking import keep_last
from tillworks.plans.views import shop_events, deduplicate_events
from tillworks.sources.store import StoredTable, UpsertTable
from tillworks.sources.workspace import resolve_output_dir

# The arrival dates on which a new increment starts.
INCREMENT_STARTS = (date(2024, 3, 1), date(2024, 3, 25))


def refresh_daily_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    increment_starts: Sequence[date] = INCREMENT_STARTS,
) -> DataFrame:
    """Incrementally load events received since the last run and return the daily activity table.

    A late-arriving event updates the day on which it occurred, so the counts always match a full
    recompute over all loaded events. The high-water mark is the latest arrival time loaded, so
    between runs events may be appended to the log in arrival order and increments may be added.
    """
    activity = DailyActivity(spark, resolve_output_dir(spark, out_dir))
    for increment, end in enumerate([*sorted(increment_starts), None], start=1):
        activity.load(shop_events(spark, data_dir), increment, end)
    return activity.read()


class DailyActivity:
    """Daily event, device, account and purchase counts, with the last increment to update each day."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._visitors = StoredTable(
            spark, f"{out_dir}/daily_visitors", partition_by=["event_day"]
        )
        self._days = UpsertTable(
            spark,
            f"{out_dir}/daily_activity",
            # A day is recomputed only when it gains events, so the highest count is the latest.
            combine=lambda df: keep_last(df, ["event_day"], ["n_events"]),
        )

    def read(self) -> DataFrame:
        """Return the current daily activity table."""
        return self._days.read()

    def load(self, events: DataFrame, increment: int, end: date | None) -> None:
        """Load events received after the high-water mark, and before ``end`` if given."""
        self._finish_load()
        if (high_water_mark := self._days.notes.get("latest_arrival")) is not None:
            if end and (end - EPOCH).days * MICROS_PER_DAY <= high_water_mark:
                return
            events = events.filter(
                F.col("received_at") > from_epoch_micros(F.lit(high_water_mark))
            )
        if end:
            events = events.filter(F.col("received_at") < start_of_day(end))
        n_loads = self._visitors.notes.get("n_loads", 0) + 1
        self._visitors.append(_visitors(events, increment), n_loads=n_loads)
        self._finish_load()

    def _finish_load(self) -> None:
        """Recompute and upsert the days affected by the latest visitor batch, if not yet done."""
        n_loads = self._visitors.notes.get("n_loads", 0)
        if self._days.notes.get("n_loads", 0) == n_loads:
            return
        # Safe to collect: at most one value per calendar day.
        affected_days = F.collect_set(F.unix_date("event_day"))
        days, latest_arrival = (
            self._visitors.read_newest()
            .agg(affected_days, F.max("latest_arrival"))
            .first()
        )
        progress = {} if latest_arrival is None else {"latest_arrival": latest_arrival}
        self._days.upsert(self._recount(days), n_loads=n_loads, **progress)

    def _recount(self, days: list[int]) -> DataFrame:
        return (
            self._visitors.read()
            .filter(F.unix_date("event_day").isin(days))
            .groupBy("event_day")
            .agg(
                F.sum("n_events").alias("n_events"),
                F.count_distinct("device_id").alias("n_devices"),
                F.count_distinct("account_id").alias("n_accounts"),
                F.sum("n_purchases").alias("n_purchases"),
                F.max("increment").alias("last_increment"),
            )
        )


def _visitors(events: DataFrame, increment: int) -> DataFrame:
    # Duplicates have the same arrival time, so they never span two loads.
    is_purchase = (F.col("event_type") == "purchase").alias("is_purchase")
    event_day = day_of("event_time").alias("event_day")
    return (
        deduplicate_events(
            events, event_day, "device_id", "account_id", "received_at", is_purchase
        )
        .groupBy("event_day", "device_id", "account_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if("is_purchase").alias("n_purchases"),
            epoch_micros(F.max("received_at")).alias("latest_arrival"),
        )
        .withColumn("increment", F.lit(increment))
    )
