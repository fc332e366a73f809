"""Business definitions shared across jobs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.functions.times import EPOCH, day_of
from tillworks.operators.ranking import keep_first, keep_last
from tillworks.operators.sequencing import Scan, Sequencer
from tillworks.sources.tables import read_table

# Inactivity timeout: a session ends when its device has been idle for longer than this.
SESSION_GAP = timedelta(minutes=30)
# Sort key that orders a device's events chronologically.
EVENT_ORDER = ("event_time", "event_id")


def shop_events(spark: SparkSession, data_dir: str, *event_types: str) -> DataFrame:
    """Read the raw event log, including duplicates, optionally filtered by event type."""
    events = read_table(spark, data_dir, "shop_events")
    return (
        events.filter(F.col("event_type").isin(*event_types)) if event_types else events
    )


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per event, with ``event_id`` and the given columns.

    Duplicates are identical, so projecting first is safe and shuffles only the required columns.
    """
    return events.select("event_id", *columns).distinct()


def scan_device_history(
    events: DataFrame, *columns: ColumnOrName, **scans: Scan
) -> DataFrame:
    """Return deduplicated events with the given columns and ``scans`` computed per device."""
    events = events.select("device_id", *EVENT_ORDER, *columns)
    return Sequencer(events, ["device_id"], EVENT_ORDER).scan(
        events, scans, distinct=True
    )


def read_active_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases that were not cancelled."""
    return read_table(spark, data_dir, "purchases").filter(
        F.col("status") != "cancelled"
    )


def get_sales_date_range(spark: SparkSession, data_dir: str) -> tuple[date, date]:
    """Return the first and last dates with an active purchase, both defaulting to ``EPOCH``."""
    day = day_of("placed_at")
    first_day, last_day = (
        read_active_purchases(spark, data_dir).agg(F.min(day), F.max(day)).first()
    )
    return first_day or EPOCH, last_day or EPOCH


def read_account_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read active purchases, excluding guest purchases."""
    return read_active_purchases(spark, data_dir).filter(
        F.col("account_id").isNotNull()
    )


def line_revenue() -> Column:
    """Return the billed amount of a purchase line, in cents."""
    return F.col("quantity") * F.col("unit_cents")


def read_sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lines with a positive quantity to their active purchase and add ``revenue_cents``."""
    return (
        read_table(spark, data_dir, "purchase_lines")
        .filter(F.col("quantity") > 0)
        .join(read_active_purchases(spark, data_dir), "purchase_id")
        .withColumn("revenue_cents", line_revenue())
    )


def deduplicate_payments(notifications: DataFrame) -> DataFrame:
    """Keep the earliest received provider notification for each payment."""
    return keep_first(notifications, ["payment_id"], ["received_at"])


def is_attempt() -> Column:
    """Return whether a payment notification is a charge attempt, successful or not."""
    return F.col("kind").isin("capture", "decline")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each account by change time, regardless of arrival order."""
    return keep_last(updates, ["account_id"], ["changed_at", "change_id"])


def is_deletion() -> Column:
    """Return whether an account update deletes the account."""
    return F.col("op") == "D"


def carrier_lines(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    """Read the raw lines of carrier files whose names end with ``suffix``."""
    return read_table(spark, data_dir, "carrier_feed").filter(
        F.col("file_name").endswith(suffix)
    )
