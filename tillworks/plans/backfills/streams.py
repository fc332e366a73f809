"""Backfill each streaming job by replaying its source tables to completion in arrival order.

Use these to rebuild a stream's output after a logic change, or for a period before it was deployed.
They run the same code as the live jobs in ``tillworks.streaming``. An interrupted job resumes where
it stopped when given the same ``out_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.plans.views import carrier_lines, shop_events
from tillworks.sources.tables import read_table
from tillworks.streaming import carts, declines, payments, traffic, upserts
from tillworks.streaming.backfill import Archive, backfill

# Projection without the event log's large columns, for jobs that do not store full events.
_CORE_EVENT_COLUMNS = [
    "event_id",
    "event_time",
    "received_at",
    "device_id",
    "event_type",
    "product_id",
]


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill event counts per hour and type, quarantining events that arrive early or late."""
    return backfill(
        traffic.hourly_counts, [Archive(shop_events(spark, data_dir))], out_dir
    )


def stream_sliding_category_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill view and add-to-cart counts per category over a sliding one-hour window."""
    events = Archive(shop_events(spark, data_dir).select(_CORE_EVENT_COLUMNS))
    products = read_table(spark, data_dir, "products")
    return backfill(
        traffic.sliding_category_views, [events], out_dir, products=products
    )


def stream_device_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill per-device sessions from the event log."""
    events = Archive(shop_events(spark, data_dir).select(_CORE_EVENT_COLUMNS))
    return backfill(traffic.device_sessions, [events], out_dir)


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill abandoned carts from the event log."""
    events = Archive(shop_events(spark, data_dir).select(_CORE_EVENT_COLUMNS))
    return backfill(carts.abandoned_carts, [events], out_dir)


def stream_payment_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill deduplicated payments from provider notifications, quarantining late arrivals."""
    notifications = Archive(read_table(spark, data_dir, "payments"))
    return backfill(payments.unique_payments, [notifications], out_dir)


def stream_purchase_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each purchase joined with the payment captures from its first hour."""
    purchases = Archive(read_table(spark, data_dir, "purchases"), arrival="placed_at")
    notifications = Archive(read_table(spark, data_dir, "payments"))
    return backfill(payments.purchase_payments, [purchases, notifications], out_dir)


def stream_decline_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill an alert for each declined payment that is part of a burst on the same card."""
    notifications = Archive(read_table(spark, data_dir, "payments"))
    return backfill(declines.decline_bursts, [notifications], out_dir)


def stream_account_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the current accounts table by upserting the change feed on top of the snapshot."""
    updates = Archive(read_table(spark, data_dir, "account_updates"))
    snapshot = read_table(spark, data_dir, "accounts")
    return backfill(upserts.current_accounts, [updates], out_dir, snapshot=snapshot)


def stream_parcel_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each parcel's latest status from the carriers' JSON lines, replayed as text files."""
    # A line feed would split the record, so use a carriage return, which JSON treats the same way.
    line = F.replace("raw_line", F.lit("\n"), F.lit("\r")).alias("raw_line")
    lines = carrier_lines(spark, data_dir, ".jsonl").select("received_at", line)
    return backfill(upserts.parcel_status, [Archive(lines, as_text=True)], out_dir)
