"""Deduplicate the stream of payment notices and join it with purchases."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.numbers import int_div
from tillworks.sources.feeds import END_OF_FEED, Feed, is_end_of_feed
from tillworks.sources.workspace import materialize_with_metrics, delete_scratch_tables
from tillworks.streaming.event_time import INSTANT_COLUMN, with_instant, with_watermark
from tillworks.streaming.runner import (
    run_available_now,
    refresh_table,
    build_foreach_batch_sink,
    build_table_sink,
)

# Notices delayed by more than this are excluded as overdue.
MAX_NOTICE_DELAY = timedelta(days=3)
# A capture matches a purchase if it follows within PAYMENT_WINDOW and is reported within
# MAX_CAPTURE_DELAY.
PAYMENT_WINDOW = timedelta(hours=1)
MAX_CAPTURE_DELAY = timedelta(hours=2)

_PAYMENT_COLUMNS = [
    "payment_id",
    "purchase_id",
    "paid_at",
    "received_at",
    "kind",
    "amount_cents",
]


def is_overdue() -> Column:
    """Return whether a notice arrived more than ``MAX_NOTICE_DELAY`` after the payment."""
    return F.col("received_at") > F.col("paid_at") + MAX_NOTICE_DELAY


def unique_payments(notices: DataFrame, out_dir: str) -> DataFrame:
    """Return the earliest notice of each payment. Overdue notices go to ``overdue_payments``."""
    payment_feed, sink = deduplicate_notice_stream(
        notices, ~is_overdue(), f"{out_dir}/unique_payments"
    )
    overdue_notices = notices.filter(is_overdue()).drop(END_OF_FEED)
    run_available_now(
        notices.sparkSession,
        sink,
        build_table_sink(overdue_notices, f"{out_dir}/overdue_payments"),
    )
    return payment_feed.read()


def purchase_payments(
    purchases: DataFrame, notices: DataFrame, out_dir: str
) -> DataFrame:
    """Left join each purchase with the captures made within the following hour.

    An unmatched purchase is emitted with nulls once no matching capture can still arrive.
    """
    paid_at = F.col("paid_at")
    is_reported_on_time = F.col("received_at").between(
        paid_at, paid_at + MAX_CAPTURE_DELAY
    )
    capture_feed, sink = deduplicate_notice_stream(
        notices,
        (F.col("kind") == "capture") & is_reported_on_time,
        f"{out_dir}/prompt_captures",
    )
    run_available_now(notices.sparkSession, sink)

    # Add the purchase hour to the join key so that a hot purchase id cannot skew a single task.
    # A capture can only match a purchase from the same or the previous hour.
    hour = int_div(F.unix_seconds(INSTANT_COLUMN), int(PAYMENT_WINDOW.total_seconds()))
    keyed_purchases = with_instant(purchases, "placed_at").select(
        F.struct("purchase_id", hour.alias("hour")).alias("key"),
        "placed_at",
        INSTANT_COLUMN,
    )
    keyed_captures = (
        with_instant(capture_feed.stream(), "paid_at", F.col("purchase_id").isNotNull())
        .withColumn("hour", F.explode(F.array(hour, hour - 1)))
        .withColumn("key", F.struct("purchase_id", "hour"))
        .select("key", "payment_id", "paid_at", "amount_cents", INSTANT_COLUMN)
    )
    placed_at = F.col(f"placed.{INSTANT_COLUMN}")
    is_in_window = F.col(f"paid.{INSTANT_COLUMN}").between(
        placed_at, placed_at + PAYMENT_WINDOW
    )
    join_condition = (F.col("placed.key") == F.col("paid.key")) & is_in_window
    joined = (
        with_watermark(keyed_purchases, timedelta(0))
        .alias("placed")
        .join(
            with_watermark(keyed_captures, MAX_CAPTURE_DELAY).alias("paid"),
            join_condition,
            "left",
        )
        .select(
            "placed.key.purchase_id",
            "placed_at",
            "payment_id",
            "paid_at",
            "amount_cents",
        )
    )
    return refresh_table(joined, f"{out_dir}/purchase_payments")


def deduplicate_notice_stream(
    notices: DataFrame,
    condition: Column,
    path: str,
    columns: Sequence[str] = _PAYMENT_COLUMNS,
) -> tuple[Feed, DataStreamWriter]:
    """Return a feed of each payment's earliest notice matching ``condition``, and its sink.

    The on-disk state store holds a notice count per payment that is never evicted, so a batch only
    looks up its own ids instead of scanning the history. A payment is new if all its notices so far
    are in the current batch. Built-in streaming deduplication would keep an arbitrary notice from
    the batch rather than the earliest.
    """
    schema = notices.select(*columns).schema.toDDL()
    feed = Feed.of_rows(notices.sparkSession, f"{path}/data", schema)
    sortable_notice = F.struct("received_at", F.struct(*columns).alias("notice")).alias(
        "ranked"
    )
    is_end = is_end_of_feed(notices)
    filtered_notices = notices.filter(is_end | condition).select(
        "payment_id", is_end.alias("is_end"), sortable_notice
    )
    running_counts = filtered_notices.groupBy("payment_id").agg(
        F.count("*").alias("n_ever")
    )

    def write_new_payments(batch_df: DataFrame, batch_id: int) -> None:
        payments, metrics = materialize_with_metrics(
            batch_df.groupBy("payment_id").agg(
                F.min("ranked").alias("first"),
                (F.count("ranked") == F.max("n_ever")).alias("is_new"),
                F.bool_or("is_end").alias("is_end"),
            ),
            ended=F.bool_or("is_end"),
        )
        feed.deliver(
            payments.filter("is_new AND NOT is_end").select("first.notice.*"),
            str(batch_id),
        )
        if metrics["ended"]:
            feed.close()
        delete_scratch_tables(payments)

    notices_and_counts = filtered_notices.unionByName(
        running_counts, allowMissingColumns=True
    )
    return feed, build_foreach_batch_sink(
        notices_and_counts, path, write_new_payments
    ).outputMode("update")
