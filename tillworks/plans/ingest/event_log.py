"""Deduplicate and validate the raw event log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import day_of
from tillworks.operators.slicing import Slicer
from tillworks.plans.views import shop_events
from tillworks.sources.quarantine import write_with_quarantine
from tillworks.sources.workspace import resolve_output_dir

PRODUCT_EVENT_TYPES = ["product_view", "add_to_cart", "remove_from_cart"]
EVENT_TYPES = [
    "page_view",
    "search",
    *PRODUCT_EVENT_TYPES,
    "checkout",
    "purchase",
    "error",
]

# Maximum clock skew between a device and the collector before events are quarantined.
MAX_CLOCK_AHEAD = timedelta(minutes=10)
MAX_CLOCK_BEHIND = timedelta(days=30)


def load_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate events, write valid ones partitioned by day and quarantine the rest.

    An event is quarantined for an unknown type (``bad_type``), excessive clock skew (``bad_clock``)
    or a missing product id on a product event (``no_product``). Returns each event with its number
    of copies and its validation outcome.
    """
    raw_events = shop_events(spark, data_dir).withColumn(
        "event_day", day_of("event_time")
    )
    # These are our widest rows, so deduplication and the partitioned write share one shuffle.
    slicer = Slicer(raw_events, ["event_day"], ["event_id"])
    events = slicer.gather(slicer.assign(raw_events), _count_copies).select(
        *raw_events.columns, "copies"
    )
    accepted, quarantined = write_with_quarantine(
        events.withColumn("outcome", _validation_outcome()),
        f"{resolve_output_dir(spark, out_dir)}/event_log",
        accept=F.col("outcome") == "accepted",
        day="event_day",
        rebalance=False,
    )
    return accepted.union(
        quarantined.withColumn("event_day", day_of("event_time"))
    ).select(
        "event_id",
        "event_day",
        "device_id",
        "event_type",
        "client.platform",
        "copies",
        "outcome",
    )


def _count_copies(events: DataFrame) -> DataFrame:
    return events.groupBy(*events.columns).agg(F.count("*").alias("copies"))


def _validation_outcome() -> Column:
    event_type = F.col("event_type")
    received_at = F.col("received_at")
    is_clock_valid = F.col("event_time").between(
        received_at - MAX_CLOCK_BEHIND, received_at + MAX_CLOCK_AHEAD
    )
    return (
        F.when(event_type.isNull() | ~event_type.isin(EVENT_TYPES), "bad_type")
        .when(~is_clock_valid, "bad_clock")
        .when(
            event_type.isin(PRODUCT_EVENT_TYPES) & F.col("product_id").isNull(),
            "no_product",
        )
        .otherwise("accepted")
    )
