"""Detect abandoned carts so that their owners can be sent reminders."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tillworks.functions.times import from_epoch_micros
from tillworks.operators.chunks import map_chunks
from tillworks.streaming import cart_state
from tillworks.streaming.event_time import (
    EVENT_WATERMARK_DELAY,
    INSTANT_COLUMN,
    is_on_time,
    with_instant,
    with_watermark,
)
from tillworks.streaming.runner import refresh_table

CART_EXPIRY = timedelta(hours=2)

# State is sharded by ranges of 2^8 consecutive device ids. This bounds the shard size as the number
# of devices grows, while amortizing the high cost of each Python call over many carts.
SHARD_BITS = 8


def abandoned_carts(events: DataFrame, out_dir: str) -> DataFrame:
    """Return the products left in each device's cart after more than two hours of inactivity.

    Additions and removals are applied in event-time order regardless of arrival order, and a
    purchase empties the cart. Duplicate events have no effect, so no deduplication state is needed.
    """
    expiry_micros = CART_EXPIRY // timedelta(microseconds=1)
    # Also compact before the shuffle so that a crawler's events cannot skew its shard.
    compacted = map_chunks(
        _extract_cart_actions(events),
        partial(cart_state.compact, expiry=expiry_micros),
        cart_state.COLUMNS,
    )
    carts = (
        with_watermark(
            compacted.withColumn(INSTANT_COLUMN, F.timestamp_micros("at")),
            EVENT_WATERMARK_DELAY,
        )
        .withColumn("shard", F.shiftright("device_id", SHARD_BITS))
        .groupBy("shard")
        .applyInPandasWithState(
            partial(cart_state.update_shard, expiry=expiry_micros),
            cart_state.OUTPUT_SCHEMA,
            cart_state.STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("last_event_at", from_epoch_micros("last_event_at"))
    )
    return refresh_table(carts, f"{out_dir}/abandoned_carts")


def _extract_cart_actions(events: DataFrame) -> DataFrame:
    event_type = F.col("event_type")
    has_product = F.col("product_id").isNotNull()
    action = (
        F.when(event_type == "purchase", cart_state.PURCHASE)
        .when((event_type == "add_to_cart") & has_product, cart_state.ADD)
        .when((event_type == "remove_from_cart") & has_product, cart_state.REMOVE)
    )
    event_micros = F.unix_micros(INSTANT_COLUMN)
    return (
        with_instant(events, "event_time", is_on_time() & action.isNotNull())
        .withColumns(
            {"since": event_micros, "at": event_micros, "action": action.cast("bigint")}
        )
        .select(cart_state.COLUMNS)
        .fillna(0)
    )
