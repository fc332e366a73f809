"""Campaign traffic and purchase attribution.

A *touch* is an event whose URL has a ``utm_source`` parameter.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import day_of, week_of
from tillworks.functions.urls import form_decode, query_parameter
from tillworks.operators.asof import asof_join
from tillworks.operators.range_sums import RangeContribution, range_sums
from tillworks.plans.views import read_active_purchases, shop_events, deduplicate_events
from tillworks.sources.workspace import materialize

# Attribution window: the maximum time between a touch and a purchase credited to it.
LOOKBACK = timedelta(days=7)
# Shares are decimals so that running sums can subtract them exactly; precision exceeds a double's.
SHARE_TYPE = "decimal(38,18)"


def campaign_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events and distinct devices per source and campaign.

    Both values are URL-decoded and lower-cased so that variants of a link are grouped together.
    """
    landings = deduplicate_events(
        _read_tagged_events(spark, data_dir),
        "device_id",
        day_of("event_time").alias("event_day"),
        "source",
        query_parameter("url", "utm_campaign").alias("campaign"),
    )
    return (
        landings.withColumns(
            {name: F.lower(form_decode(name)) for name in ["source", "campaign"]}
        )
        .groupBy("event_day", "source", "campaign")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("device_id").alias("n_devices"),
        )
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last touch on its device or account in the preceding week.

    Unattributed purchases are retained with null touch columns.
    """
    joined = asof_join(
        _explode_identities(
            read_active_purchases(spark, data_dir),
            "purchase_id",
            "placed_at",
            "total_cents",
        ),
        _explode_identities(
            _extract_touchpoints(spark, data_dir),
            "touched_at",
            "touch_event_id",
            "source",
        ),
        key=["identity_kind", "identity"],
        left_order=("placed_at", "purchase_id"),
        right_order=("touched_at", "touch_event_id"),
    )
    in_window = F.col("touched_at") >= F.col("placed_at") - LOOKBACK
    last_touch = F.max(
        F.when(in_window, F.struct("touched_at", "touch_event_id", "source"))
    )
    return joined.groupBy("purchase_id", "total_cents").agg(
        *(
            last_touch[name].alias(name)
            for name in ["touch_event_id", "touched_at", "source"]
        )
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each purchase's value equally among its device's touches in the preceding week.

    Unlike last-touch attribution, this also credits the sources that start a customer journey.
    Credit is aggregated by the source and week of the touch. Two range-sum passes avoid joining
    touches to purchases: the first counts each purchase's touches, and the second sums each
    touch's shares.
    """
    touches = _extract_touchpoints(spark, data_dir).withColumnsRenamed(
        {"touched_at": "at", "touch_event_id": "id"}
    )
    purchases = (
        read_active_purchases(spark, data_dir)
        .filter(F.col("device_id").isNotNull())
        .select("device_id", "placed_at", "purchase_id", "total_cents")
        .toDF("device_id", "at", "id", "total_cents")
    )
    timeline = touches.drop("account_id").unionByName(
        purchases, allowMissingColumns=True
    )

    ts = F.col("at")
    is_touch = F.col("source").isNotNull()
    n_touches = F.col("n_touches")
    touch_range = RangeContribution(
        ts, ts + LOOKBACK, {"n_touches": is_touch.cast("int")}
    )
    share = F.try_divide(F.col("total_cents").cast("decimal(19,0)"), n_touches).cast(
        SHARE_TYPE
    )
    credit_range = RangeContribution(ts - LOOKBACK, ts, {"credit": share})
    with_touch_counts = materialize(
        range_sums(timeline, ["device_id"], "at", "id", [touch_range])
    )
    return (
        range_sums(with_touch_counts, ["device_id"], "at", "id", [credit_range])
        .filter(is_touch)
        .groupBy(week_of(ts).alias("week_start"), "source")
        .agg(
            F.count("*").alias("n_touches"),
            F.sum("credit").cast("double").alias("credited_cents"),
        )
    )


def _read_tagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose URL has a ``utm_source``, with the undecoded value in ``source``."""
    return (
        shop_events(spark, data_dir)
        .filter(F.col("url").contains("utm_source="))
        .withColumn("source", query_parameter("url", "utm_source"))
        .filter(F.col("source").isNotNull())
    )


def _extract_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated touches, materialized because extracting them scans every URL."""
    touches = _read_tagged_events(spark, data_dir).select(
        "device_id",
        "account_id",
        F.col("event_time").alias("touched_at"),
        F.col("event_id").alias("touch_event_id"),
        F.lower("source").alias("source"),
    )
    return materialize(touches.distinct())


def _explode_identities(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into two, one keyed by device id and one by account id."""
    identities = F.posexplode(F.array("device_id", "account_id"))
    return df.select(identities.alias("identity_kind", "identity"), *columns)
