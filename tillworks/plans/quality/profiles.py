"""Column and JSON property profiling for the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import strict_json as json
from tillworks.operators.profiling import profile_columns
from tillworks.plans.views import shop_events, deduplicate_events


def profile_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw event log's columns: nulls, exact cardinality, range and mode.

    Intended for initial inspection of a log, so duplicates are included. For string columns, the
    range is the minimum and maximum length.
    """
    return profile_columns(
        shop_events(spark, data_dir),
        integers=["event_id", "device_id", "account_id", "product_id", "load_ms"],
        texts=[
            "event_type",
            "url",
            "props",
            "client.platform",
            "client.version",
            "client.country",
        ],
    )


def event_property_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON keys and value types per event type, with first and last seen times.

    A new key or changed type is an early sign of client schema drift. Payloads that are not a JSON
    object are counted under a null key with the type ``invalid``.
    """
    events = shop_events(spark, data_dir).filter(F.col("props").isNotNull())
    invalid_marker = F.array(
        F.struct(F.lit(None).alias("key"), F.lit("invalid").alias("type"))
    )
    properties = F.coalesce(json.member_types("members"), invalid_marker)
    # Reduce the JSON strings to their keys and types before the shuffle.
    parsed = events.withColumn("members", json.parse_object("props"))
    return (
        deduplicate_events(
            parsed, "event_type", "received_at", properties.alias("properties")
        )
        .select("*", F.inline_outer("properties").alias("prop_key", "json_type"))
        .filter(F.col("json_type").isNotNull())
        .groupBy("event_type", "prop_key", "json_type")
        .agg(
            F.count("*").alias("n_events"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
