"""Aggregations over the application telemetry table. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import finite_or_null
from tillworks.functions.times import truncate_to_hour
from tillworks.sources.tables import read_table


def hourly_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event and user counts and the sum and max of finite values, per hour and type."""
    return (
        read_table(spark, data_dir, "events")
        .withColumn("hour_start", truncate_to_hour("ts"))
        .groupBy("hour_start", "event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum(finite_or_null("value")).alias("total_value"),
            F.max(finite_or_null("value")).alias("max_value"),
        )
    )


def sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate and affected user count in 1-hour windows sliding every 15 minutes."""
    is_error = F.col("event_type") == "error"
    # Pre-aggregate into 15-minute buckets so that only the totals are expanded into four windows.
    bucket_totals = (
        read_table(spark, data_dir, "events")
        .groupBy(
            F.window("ts", "15 minutes"),
            F.when(is_error, F.col("user_id")).alias("user_id"),
        )
        .agg(F.count("*").alias("n_events"), F.count_if(is_error).alias("n_errors"))
        .select(
            F.col("window.start").alias("quarter"), "user_id", "n_events", "n_errors"
        )
    )
    return (
        bucket_totals.withColumn(
            "window_start", F.window("quarter", "1 hour", "15 minutes")["start"]
        )
        .groupBy("window_start")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_errors").alias("n_errors"),
            F.count_distinct("user_id").alias("n_error_users"),
        )
        .withColumn("error_rate", F.col("n_errors") / F.col("n_events"))
    )
