"""Carrier transit times and delivery reliability."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import trim_to_null
from tillworks.functions.times import micros_between, seconds_between, week_of
from tillworks.operators.lookup import lookup
from tillworks.operators.percentiles import describe_exact
from tillworks.plans.views import carrier_lines, read_active_purchases
from tillworks.sources.carrier import parse_csv_scans, parse_json_scans
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize


def parcel_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, delivered and failed-attempt parcel counts and transit hours by collection week.

    Uses the valid scans from both file formats. Transit time runs from a parcel's first
    ``collected`` scan to its first ``delivered`` scan; a parcel delivered before it was collected
    does not count as delivered. Percentiles are exact, and null for a week without deliveries.
    """
    parcels = materialize(_summarize_parcels(spark, data_dir))
    percentiles = {"p50_hours": 0.5, "p90_hours": 0.9}
    transit_stats = describe_exact(parcels, ["week_start"], "hours", percentiles)
    return (
        parcels.groupBy("week_start")
        .agg(
            F.count("*").alias("n_parcels"),
            F.count("hours").alias("n_delivered"),
            F.count("failed_at").alias("n_with_failure"),
        )
        .join(transit_stats.select("week_start", *percentiles), "week_start", "left")
    )


def order_to_door_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours between each purchase's placement, last pick and delivery.

    A parcel is delivered at its first ``delivered`` scan. A purchase is delivered when it has at
    least one parcel and all are delivered. Durations can be negative because of clock skew between
    the warehouse and the carrier.
    """

    def hours_between(start_col: str, end_col: str) -> Column:
        return micros_between(start_col, end_col) / 3_600_000_000

    delivery_times = (
        _read_all_scans(spark, data_dir)
        .groupBy("tracking_no")
        .agg(_first_scan_time("delivered"))
    )
    shipments = read_table(spark, data_dir, "shipments")
    parcels = shipments.select(
        "purchase_id", trim_to_null("tracking_no").alias("tracking_no")
    ).dropna()
    n_parcels = F.count("*")
    n_delivered = F.count("delivered_at")
    deliveries = (
        lookup(parcels.distinct(), delivery_times, ["tracking_no"], "left")
        .groupBy("purchase_id")
        .agg(
            F.when(n_parcels == n_delivered, F.max("delivered_at")).alias(
                "delivered_at"
            ),
            n_parcels.alias("n_parcels"),
            n_delivered.alias("n_delivered"),
        )
    )
    picks = read_table(spark, data_dir, "stock_moves").filter(
        "kind = 'pick' AND units > 0"
    )
    picks = picks.groupBy("purchase_id").agg(F.max("moved_at").alias("picked_at"))
    return (
        read_active_purchases(spark, data_dir)
        .select("purchase_id", "placed_at")
        .join(picks, "purchase_id", "left")
        .join(deliveries, "purchase_id", "left")
        .fillna({"n_parcels": 0, "n_delivered": 0})
        .withColumn("hours_to_pick", hours_between("placed_at", "picked_at"))
        .withColumn("hours_after_pick", hours_between("picked_at", "delivered_at"))
        .withColumn("hours_to_door", hours_between("placed_at", "delivered_at"))
    )


def _read_all_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and union the CSV and JSONL carrier scans. Rejected lines have a null status."""
    return parse_csv_scans(carrier_lines(spark, data_dir, ".csv")).unionByName(
        parse_json_scans(carrier_lines(spark, data_dir, ".jsonl")),
        allowMissingColumns=True,
    )


def _summarize_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scans to one row per collected parcel."""
    is_delivered = F.col("delivered_at") >= F.col("collected_at")
    transit_hours = F.when(
        is_delivered, seconds_between("collected_at", "delivered_at") / 3600
    )
    return (
        _read_all_scans(spark, data_dir)
        .groupBy("tracking_no")
        .agg(*map(_first_scan_time, ["collected", "delivered", "failed"]))
        .filter(F.col("collected_at").isNotNull())
        .select(
            week_of("collected_at").alias("week_start"),
            transit_hours.alias("hours"),
            "failed_at",
        )
    )


def _first_scan_time(status: str) -> Column:
    return F.min(F.when(F.col("status") == status, F.col("scanned_at"))).alias(
        f"{status}_at"
    )
