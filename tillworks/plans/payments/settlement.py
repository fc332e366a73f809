"""Payment provider settlement reports. Redelivered notifications are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero
from tillworks.functions.times import week_of
from tillworks.plans.views import deduplicate_payments, is_attempt
from tillworks.sources.tables import read_table


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each purchase's amount due with its captures and refunds to find discrepancies.

    Cancelled and returned purchases have nothing due. ``outcome`` is settled, unpaid, underpaid or
    overpaid, or ``unknown_purchase`` for payments with no matching purchase.
    """
    amount = F.col("amount_cents")
    net_payments = (
        deduplicate_payments(read_table(spark, data_dir, "payments"))
        .filter(
            F.col("purchase_id").isNotNull() & F.col("kind").isin("capture", "refund")
        )
        .groupBy("purchase_id")
        .agg(
            F.count("*").alias("n_payments"),
            F.sum(F.when(F.col("kind") == "capture", amount).otherwise(-amount)).alias(
                "net_cents"
            ),
        )
    )
    is_void = F.col("status").isin("cancelled", "returned")
    amounts_due = read_table(spark, data_dir, "purchases").select(
        "purchase_id",
        F.when(is_void, 0).otherwise(F.col("total_cents")).alias("due_cents"),
    )
    net, due = F.col("net_cents"), F.col("due_cents")
    outcome = (
        F.when(due.isNull(), "unknown_purchase")
        .when(net == due, "settled")
        .when(F.col("n_payments") == 0, "unpaid")
        .when(net < due, "underpaid")
        .otherwise("overpaid")
    )
    return (
        net_payments.join(amounts_due, "purchase_id", "full")
        .fillna(0, ["n_payments", "net_cents"])
        .withColumn("outcome", outcome)
    )


def payment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rates by week and method, by card country and overall.

    Used to detect failing payment routes. ``breakdown`` identifies each row's grouping set;
    dimensions outside that set are null.
    """
    dimensions = ["week_start", "pay_method", "card_country"]
    breakdown = (
        F.when(F.grouping("pay_method") == 0, "week_method")
        .when(F.grouping("card_country") == 0, "card_country")
        .otherwise("total")
    )
    is_capture = F.col("kind") == "capture"
    return (
        deduplicate_payments(read_table(spark, data_dir, "payments"))
        .filter(is_attempt())
        .withColumn("week_start", week_of("paid_at"))
        .groupingSets([["week_start", "pay_method"], ["card_country"], []], *dimensions)
        .agg(
            breakdown.alias("breakdown"),
            F.count("*").alias("n_attempts"),
            F.count_if(is_capture).alias("n_captures"),
            sum_or_zero(F.when(is_capture, F.col("amount_cents"))).alias(
                "captured_cents"
            ),
        )
        .select("breakdown", *dimensions, "n_attempts", "n_captures", "captured_cents")
        .withColumn("approval_rate", F.col("n_captures") / F.col("n_attempts"))
    )
