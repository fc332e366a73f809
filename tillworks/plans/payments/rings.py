"""Detection of linked accounts. Fraud is often spread over many accounts to avoid detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.components import group_by_shared_values
from tillworks.plans.views import deduplicate_payments, is_attempt
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize


def payment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings: connected components linked by shared cards or ordering devices.

    Only purchases with a payment attempt create links, and unlinked accounts are omitted.
    ``ring_id`` is the ring's smallest account ID, and ``ring_ties`` counts its cards and devices.
    Each row includes the account's own decline and chargeback counts, so that one high-risk
    account can be used to flag its whole ring.
    """
    usage = materialize(
        deduplicate_payments(read_table(spark, data_dir, "payments"))
        .filter(is_attempt())
        .join(read_table(spark, data_dir, "purchases"), "purchase_id")
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id", "card_ref", "device_id")
        .agg(
            F.count_if(F.col("kind") == "decline").alias("n_declines"),
            F.count_if(F.col("chargeback") == 1).alias("n_chargebacks"),
        )
    )
    link_keys = (
        F.concat(F.lit(f"{name}="), name) for name in ["card_ref", "device_id"]
    )
    risk_counts = usage.groupBy("account_id").agg(
        F.sum("n_declines").alias("n_declines"),
        F.sum("n_chargebacks").alias("n_chargebacks"),
    )
    return (
        group_by_shared_values(
            usage.withColumn("tie", F.explode(F.array(*link_keys))), "account_id", "tie"
        )
        .toDF("account_id", "ring_id", "ring_accounts", "ring_ties")
        .filter(F.col("ring_accounts") > 1)
        .join(risk_counts, "account_id")
    )
