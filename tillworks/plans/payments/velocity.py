"""Card velocity checks. A burst of declines suggests that a stolen card is being tested."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.range_sums import RangeContribution, range_sums
from tillworks.plans.views import deduplicate_payments, is_attempt
from tillworks.sources.tables import read_table

# A burst is at least BURST_DECLINES declines within BURST_WINDOW.
BURST_DECLINES = 5
BURST_WINDOW = timedelta(minutes=10)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's rolling 10-minute counts and 24-hour captured amount at each attempt.

    Both windows end at the attempt and have inclusive bounds, so the attempt itself is included.
    """
    raw_payments = read_table(spark, data_dir, "payments")
    is_card_attempt = is_attempt() & F.col("card_ref").isNotNull()
    attempts = deduplicate_payments(raw_payments).filter(is_card_attempt)
    paid_at = F.col("paid_at")
    is_decline = F.col("kind") == "decline"
    counts = {"attempts_10m": F.lit(1), "declines_10m": is_decline.cast("int")}
    amounts = {"captured_24h_cents": F.when(~is_decline, F.col("amount_cents"))}
    contributions = [
        RangeContribution(paid_at, paid_at + BURST_WINDOW, counts),
        RangeContribution(paid_at, paid_at + timedelta(hours=24), amounts),
    ]
    return range_sums(
        attempts,
        ["card_ref"],
        "paid_at",
        "payment_id",
        contributions,
        like=raw_payments.filter(is_card_attempt),
    ).select(
        "payment_id",
        "card_ref",
        *counts,
        *amounts,
        (F.col("declines_10m") >= BURST_DECLINES).alias("is_burst"),
    )
