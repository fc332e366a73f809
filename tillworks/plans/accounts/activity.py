"""Account activity, retention and customer value."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import ntile_bucket
from tillworks.functions.times import day_of, week_of
from tillworks.operators.ranking import top_k
from tillworks.operators.sequencing import (
    Sequencer,
    preceding,
    running_count,
    running_max,
    running_sum,
)
from tillworks.plans.views import read_account_purchases, deduplicate_payments
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize_with_count


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's profile changes, payments and purchases as one numbered timeline.

    Support staff use this to review a customer's history. Payments are attributed to an account
    through their purchase, so payments for guest or unknown purchases are excluded.
    """
    purchases = read_table(spark, data_dir, "purchases").filter(
        F.col("account_id").isNotNull()
    )
    notifications = read_table(spark, data_dir, "payments")
    payments = deduplicate_payments(notifications).join(purchases, "purchase_id")
    updates = read_table(spark, data_dir, "account_updates")
    sources = [
        _to_activity_entries(
            updates, "change", "change_id", "changed_at", "op", F.lit(None)
        ).distinct(),
        _to_activity_entries(
            payments, "payment", "payment_id", "paid_at", "kind", F.col("amount_cents")
        ),
        _to_activity_entries(
            purchases,
            "purchase",
            "purchase_id",
            "placed_at",
            "status",
            F.col("total_cents"),
        ),
    ]
    entries, n_entries = materialize_with_count(reduce(DataFrame.union, sources))
    order_cols = ["happened_at", "source", "source_id"]
    sequencer = Sequencer(entries, ["account_id"], order_cols, n_entries)
    return sequencer.scan(entries, {"entry_no": running_count()}).select(
        "source",
        "source_id",
        "account_id",
        "entry_no",
        "happened_at",
        "detail",
        "amount_cents",
    )


def account_spend_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by total spend to measure revenue concentration.

    ``row_no`` breaks ties by account id, while tied buyers share a rank and dense rank. Decile 1
    holds the top spenders, and ``cumulative_cents`` is the running total including the current row.
    """
    buyers, n_buyers = materialize_with_count(
        read_account_purchases(spark, data_dir)
        .groupBy("account_id")
        .agg(F.sum("total_cents").alias("spend_cents"))
    )
    buyers = buyers.withColumn("highest_first", F.bitwise_not("spend_cents"))
    is_new_rank = ~F.col("spend_cents").eqNullSafe(F.col("spend_above"))
    ranked = Sequencer(buyers, [], ["highest_first", "account_id"], n_buyers).scan(
        buyers,
        {
            "row_no": running_count(),
            "cumulative_cents": running_sum("spend_cents"),
            "spend_above": preceding("spend_cents"),
        },
        {
            "spend_rank": running_max(F.when(is_new_rank, F.col("row_no"))),
            "dense_spend_rank": running_count(is_new_rank),
        },
    )
    return ranked.select(
        "account_id",
        "spend_cents",
        "row_no",
        "spend_rank",
        "dense_spend_rank",
        ((F.col("spend_rank") - 1) / max(n_buyers - 1, 1)).alias("rank_share"),
        ntile_bucket("row_no", n_buyers, 10).alias("decile"),
        "cumulative_cents",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by week of first purchase.

    Comparing cohorts at the same age shows whether retention is improving. Weeks in which a cohort
    made no purchases are omitted.
    """
    # The partitions of both windows are small: at most one row per calendar week.
    cohort_week = F.min("week").over(Window.partitionBy("account_id"))
    cohort_size = F.max("n_buyers").over(Window.partitionBy("cohort_week"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        read_account_purchases(spark, data_dir)
        .groupBy("account_id", week_of("placed_at").alias("week"))
        .agg(F.sum("total_cents").alias("cents"))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("n_buyers"), F.sum("cents").alias("revenue_cents"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_week", "weeks_later", "cohort_size", "n_buyers", "revenue_cents"
        )
        .withColumn("retention", F.col("n_buyers") / F.col("cohort_size"))
    )


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of buyers who buy again within N days, by first channel (Kaplan-Meier).

    Buyers with no second purchase are right-censored: they count in ``n_waiting`` only for the days
    observed so far, so recent buyers do not bias the curve downward as they would a plain average.
    There is one row per channel and day offset with at least one repeat purchase.
    """
    purchases = read_account_purchases(spark, data_dir).withColumn(
        "day", day_of("placed_at")
    )
    last_day = purchases.agg(F.max("day")).scalar()
    is_first = F.col("place") == 1
    days_later = F.datediff(F.coalesce("second_day", last_day), "first_day")
    # The window partitions are small: at most one row per calendar day for each channel.
    channel_window = Window.partitionBy("first_channel")
    survival = F.product(1 - F.col("n_returned") / F.col("n_waiting"))
    return (
        top_k(purchases, ["account_id"], ["placed_at", "purchase_id"], 2)
        .groupBy("account_id")
        .agg(
            F.max(F.when(is_first, F.col("channel"))).alias("first_channel"),
            F.min("day").alias("first_day"),
            F.max(F.when(~is_first, F.col("day"))).alias("second_day"),
        )
        .withColumn("days_later", days_later)
        .groupBy("first_channel", "days_later")
        .agg(F.count("*").alias("n_buyers"), F.count("second_day").alias("n_returned"))
        .withColumn(
            "n_waiting",
            F.sum("n_buyers").over(channel_window.orderBy(F.desc("days_later"))),
        )
        .filter(F.col("n_returned") > 0)
        .withColumn(
            "returned_share", 1 - survival.over(channel_window.orderBy("days_later"))
        )
        .select(
            "first_channel", "days_later", "n_waiting", "n_returned", "returned_share"
        )
    )


def _to_activity_entries(
    df: DataFrame,
    source: str,
    id_col: str,
    time_col: str,
    detail_col: str,
    amount: Column,
) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("source_id"),
        "account_id",
        F.col(time_col).alias("happened_at"),
        F.col(detail_col).alias("detail"),
        amount.cast("bigint").alias("amount_cents"),
    )
