"""Estimates of future refunds on captured payments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import int_div, sum_or_zero
from tillworks.functions.times import week_of
from tillworks.plans.views import deduplicate_payments
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize, materialize_with_metrics


def refund_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured, refunded and expected refund amounts by payment method and week of sale.

    A purchase is attributed to the method and week of its first capture. The week of the latest
    capture is incomplete, so only earlier payments are included. The refund rate for each delay in
    weeks is measured only on sales at least that old. ``expected_cents`` applies the rates for the
    delays a week has not yet reached; this is the additive method of loss reserving.
    Refunds without a capture are excluded, and those that precede their capture have zero delay.
    """
    payments = deduplicate_payments(read_table(spark, data_dir, "payments"))
    payments = payments.filter(
        "purchase_id IS NOT NULL AND kind IN ('capture', 'refund')"
    )
    week = F.unix_date(week_of("paid_at")).alias("week")
    is_capture = F.col("kind") == "capture"
    sale = F.struct("paid_at", "payment_id", "pay_method", week).alias("sale")
    payments, metrics = materialize_with_metrics(
        payments.select("purchase_id", "kind", "amount_cents", week, sale),
        week=F.max(F.when(is_capture, F.col("week"))),
    )
    last_complete_week = F.lit(metrics["week"]).cast("int") - 7
    cash_flows = _aggregate_payment_amounts(
        payments.filter(F.col("week") <= last_complete_week)
    )

    # Align sale age and refund delay on one `weeks` key, giving at most a row per method and week.
    by_age = cash_flows.withColumn(
        "weeks", _weeks_between(F.col("sold_in"), last_complete_week)
    )
    by_delay = cash_flows.selectExpr(
        "pay_method", "delay AS weeks", "refunded_cents AS delayed_cents"
    )
    amount_cols = ["captured_cents", "refunded_cents"]
    age_window = Window.partitionBy("pay_method").orderBy(F.desc("weeks"))
    remaining_rate = F.sum("rate").over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_age.unionByName(by_delay, allowMissingColumns=True)
        .groupBy("pay_method", "weeks")
        .agg(
            F.date_from_unix_date(F.max("sold_in")).alias("week_start"),
            *(
                sum_or_zero(name).alias(name)
                for name in [*amount_cols, "delayed_cents"]
            ),
        )
        .withColumn("old_enough", F.sum("captured_cents").over(age_window))
        .withColumn("rate", F.try_divide("delayed_cents", "old_enough"))
        .withColumn(
            "expected_cents", F.col("captured_cents") * F.zeroifnull(remaining_rate)
        )
        .filter("week_start IS NOT NULL")
        .select("pay_method", "week_start", *amount_cols, "expected_cents")
    )


def _aggregate_payment_amounts(payments: DataFrame) -> DataFrame:
    """Sum captured and refunded cents by method, sale week (``sold_in``) and ``delay`` in weeks."""
    captures = payments.filter("kind = 'capture'")
    total_cents = F.sum("amount_cents").alias("cents")
    first_captures = captures.groupBy("purchase_id").agg(F.min("sale").alias("sale"))
    weekly_totals = payments.groupBy("purchase_id", "week", "kind").agg(total_cents)
    delay = F.greatest(_weeks_between(F.col("sale.week"), F.col("week")), F.lit(0))
    return materialize(
        weekly_totals.join(first_captures, "purchase_id")
        .groupBy(
            "sale.pay_method", F.col("sale.week").alias("sold_in"), delay.alias("delay")
        )
        .agg(
            F.expr("sum(if(kind = 'capture', cents, 0)) AS captured_cents"),
            F.expr("sum(if(kind = 'refund', cents, 0)) AS refunded_cents"),
        )
    )


def _weeks_between(start_day: Column, end_day: Column) -> Column:
    return int_div(end_day - start_day, 7)
