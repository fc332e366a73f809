"""Monthly accounts receivable statements per buyer. Closed months are immutable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero
from tillworks.functions.times import date_literal, day_of, month_of
from tillworks.plans.views import deduplicate_payments, read_active_purchases
from tillworks.sources.store import StoredTable
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
    releasing,
)

_MOVEMENT_COLUMNS = ["opening_cents", "billed_cents", "paid_cents"]
_AGING_COLUMNS = [
    "owed_0_30_cents",
    "owed_31_60_cents",
    "owed_older_cents",
    "credit_cents",
]
_STATEMENT_SCHEMA = "account_id BIGINT, month_start DATE, " + ", ".join(
    f"{name} BIGINT" for name in [*_MOVEMENT_COLUMNS, "closing_cents", *_AGING_COLUMNS]
)


class ReconciliationError(RuntimeError):
    """Raised when open bills do not reconcile with the closing balances. The month stays open."""


def close_monthly_receivables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Close open months with ledger entries, up to and including the month of ``through``.

    Returns the statements of all closed months. Each statement rolls the buyer's previous balance
    forward by the month's bills and captures, and buckets open bills by age at month end. Guests
    are grouped as one buyer. A capture is booked at the latest of its payment, arrival and billing
    times, so late-arriving captures fall into a later month. If the source data of a closed month
    changes anyway, closing the next month raises ``ReconciliationError``.
    """
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/receivables", ["month_start"]
    )
    empty_df = spark.createDataFrame([], _STATEMENT_SCHEMA).limit(0)
    with releasing():
        ledger = materialize(
            _read_ledger_entries(spark, data_dir).sortWithinPartitions("month")
        )
        month, open_bills = F.col("month"), None
        eligible_entries = (
            ledger.filter(month <= F.unix_date(date_literal(through)))
            if through
            else ledger
        )
        # Safe to collect: at most one value per calendar month.
        for start_day in sorted(eligible_entries.agg(F.collect_set(month)).first()[0]):
            if table.exists and start_day <= table.notes["closed"]:
                continue
            entries = ledger.filter(month == start_day)
            open_bills = materialize(
                _update_open_bills(
                    open_bills or ledger.filter(month < start_day), entries
                )
            )
            previous = table.read_newest() if table.exists else empty_df
            table.append(
                _validate_statements(
                    _build_statements(previous, entries, open_bills, start_day)
                ),
                closed=start_day,
            )
    return table.read() if table.exists else empty_df


def _read_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills and their captures, with ``month`` as the epoch day of the month's start."""
    bills = read_active_purchases(spark, data_dir)
    captures = deduplicate_payments(read_table(spark, data_dir, "payments")).filter(
        "kind = 'capture'"
    )
    bill_cols = ["purchase_id", "account_id", day_of("placed_at").alias("placed_on")]
    debits = bills.select(*bill_cols, "placed_at", "total_cents", F.lit(0))
    booked_at = F.greatest("paid_at", "received_at", "placed_at")
    credits = captures.join(bills, "purchase_id").select(
        *bill_cols, booked_at, F.lit(0), "amount_cents"
    )
    ledger = debits.union(credits).toDF(
        *debits.columns[:3], "month", "billed_cents", "paid_cents"
    )
    return ledger.withColumn("month", F.unix_date(month_of("month")))


def _update_open_bills(prior_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return bills with a non-zero balance. Only these are carried forward to the next month."""
    return (
        prior_entries.drop("month")
        .unionByName(new_entries.drop("month"))
        .groupBy("purchase_id", "account_id", "placed_on")
        .agg(*(F.sum(name).alias(name) for name in ("billed_cents", "paid_cents")))
        .filter("billed_cents != paid_cents")
    )


def _build_statements(
    previous: DataFrame, entries: DataFrame, open_bills: DataFrame, start_day: int
) -> DataFrame:
    month_start = F.date_from_unix_date(F.lit(start_day))
    balance = F.expr("billed_cents - paid_cents")
    age_days = F.datediff(F.last_day(month_start), "placed_on")
    aging_bucket = (
        F.when(balance < 0, 3)
        .when(age_days > 60, 2)
        .when(age_days > 30, 1)
        .otherwise(0)
    )
    aged_balances = (
        F.when(aging_bucket == i, balance).alias(name)
        for i, name in enumerate(_AGING_COLUMNS)
    )
    closing = F.expr("opening_cents + billed_cents - paid_cents AS closing_cents")
    return (
        previous.select("account_id", F.col("closing_cents").alias("opening_cents"))
        .unionByName(entries, allowMissingColumns=True)
        .unionByName(
            open_bills.select("account_id", *aged_balances), allowMissingColumns=True
        )
        .groupBy("account_id")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in _MOVEMENT_COLUMNS + _AGING_COLUMNS
            )
        )
        .select(
            "account_id",
            month_start.alias("month_start"),
            *_MOVEMENT_COLUMNS,
            closing,
            *_AGING_COLUMNS,
        )
    )


def _validate_statements(statements: DataFrame) -> DataFrame:
    is_unbalanced = sum(map(F.col, _AGING_COLUMNS)) != F.col("closing_cents")
    month = F.max("month_start").cast("string")
    statements, metrics = materialize_with_metrics(
        statements, n_off=F.count_if(is_unbalanced), month=month
    )
    if metrics["n_off"]:
        raise ReconciliationError(
            "{n_off} statements of the month from {month} are off".format(**metrics)
        )
    return statements
