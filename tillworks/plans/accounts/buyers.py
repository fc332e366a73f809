"""Weekly point-in-time buyer profiles, for training and scoring models without data leakage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.functions.times import day_of, week_of
from tillworks.operators.ranking import keep_first
from tillworks.plans.views import (
    read_account_purchases,
    deduplicate_payments,
    shop_events,
    deduplicate_events,
)
from tillworks.sources.store import StoredTable
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import (
    materialize,
    resolve_output_dir,
    delete_scratch_tables,
)

RECENT_WEEKS = 4

_PROFILE_KEY = ["as_of", "account_id"]


def build_buyer_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each buyer's purchase, refund and browsing features as of each Monday.

    There is one profile per Monday that follows a week with purchases, for each account with a
    purchase by then. The ``28d`` columns and the most viewed category cover the previous four
    weeks, using only data that had arrived by that Monday. A rerun overwrites the stored profiles.
    """
    weekly_purchases = materialize(
        read_account_purchases(spark, data_dir)
        .groupBy("account_id", _next_monday("placed_at").alias("known_from"))
        .agg(
            F.count("*").alias("n"),
            F.max(day_of("placed_at")).alias("day"),
            F.sum("total_cents").alias("cents"),
        )
    )
    event_counts = materialize(_daily_event_counts(spark, data_dir))
    category_views = _recent_totals(
        event_counts.dropna(), F.sum("n").alias("n"), "top_category_id"
    )
    profiles = _cumulative_totals(weekly_purchases)
    for feature in [
        _recent_totals(weekly_purchases, F.sum("cents").alias("spend_28d_cents")),
        _recent_totals(
            _read_refunds(spark, data_dir),
            F.sum("amount_cents").alias("refunds_28d_cents"),
        ),
        _recent_totals(event_counts, F.count_distinct("day").alias("active_days_28d")),
        keep_first(category_views, _PROFILE_KEY, [F.desc("n"), "top_category_id"]).drop(
            "n"
        ),
    ]:
        profiles = profiles.join(feature, _PROFILE_KEY, "left")

    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/buyer_profiles", ["as_of"]
    )
    table.replace(
        profiles.fillna(0, ["spend_28d_cents", "refunds_28d_cents", "active_days_28d"])
    )
    delete_scratch_tables(weekly_purchases, event_counts)
    return table.read()


def _next_monday(time_col: ColumnOrName) -> Column:
    return F.date_add(week_of(time_col), 7)


def _cumulative_totals(weekly_purchases: DataFrame) -> DataFrame:
    """Compute each buyer's running purchase count and recency, forward-filled across Mondays."""
    # The collected array and each window partition are small: at most one entry per calendar week.
    mondays = weekly_purchases.agg(F.collect_set("known_from")).scalar()
    account_window = Window.partitionBy("account_id").orderBy("known_from")
    until = F.col("until")
    as_of_dates = F.filter(
        "mondays",
        lambda day: (day >= F.col("known_from")) & (until.isNull() | (day < until)),
    )
    return (
        weekly_purchases.withColumn("n_purchases", F.sum("n").over(account_window))
        .withColumn("until", F.lead("known_from").over(account_window))
        .withColumn("mondays", mondays)
        .withColumn("as_of", F.explode(as_of_dates))
        .select(
            *_PROFILE_KEY,
            "n_purchases",
            F.datediff("as_of", "day").alias("recency_days"),
        )
    )


def _recent_totals(df: DataFrame, agg_expr: Column, *group_cols: str) -> DataFrame:
    """Aggregate per profile over the lookback window, using only rows known by ``as_of``."""
    first_monday = _next_monday("day")
    mondays = F.array(
        *(F.date_add(first_monday, 7 * week) for week in range(RECENT_WEEKS))
    )
    eligible = df.withColumn("as_of", F.explode(mondays)).filter("as_of >= known_from")
    return eligible.groupBy(*_PROFILE_KEY, *group_cols).agg(agg_expr)


def _read_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        deduplicate_payments(read_table(spark, data_dir, "payments"))
        .filter(F.col("kind") == "refund")
        .join(read_account_purchases(spark, data_dir), "purchase_id")
        .withColumn("day", day_of("paid_at"))
        .withColumn("known_from", _next_monday(F.greatest("received_at", "placed_at")))
    )


def _daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per account, day and arrival week, splitting product views by category."""
    events = deduplicate_events(
        shop_events(spark, data_dir).dropna(subset="account_id"),
        "account_id",
        day_of("event_time").alias("day"),
        _next_monday("received_at").alias("known_from"),
        F.when(F.col("event_type") == "product_view", F.col("product_id")).alias(
            "product_id"
        ),
    )
    products = read_table(spark, data_dir, "products").select(
        "product_id", "category_id"
    )
    return (
        events.dropna(subset="product_id")
        .join(products.toDF("product_id", "top_category_id"), "product_id", "left")
        .unionByName(events.filter("product_id IS NULL"), allowMissingColumns=True)
        .groupBy("account_id", "day", "known_from", "top_category_id")
        .agg(F.count("*").alias("n"))
    )
