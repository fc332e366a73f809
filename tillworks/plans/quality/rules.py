"""Data quality rules for the shop's tables, and a report of their violations."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.plans.views import line_revenue
from tillworks.session import run_concurrently
from tillworks.sources.store import StoredTable
from tillworks.sources.tables import check_schema, read_table
from tillworks.sources.workspace import resolve_output_dir

# A rule passes if at most this percentage of its table's rows violate it.
MAX_FAILURE_PERCENT = 1

# Key columns that identify a failing row in each checked table.
ROW_KEYS = {
    "shop_events": ["event_id"],
    "purchases": ["purchase_id"],
    "purchase_lines": ["purchase_id", "line_no"],
    "products": ["product_id"],
    "categories": ["category_id"],
    "promotions": ["promo_id"],
}

TableLoader = Callable[[str], DataFrame]


class Rule(NamedTuple):
    """A data quality rule on ``table``.

    ``failures`` returns the violating rows, and its function name is used as the rule name.
    A row that represents several failures reports the count in an ``n_failed`` column.
    """

    table: str
    failures: Callable[[TableLoader], DataFrame]


def event_repeated(table: TableLoader) -> DataFrame:
    """Return duplicated event IDs, counting each occurrence after the first as a failure."""
    duplicate_counts = (
        table("shop_events")
        .groupBy("event_id")
        .agg((F.count("*") - 1).alias("n_failed"))
    )
    return duplicate_counts.filter(F.col("n_failed") > 0)


def event_unknown_product(table: TableLoader) -> DataFrame:
    """Return events that reference a product missing from the catalogue."""
    events = table("shop_events").filter(F.col("product_id").isNotNull())
    return events.join(table("products"), "product_id", "left_anti")


def line_without_purchase(table: TableLoader) -> DataFrame:
    """Return purchase lines with no matching purchase."""
    return table("purchase_lines").join(table("purchases"), "purchase_id", "left_anti")


def line_bad_quantity(table: TableLoader) -> DataFrame:
    """Return purchase lines with a zero or negative quantity."""
    return table("purchase_lines").filter(F.col("quantity") <= 0)


def purchase_total_mismatch(table: TableLoader) -> DataFrame:
    """Return purchases whose total differs from the sum of their lines."""
    line_totals = (
        table("purchase_lines")
        .groupBy("purchase_id")
        .agg(F.sum(line_revenue()).alias("cents"))
    )
    purchases = table("purchases").join(line_totals, "purchase_id", "left")
    return purchases.filter(F.col("total_cents") != F.zeroifnull("cents"))


def product_unknown_category(table: TableLoader) -> DataFrame:
    """Return products with a null or unknown category."""
    return table("products").join(table("categories"), "category_id", "left_anti")


def promotion_empty(table: TableLoader) -> DataFrame:
    """Return promotions that end at or before their start time."""
    return table("promotions").filter(F.col("ends_at") <= F.col("starts_at"))


RULES = [
    Rule("shop_events", event_repeated),
    Rule("shop_events", event_unknown_product),
    Rule("purchase_lines", line_without_purchase),
    Rule("purchase_lines", line_bad_quantity),
    Rule("purchases", purchase_total_mismatch),
    Rule("products", product_unknown_category),
    Rule("promotions", promotion_empty),
]


def data_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the keys of failing rows and return checked and failed row counts per rule.

    Rule violations are only reported. A schema mismatch fails the job, since rule results on that
    table would be unreliable.
    """
    run_concurrently(spark, partial(check_schema, spark, data_dir), ROW_KEYS)
    table = partial(read_table, spark, data_dir)
    failures_table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/quality_failures"
    )
    failures_table.replace(
        reduce(DataFrame.union, (_get_failing_keys(rule, table) for rule in RULES))
    )

    checked_counts = reduce(
        DataFrame.union, (_count_checked_rows(rule, table) for rule in RULES)
    )
    failed_counts = (
        failures_table.read()
        .groupBy("rule_name")
        .agg(F.sum("n_failed").alias("n_failed"))
    )
    return (
        checked_counts.join(failed_counts, "rule_name", "left")
        .fillna(0, ["n_failed"])
        .withColumn(
            "passed",
            F.col("n_failed") * 100 <= F.col("n_checked") * MAX_FAILURE_PERCENT,
        )
    )


def _get_failing_keys(rule: Rule, table: TableLoader) -> DataFrame:
    failing_rows = rule.failures(table)
    n_failed = F.col("n_failed") if "n_failed" in failing_rows.columns else F.lit(1)
    return failing_rows.select(
        F.lit(rule.failures.__name__).alias("rule_name"),
        F.lit(rule.table).alias("table_name"),
        F.to_json(F.struct(*ROW_KEYS[rule.table])).alias("row_key"),
        n_failed.cast("bigint").alias("n_failed"),
    )


def _count_checked_rows(rule: Rule, table: TableLoader) -> DataFrame:
    return table(rule.table).agg(
        F.lit(rule.failures.__name__).alias("rule_name"),
        F.count("*").alias("n_checked"),
    )
