"""Wholesale sales reports."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import is_finite, to_cents
from tillworks.operators.ranking import top_k
from tillworks.sources.tables import read_table


def regional_gross_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross sales of completed orders by customer region.

    Lines without a finite price are counted in ``n_lines`` but excluded from ``gross_cents``.
    """
    completed_orders = read_table(spark, data_dir, "orders").filter(
        F.col("o_orderstatus") == "F"
    )
    customers = (
        read_table(spark, data_dir, "customer")
        .join(
            read_table(spark, data_dir, "nation"),
            F.col("c_nationkey") == F.col("n_nationkey"),
        )
        .join(
            read_table(spark, data_dir, "region"),
            F.col("n_regionkey") == F.col("r_regionkey"),
        )
    )
    return (
        _aggregate_order_totals(read_table(spark, data_dir, "lineitem"))
        .join(completed_orders, "o_orderkey")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("r_name")
        .agg(
            F.sum("n_lines").alias("n_lines"), F.sum("gross_cents").alias("gross_cents")
        )
    )


def top_orders(spark: SparkSession, data_dir: str, n_orders: int = 100) -> DataFrame:
    """Return the top orders by value of their priced lines, breaking ties by lowest order key."""
    priced_lines = read_table(spark, data_dir, "lineitem").filter(
        is_finite("l_extendedprice")
    )
    orders = _aggregate_order_totals(priced_lines).join(
        read_table(spark, data_dir, "orders"), "o_orderkey"
    )
    ranked_orders = top_k(orders, [], [F.desc("gross_cents"), "o_orderkey"], n_orders)
    return ranked_orders.select(
        "place", "o_orderkey", "o_custkey", "n_lines", "gross_cents"
    )


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volumes, amounts and distinct orders and parts by return flag and line status.

    ``gross`` is before discount, ``net`` is after discount and ``charged`` also includes tax, which
    shows the cost of discounts and returns. Lines are included only if all four amounts are finite.
    """
    amount_cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    net_price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    group_keys = ["l_returnflag", "l_linestatus"]
    grouped = (
        read_table(spark, data_dir, "lineitem")
        .filter(reduce(and_, map(is_finite, amount_cols)))
        .groupBy(*group_keys)
    )
    # Count distinct values separately, or tasks would buffer every sum for each order and part.
    order_counts = grouped.agg(F.count_distinct("l_orderkey").alias("n_orders"))
    part_counts = grouped.agg(F.count_distinct("l_partkey").alias("n_parts"))
    totals = grouped.agg(
        F.count("*").alias("n_lines"),
        F.sum("l_quantity").alias("sum_quantity"),
        F.sum("l_extendedprice").alias("gross"),
        F.sum(net_price).alias("net"),
        F.sum(net_price * (1 + F.col("l_tax"))).alias("charged"),
        F.avg("l_discount").alias("mean_discount"),
    )
    metric_cols = (
        "n_lines n_orders n_parts sum_quantity gross net charged mean_discount".split()
    )
    return (
        totals.unionByName(order_counts, allowMissingColumns=True)
        .unionByName(part_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in metric_cols))
    )


def _aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per order so that orders with many lines cannot skew the join."""
    return lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count("*").alias("n_lines"),
        F.sum(to_cents("l_extendedprice")).alias("gross_cents"),
    )
