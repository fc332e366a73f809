"""Status reports on the wholesale order book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import to_cents
from tillworks.sources.tables import read_table


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no line items, which suggests incomplete order entry."""
    return (
        read_table(spark, data_dir, "orders")
        .join(
            _distinct_order_keys(read_table(spark, data_dir, "lineitem")),
            "o_orderkey",
            "left_anti",
        )
        .select("o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate")
    )


def customers_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customers with a returned line on an urgent order, for sales follow-up."""
    returned_lines = read_table(spark, data_dir, "lineitem").filter(
        F.col("l_returnflag") == "R"
    )
    customer_keys = (
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_orderpriority") == "1-URGENT")
        .join(_distinct_order_keys(returned_lines), "o_orderkey", "left_semi")
        .select(F.col("o_custkey").alias("c_custkey"))
        .distinct()
    )
    return (
        read_table(spark, data_dir, "customer")
        .join(customer_keys, "c_custkey", "left_semi")
        .select("c_custkey", "c_name", "c_mktsegment")
    )


def customer_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, value and oldest date of each customer's open (undelivered) orders.

    Customers without open orders get a zero count and value. Orders without a finite price are
    counted but add no value.
    """
    open_orders = (
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_orderstatus") == "O")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(
            F.count("*").alias("n_open_orders"),
            F.sum(to_cents("o_totalprice")).alias("open_cents"),
            F.min("o_orderdate").alias("oldest_open_at"),
        )
    )
    nations = read_table(spark, data_dir, "nation")
    return (
        read_table(spark, data_dir, "customer")
        .join(open_orders, "c_custkey", "left")
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .select("c_custkey", "n_name", "n_open_orders", "open_cents", "oldest_open_at")
        .fillna(0, ["n_open_orders", "open_cents"])
    )


def _distinct_order_keys(lines: DataFrame) -> DataFrame:
    """Deduplicate order keys, as Spark cannot split a hot key on a semi/anti join's right side."""
    return lines.select(F.col("l_orderkey").alias("o_orderkey")).distinct()
