"""Revenue by time, location, product and category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero
from tillworks.functions.times import day_of, month_of, list_region_time_zones, week_of
from tillworks.operators.hierarchies import find_ancestors
from tillworks.operators.ranking import top_k
from tillworks.operators.sequencing import Sequencer, running_count, running_sum
from tillworks.plans.views import read_active_purchases, read_sold_lines
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize_with_metrics

# Cumulative revenue thresholds, in percent, for class A and for classes A and B combined.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, country and channel, with subtotals and a grand total.

    ``detail`` is the number of dimensions a row is grouped by, which distinguishes a subtotal from
    a null dimension value.
    """
    dimensions = ["month_start", "ship_country", "channel"]
    return (
        read_active_purchases(spark, data_dir)
        .withColumn("month_start", month_of("placed_at"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail"),
            F.count("*").alias("n_purchases"),
            F.count_distinct("account_id").alias("n_buyers"),
            F.sum("total_cents").alias("revenue_cents"),
        )
        .select("detail", *dimensions, "n_purchases", "n_buyers", "revenue_cents")
    )


def purchases_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by the buyer's local weekday (1 is Monday) and hour, to schedule mailings.

    Daylight saving time is applied as of each purchase. Guests, unknown accounts and accounts
    without a valid time zone default to UTC.
    """
    time_zones = (
        read_table(spark, data_dir, "accounts")
        .filter(F.col("time_zone").isin(list_region_time_zones(spark)))
        .select("account_id", "time_zone")
    )
    local_time = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), "placed_at")
    return (
        read_active_purchases(spark, data_dir)
        .join(time_zones, "account_id", "left")
        .fillna({"time_zone": "UTC"})
        .groupBy(
            "time_zone",
            (F.weekday(day_of(local_time)) + 1).alias("local_weekday"),
            F.hour(local_time).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("n_purchases"),
            F.sum("total_cents").alias("revenue_cents"),
        )
    )


def product_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily revenue with trend metrics.

    The metrics are the rolling total over seven calendar days, the cumulative total and the revenue
    seven days earlier. Days without sales count as zero and have no row.
    """
    # Window partitions are bounded: a product has at most one row per calendar day.
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("sale_day"))
    frames = {
        "revenue_7d_cents": product_window.rangeBetween(-6, 0),
        "revenue_to_date_cents": product_window.rangeBetween(
            Window.unboundedPreceding, 0
        ),
        "week_earlier_cents": product_window.rangeBetween(-7, -7),
    }
    totals = {
        name: F.sum("revenue_cents").over(frame) for name, frame in frames.items()
    }
    return (
        read_sold_lines(spark, data_dir)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id", day_of("placed_at").alias("sale_day"))
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .withColumns(totals)
        .fillna(0, list(totals))
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, n_products: int = 3
) -> DataFrame:
    """Return the top products by revenue per category and week, breaking ties by lowest product id."""
    weekly = (
        read_sold_lines(spark, data_dir)
        .groupBy("product_id", week_of("placed_at").alias("week_start"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
        .join(read_table(spark, data_dir, "products"), "product_id")
    )
    group_cols = ["week_start", "category_id"]
    top_products = top_k(
        weekly, group_cols, [F.desc("revenue_cents"), "product_id"], n_products
    )
    return top_products.select(
        *group_cols, "place", "product_id", "units", "revenue_cents"
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes, to prioritize stock availability.

    Class A is the smallest set of top-ranked products covering 80% of revenue; B extends it to 95%.
    """
    products, totals = materialize_with_metrics(
        _aggregate_product_revenue(spark, data_dir),
        n_rows=F.count("*"),
        cents=sum_or_zero("revenue_cents"),
    )
    products = products.withColumn("highest_first", F.bitwise_not("revenue_cents"))
    preceding_revenue = F.col("cumulative_cents") - F.col("revenue_cents")
    abc_class = (
        F.when(100 * preceding_revenue < CLASS_A_PERCENT * totals["cents"], "A")
        .when(100 * preceding_revenue < CLASS_B_PERCENT * totals["cents"], "B")
        .otherwise("C")
    )
    running_aggs = {
        "place": running_count(),
        "cumulative_cents": running_sum("revenue_cents"),
    }
    return (
        Sequencer(products, [], ["highest_first", "product_id"], totals["n_rows"])
        .scan(products, running_aggs)
        .select(
            "product_id", "revenue_cents", *running_aggs, abc_class.alias("abc_class")
        )
    )


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category count, product count and revenue per subtree, to compare departments.

    The hierarchy may have any depth. If it contains a cycle, each category in it still counts once.
    """
    category_totals = (
        read_table(spark, data_dir, "products")
        .join(_aggregate_product_revenue(spark, data_dir), "product_id", "left")
        .groupBy(F.col("category_id").alias("node"))
        .agg(F.count("*").alias("n_products"), F.sum("revenue_cents").alias("cents"))
    )
    edges = read_table(spark, data_dir, "categories").select("category_id", "parent_id")
    return (
        find_ancestors(edges.toDF("node", "parent"))
        .join(category_totals, "node", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.count("*").alias("n_categories"),
            sum_or_zero("n_products").alias("n_products"),
            sum_or_zero("cents").alias("revenue_cents"),
        )
    )


def _aggregate_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_sold_lines(spark, data_dir).filter(F.col("product_id").isNotNull())
    return lines.groupBy("product_id").agg(
        F.sum("revenue_cents").alias("revenue_cents")
    )
