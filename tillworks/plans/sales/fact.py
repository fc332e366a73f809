"""The sales fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import day_of
from tillworks.plans.catalogue.prices import with_list_price
from tillworks.plans.views import line_revenue
from tillworks.sources.quarantine import write_with_quarantine
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize, resolve_output_dir

FACT_COLUMNS = [
    "purchase_id",
    "line_no",
    "sale_day",
    "account_id",
    "channel",
    "product_id",
    "brand",
    "category_name",
    "quantity",
    "revenue_cents",
    "list_cents",
]


def build_sales_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales fact table, partitioned by day, and return it.

    Each sold line is enriched with its purchase, product and list price. Lines with an unknown
    purchase or a non-positive quantity are quarantined. Remaining lines of cancelled purchases
    are filtered out. A missing product, category or price never drops a line.
    """
    reject_reason = F.when(F.col("status").isNull(), "unknown_purchase").when(
        F.col("quantity") <= 0, "bad_quantity"
    )
    is_valid = F.col("reject_reason").isNull()
    purchases = read_table(spark, data_dir, "purchases").select(
        "purchase_id", "placed_at", "account_id", "channel", "status"
    )
    lines = materialize(
        read_table(spark, data_dir, "purchase_lines")
        .join(purchases, "purchase_id", "left")
        .withColumn("reject_reason", reject_reason)
        .filter(~is_valid | (F.col("status") != "cancelled"))
    )
    categories = read_table(spark, data_dir, "categories").select(
        "category_id", F.col("name").alias("category_name")
    )
    products = read_table(spark, data_dir, "products").join(
        categories, "category_id", "left"
    )
    prices = read_table(spark, data_dir, "price_changes")
    facts = (
        with_list_price(lines, prices, ("placed_at", "line_no"))
        .withColumnRenamed("price_cents", "list_cents")
        .join(products, "product_id", "left")
        .withColumns({"sale_day": day_of("placed_at"), "revenue_cents": line_revenue()})
        .select(*FACT_COLUMNS, "unit_cents", "reject_reason")
    )
    path = f"{resolve_output_dir(spark, out_dir)}/sales_fact"
    return write_with_quarantine(facts, path, is_valid, "sale_day").accepted.select(
        *FACT_COLUMNS
    )
