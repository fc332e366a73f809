"""Market basket analysis: association rules and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.lookup import lookup
from tillworks.plans.views import read_sold_lines
from tillworks.sources.workspace import materialize


def basket_pair_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return association rules between product pairs, in both directions, for cross-selling.

    ``confidence`` is the fraction of baskets with the antecedent that also contain the consequent.
    ``lift`` is the confidence divided by the fraction of all baskets that contain the consequent.
    A pair must occur in at least ``min_baskets`` baskets.
    """
    basket_items = build_basket_items(read_sold_lines(spark, data_dir))
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count().toDF("then_product", "n_then")
    confidence = F.col("n_baskets") / F.col("n_if")
    return lookup(
        count_directed_pairs(basket_items, min_baskets), item_counts, ["then_product"]
    ).select(
        "if_product",
        "then_product",
        "n_baskets",
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("n_then")).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Return frequent product itemsets with exact basket counts, as candidates for bundles."""
    basket_items = build_basket_items(read_sold_lines(spark, data_dir))
    return frequent_itemsets(basket_items, min_baskets, max_size).select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        "n_baskets",
    )


def build_basket_items(lines: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of purchase (``basket``) and product (``item``)."""
    basket_items = lines.select(
        F.col("purchase_id").alias("basket"), F.col("product_id").alias("item")
    )
    # Staying partitioned by purchase would stop Spark from splitting a skewed basket in the join.
    return materialize(basket_items.dropna().repartition("basket", "item").distinct())


def count_directed_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Count the baskets for each frequent (``if_product``, ``then_product``) pair.

    ``n_baskets`` counts baskets with both products, and ``n_if`` those with ``if_product``.
    """
    pairs = (
        frequent_itemsets(basket_items, min_baskets, max_size=2)
        .select(
            F.explode(F.array("items", F.reverse("items"))).alias("pair"), "n_baskets"
        )
        .select(F.col("pair")[0], F.col("pair")[1], "n_baskets")
        .toDF("if_product", "then_product", "n_baskets")
    )
    item_counts = basket_items.groupBy("item").count().toDF("if_product", "n_if")
    return lookup(pairs, item_counts, ["if_product"])
