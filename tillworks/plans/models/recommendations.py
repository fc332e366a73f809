"""Product recommendations based on co-purchases and popularity.

Each seed product has a list of co-purchased products, ranked by the probability of appearing in
the same basket. A global list with a null seed ranks products by popularity and applies to every
account. A product's score for an account is its maximum score across that account's lists.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import start_of_day
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import top_k
from tillworks.operators.sequencing import Sequencer, running_count
from tillworks.plans.sales.baskets import build_basket_items, count_directed_pairs
from tillworks.plans.views import read_sold_lines
from tillworks.session import get_shuffle_partitions
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize, materialize_with_count

HISTORY_END = date(2024, 3, 18)
MIN_SHARED_BASKETS = 2
# Pseudo-count added to the denominator to smooth the rule confidence of rarely sold products.
PRIOR_BASKETS = 10


def product_recommendations(
    spark: SparkSession, data_dir: str, until: date = HISTORY_END, n_products: int = 10
) -> DataFrame:
    """Return the top unpurchased products for each account with a purchase before ``until``."""
    history = materialize(
        read_sold_lines(spark, data_dir)
        .filter(
            F.col("account_id").isNotNull() & (F.col("placed_at") < start_of_day(until))
        )
        .join(read_table(spark, data_dir, "products"), "product_id", "left_semi")
        .select("account_id", "purchase_id", "product_id")
    )
    purchased = history.select("account_id", "product_id").distinct()
    item_scores, n_entries = materialize_with_count(
        _score_co_purchases(history).union(_score_popularity(purchased))
    )
    candidates = _prune_candidates(purchased, item_scores, n_entries, n_products)
    # Union in purchased products with a null score so that the aggregation can exclude them.
    scores = (
        candidates.unionByName(purchased, allowMissingColumns=True)
        .groupBy("account_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    top_products = top_k(
        scores, ["account_id"], [F.desc("score"), "product_id"], n_products
    )
    return top_products.select("account_id", "place", "product_id")


def _score_co_purchases(history: DataFrame) -> DataFrame:
    return count_directed_pairs(build_basket_items(history), MIN_SHARED_BASKETS).select(
        F.col("if_product").alias("seed"),
        F.col("then_product").alias("product_id"),
        (F.col("n_baskets") / (F.col("n_if") + PRIOR_BASKETS)).alias("score"),
    )


def _score_popularity(purchased: DataFrame) -> DataFrame:
    share = F.col("count") / purchased.agg(F.count("*")).scalar()
    return (
        purchased.groupBy("product_id").count().select(F.lit(None), "product_id", share)
    )


def _prune_candidates(
    purchased: DataFrame, item_scores: DataFrame, n_entries: int, n_products: int
) -> DataFrame:
    """Return the entries of each account's lists that could reach its top ``n_products``.

    An entry cannot qualify once ``n_products`` unpurchased products outrank it, so truncating each
    list at ``n_products`` plus the account's purchased product count is lossless. Lists are joined
    in pages that double in size, so an account needs only a few request rows per list and fetches
    at most twice the entries it uses.
    """
    account_depths = purchased.groupBy("account_id").agg(
        (F.count("*") + n_products).alias("depth")
    )
    page_requests = (
        lookup(purchased.toDF("account_id", "seed"), account_depths, ["account_id"])
        .unionByName(account_depths, allowMissingColumns=True)
        .withColumn("page", F.explode(F.sequence(F.lit(1), _rank_bucket("depth"))))
    )
    item_scores = item_scores.withColumn("best_first", -F.col("score"))
    pages = (
        Sequencer(item_scores, ["seed"], ["best_first", "product_id"], n_entries)
        .scan(item_scores, {"rank": running_count()})
        .withColumn("page", _rank_bucket("rank"))
    )
    # Every account joins the null-seed list, so salt that hot key. Smaller pages get more salts.
    page_size = F.pow(2, F.col("page") - 1)
    n_salts = F.ceil(
        get_shuffle_partitions(purchased.sparkSession) * n_products / page_size
    )
    n_salts = F.when(F.col("seed").isNull(), n_salts).otherwise(1)
    page_requests = page_requests.withColumn(
        "lane", F.pmod(F.xxhash64("account_id"), n_salts)
    )
    pages = pages.withColumn("lane", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        lookup(page_requests, pages, ["seed", "page", "lane"])
        .filter(F.col("rank") <= F.col("depth"))
        .select("account_id", "product_id", "score")
    )


def _rank_bucket(rank_col: str) -> Column:
    return F.length(F.bin(rank_col))
