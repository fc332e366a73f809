"""Allocate offers for viewed products, subject to available stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import epoch_micros
from tillworks.operators.lookup import lookup
from tillworks.operators.matching import greedy_matching
from tillworks.operators.ranking import top_k
from tillworks.plans.stock.planning import compute_stock_positions
from tillworks.plans.views import shop_events, read_sold_lines, deduplicate_events
from tillworks.sources.tables import read_table

MAX_OFFERS = 3

_OFFER_KEY = ["account_id", "product_id"]


def assign_stock_offers(
    spark: SparkSession, data_dir: str, max_offers: int = MAX_OFFERS
) -> DataFrame:
    """Assign each account offers for products it viewed but never bought, limited by stock.

    Candidates are matched greedily in priority order: most views, then most recently received view,
    then lowest account and product id. A candidate is skipped once its account has ``max_offers``
    or its product's stock is fully allocated. ``place`` ranks an account's offers in that order.
    """
    views = shop_events(spark, data_dir, "product_view").dropna(subset=_OFFER_KEY)
    viewed_not_bought = (
        deduplicate_events(views, *_OFFER_KEY, "received_at")
        .groupBy(_OFFER_KEY)
        .agg(F.count("*").alias("n_views"), F.max("received_at").alias("last_seen_at"))
        .join(
            read_sold_lines(spark, data_dir).select(_OFFER_KEY).distinct(),
            _OFFER_KEY,
            "left_anti",
        )
    )
    stock_positions = compute_stock_positions(
        read_table(spark, data_dir, "stock_moves")
    )
    stock = stock_positions.groupBy("product_id").agg(F.sum("on_hand").alias("stock"))
    priority_cols = {
        "fewer": -F.col("n_views"),
        "earlier": -epoch_micros("last_seen_at"),
    }
    candidates = lookup(viewed_not_bought, stock, ["product_id"])
    candidates = candidates.withColumns(
        {**priority_cols, "allowance": F.lit(max_offers)}
    )
    order_by = [*priority_cols, *_OFFER_KEY]
    offers = greedy_matching(
        candidates, {"account_id": "allowance", "product_id": "stock"}, order_by
    )
    return top_k(offers, ["account_id"], order_by, max_offers).select(
        "account_id", "place", "product_id", "n_views", "last_seen_at"
    )
