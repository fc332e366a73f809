"""Search and product browsing analytics. Duplicate events are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import pushdown_barrier
from tillworks.functions import strict_json as json
from tillworks.functions.text import normalize_search_term
from tillworks.functions.times import week_of
from tillworks.operators.bags import count_copies_per_side
from tillworks.operators.communities import to_bidirectional_edges, find_communities
from tillworks.operators.lookup import lookup
from tillworks.operators.pagerank import pagerank
from tillworks.operators.sequencing import preceding
from tillworks.plans.views import (
    SESSION_GAP,
    scan_device_history,
    shop_events,
    read_sold_lines,
    deduplicate_events,
)
from tillworks.sources.workspace import materialize, materialize_with_cleanup


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search volume and zero-result counts per term, normalizing case and whitespace.

    A frequent term with no hits indicates a gap in the catalog. Searches whose properties are not
    a JSON object with a string ``q`` are excluded.
    """
    searches = deduplicate_events(
        shop_events(spark, data_dir, "search"), "device_id", "props"
    )
    return (
        searches.withColumn("members", json.parse_object("props"))
        .select(
            "device_id",
            pushdown_barrier(
                normalize_search_term(json.as_string(json.get_member("members", "q")))
            ).alias("term"),
            json.as_number(json.get_member("members", "hits")).alias("hits"),
        )
        .filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.count("*").alias("n_searches"),
            F.count_distinct("device_id").alias("n_devices"),
            F.count_if(F.col("hits") == 0).alias("n_no_hits"),
            F.avg("hits").alias("mean_hits"),
        )
    )


def product_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot view, add-to-cart and remove-from-cart counts per product and week.

    A low ``add_rate`` indicates a page that gets traffic but converts poorly.
    """
    count_columns = {
        "product_view": "n_views",
        "add_to_cart": "n_adds",
        "remove_from_cart": "n_removes",
    }
    events = shop_events(spark, data_dir, *count_columns).filter(
        F.col("product_id").isNotNull()
    )
    event_type = F.col("event_type")
    counts = (
        F.count_if(event_type == value).alias(name)
        for value, name in count_columns.items()
    )
    return (
        deduplicate_events(
            events,
            "product_id",
            week_of("event_time").alias("week_start"),
            "event_type",
        )
        .groupBy("product_id", "week_start")
        .agg(*counts)
        .withColumn("add_rate", F.try_divide("n_adds", "n_views"))
    )


def viewed_and_bought_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account-product pair as viewed only, bought only or both.

    Viewed-only products are candidates for a reminder.
    """
    key_columns = ["account_id", "product_id"]
    viewed = shop_events(spark, data_dir, "product_view").select(*key_columns).dropna()
    bought = read_sold_lines(spark, data_dir).select(*key_columns).dropna()
    membership = (
        F.when(F.col("n_right") == 0, "viewed_only")
        .when(F.col("n_left") == 0, "bought_only")
        .otherwise("both")
    )
    return count_copies_per_side(viewed, bought).select(
        *key_columns, membership.alias("membership")
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by running PageRank on the graph of view-to-view transitions.

    A transition is two consecutive views of different products on one device within the session
    gap. Products with no transitions have no score.
    """
    transitions = _build_view_transitions(shop_events(spark, data_dir, "product_view"))
    return pagerank(transitions).withColumnRenamed("node", "product_id")


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that are browsed together, regardless of category.

    Edges are the transitions used by ``product_pagerank``, treated as undirected. Each community
    is connected and identified by its smallest product ID. ``total_weight`` counts the transitions
    to and from a product, and ``inner_weight`` counts those within its community.
    """
    transitions = _build_view_transitions(shop_events(spark, data_dir, "product_view"))
    edges = materialize(transitions.toDF("a", "b", "weight"))
    assignments = materialize_with_cleanup(find_communities, edges).toDF(
        "product_id", "community"
    )
    communities = assignments.groupBy("community").agg(
        F.min("product_id").alias("community_id"), F.count("*").alias("community_size")
    )
    weights = (
        to_bidirectional_edges(edges)
        .toDF("product_id", "other", "weight")
        .join(assignments.toDF("other", "theirs"), "other")
        .join(assignments, "product_id")
        .groupBy("product_id", "community")
        .agg(
            F.sum("weight").alias("total_weight"),
            F.expr("sum(if(community = theirs, weight, 0)) AS inner_weight"),
        )
    )
    return lookup(weights, communities, ["community"]).select(
        "product_id", "community_id", "community_size", "total_weight", "inner_weight"
    )


def _build_view_transitions(views: DataFrame) -> DataFrame:
    views = views.filter("product_id IS NOT NULL")
    target = F.col("product_id").alias("target")
    return (
        scan_device_history(
            views, target, source=preceding("target"), left_at=preceding("event_time")
        )
        .filter(F.col("source") != F.col("target"))
        .filter(F.col("left_at") >= F.col("event_time") - SESSION_GAP)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
