"""Exact level-wise frequent itemset mining, up to a maximum itemset size.

An *occurrence* records that a basket contains a frequent itemset, stored as a ``prefix`` and a last
``item``. Two occurrences with the same basket and prefix combine into an occurrence of an itemset
with one more item. Items are ordered by ascending frequency, which keeps popular items out of
prefixes where possible.

A small basket is expanded within a single row, at bounded cost. Expanding a very large basket is
quadratic and mostly unnecessary: an itemset with support ``s`` is still generated if any ``s - 1``
of its baskets are skipped. Each itemset's ``s - 1`` largest baskets are therefore not expanded, and
are only checked afterwards against the candidates from the other baskets. Counts remain exact.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import top_k
from tillworks.sources.workspace import materialize, materialize_with_count

MAX_ORDINARY_BASKET = 100

_ITEMSET_KEY = ["prefix", "item"]
_CANDIDATE_KEY = ["prefix", "item", "other"]


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items found in at least ``min_baskets`` baskets.

    ``basket_items`` has one row per ``basket`` and ``item``, and is scanned several times. The
    result has the columns ``items`` (sorted ascending) and ``n_baskets``.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("n_baskets"))
        .filter(F.col("n_baskets") >= min_baskets)
    )
    large_baskets, n_large = materialize_with_count(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("large_size"))
        .filter(F.col("large_size") > MAX_ORDINARY_BASKET)
    )
    occurrences = (
        lookup(basket_items, frequent_items, ["item"])
        .join(large_baskets, "basket", "left")
        .select(
            "basket",
            "large_size",
            F.array_repeat("item", 0).alias("prefix"),
            F.struct("n_baskets", F.col("item").alias("id")).alias("item"),
        )
    )

    itemsets_by_size = []
    for size in range(2, max_size + 1):
        occurrences = materialize(occurrences)
        candidates = _extend_small_baskets(occurrences)
        if n_large:
            candidates = _add_large_basket_candidates(
                candidates, occurrences, min_baskets
            )
        frequent, n_frequent = materialize_with_count(
            candidates.groupBy(*_CANDIDATE_KEY)
            .agg(F.count("*").alias("n_baskets"))
            .filter(F.col("n_baskets") >= min_baskets)
        )
        itemsets_by_size.append(frequent)
        if size == max_size or not n_frequent:
            break
        occurrences = candidates.join(frequent, _CANDIDATE_KEY, "left_semi").select(
            "basket",
            "large_size",
            F.array_append("prefix", F.col("item.id")).alias("prefix"),
            F.col("other").alias("item"),
        )

    items = F.sort_array(F.concat("prefix", F.array("item.id", "other.id")))
    return reduce(DataFrame.union, itemsets_by_size).select(
        items.alias("items"), "n_baskets"
    )


def _extend_small_baskets(occurrences: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("index") + 2, MAX_ORDINARY_BASKET)
    return (
        occurrences.filter(F.col("large_size").isNull())
        .groupBy("basket", "large_size", "prefix")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("*", F.posexplode("items").alias("index", "item"))
        .select(
            "basket", "large_size", *_ITEMSET_KEY, F.explode(later_items).alias("other")
        )
    )


def _add_large_basket_candidates(
    candidates: DataFrame, occurrences: DataFrame, min_baskets: int
) -> DataFrame:
    large = occurrences.filter(F.col("large_size").isNotNull())
    extensions = large.select("basket", "prefix", F.col("item").alias("other"))
    skipped = top_k(
        large, _ITEMSET_KEY, [F.desc("large_size"), "basket"], min_baskets - 1
    ).drop("place")
    expanded = candidates.unionByName(
        large.join(skipped, ["basket", *_ITEMSET_KEY], "left_anti")
        .join(extensions, ["basket", "prefix"])
        .filter(F.col("item") < F.col("other"))
    )
    probes = lookup(expanded.select(*_CANDIDATE_KEY).distinct(), skipped, _ITEMSET_KEY)
    return expanded.unionByName(
        probes.join(extensions, ["basket", "prefix", "other"], "left_semi")
    )
