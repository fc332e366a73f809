import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from tillworks.operators import itemsets
from tillworks.operators.itemsets import frequent_itemsets


@pytest.mark.parametrize("largest_ordinary", [0, 6, 100])
def test_counts_do_not_depend_on_large_basket_threshold(
    spark, monkeypatch, largest_ordinary
):
    monkeypatch.setattr(itemsets, "MAX_ORDINARY_BASKET", largest_ordinary)
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(-5, 20), rng.choice([1, 3, 5, 9, 14])))
        for _ in range(40)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    expected = [(list(items), n) for items, n in counts.items() if n >= 3]
    assert {len(items) for items, _ in expected} == {2, 3, 4}

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = frequent_itemsets(
        create_df(spark, "basket INT, item INT", rows), 3, max_size=4
    )
    assert_same_rows(result, expected)


def test_basket_with_every_item_is_counted_without_pair_explosion(spark):
    """Expanding the basket's 100,000 items would produce five billion pairs."""
    items_df = spark.range(100_000).toDF("item")
    pair_id = F.floor(F.col("item") / 2)
    basket_ids = F.array(pair_id * 2, pair_id * 2 + 1, F.lit(-1))
    basket_items_df = items_df.withColumn("basket", F.explode(basket_ids))
    result = frequent_itemsets(basket_items_df, min_baskets=3, max_size=3)
    assert_same_rows(result, [([item, item + 1], 3) for item in range(0, 100_000, 2)])
