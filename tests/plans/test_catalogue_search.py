"""Test catalogue search on synthetic products and queries that share a small vocabulary."""

import json
import random
from itertools import combinations

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shop_rows import MONDAY, events, table
from tests.support.tables import write_tables
from tillworks.plans.catalogue import search
from tillworks.session import settings_applied


def write_search_tables(data_dir, titles, queries):
    products = (
        (product_id, " ".join(title), MONDAY) for product_id, title in enumerate(titles)
    )
    search_events = (
        ("search", json.dumps({"q": " ".join(words)})) for words in queries
    )
    return write_tables(
        data_dir,
        products=table("product_id title listed_at", *products),
        shop_events=events("event_type props", *search_events),
    )


def count_shuffled_rows(spark, data_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", data_dir)
    try:
        search.search_catalogue(spark, data_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(data_dir))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def test_shuffle_size_scales_linearly_with_products_and_queries(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(60)]
    shuffle_counts = []
    for n in (500, 2000):
        titles = [rng.sample(vocabulary, 4) for _ in range(n)]
        queries = [rng.sample(vocabulary, rng.choice([2, 3])) for _ in range(n)]
        with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            shuffle_counts.append(
                count_shuffled_rows(
                    spark, write_search_tables(tmp_path / str(n), titles, queries)
                )
            )
    assert 0 < shuffle_counts[1] < 5 * shuffle_counts[0]


@pytest.mark.parametrize("max_paired_words", [0, 4])
def test_ranking_does_not_depend_on_max_paired_words(
    spark, tmp_path, monkeypatch, max_paired_words
):
    rng = random.Random(2)
    titles = [rng.choices("abcdefg", k=rng.randint(1, 12)) for _ in range(60)]
    queries = [words for n in (1, 2, 3, 5) for words in combinations("abcdefgh", n)]
    data_dir = write_search_tables(tmp_path, titles, queries)
    baseline = collect_rows(search.search_catalogue(spark, data_dir, n_results=60))
    assert sorted(
        (query, product_id) for query, _, product_id, _ in baseline
    ) == sorted(
        (" ".join(words), product_id)
        for words in queries
        for product_id, title in enumerate(titles)
        if set(words) <= set(title)
    )
    monkeypatch.setattr(search, "MAX_PAIRED_WORDS", max_paired_words)
    assert_same_rows(search.search_catalogue(spark, data_dir, n_results=60), baseline)
