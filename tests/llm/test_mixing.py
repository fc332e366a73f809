import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_table_rows
from tillworks.llm import mixing
from tillworks.llm.mixing import apply_mix, plan_mix
from tillworks.llm.queries import production_mix, source_mix
from tillworks.llm.splitting_tree import sample_hypergeometric, shard_blocks
from tillworks.operators.slicing import MIN_SLICE_ROWS_KEY
from tillworks.session import settings_applied

WEIGHTS = {"hot": 1, "Z": 3, "é": 2, None: 2, "wordless": 1}


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights):
    """Allocate 150% of the total size by weight, redistributing any excess over a 2x source cap."""
    capped = set()
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        remaining = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        shares = {
            i: remaining * weights[i] / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        if not (over_cap := {i for i in uncapped if shares[i] > 2 * sizes[i]}):
            return [float(shares.get(i, 2 * sizes[i])) for i in range(len(sizes))]
        capped |= over_cap


def skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "Z", "é", None, "unwanted"], [12, 1, 4, 4, 2], k=300)
    rows = [
        (i, random_text(rng, rng.randint(0, 40)), source, 0)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "wordless", 0),
        (None, "a b", "Z", 0),
        (901, "long " * 3000, "hot", 0),
    ]
    return rows + edge_cases + [(902, "two of us", "Z", 0)] * 2


def build_skewed_mix(spark, rows):
    docs = documents(spark, rows, ", source STRING, place INT")
    return docs, plan_mix(docs, WEIGHTS, 1.0, 2, block_words=50, shard_words=2000)


def test_sampled_word_counts_match_sequential_reference_with_many_sources(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_QUOTAS", 3)
    monkeypatch.setattr(mixing, "COPIES_AT_ONCE", 2)
    rng = random.Random(2)
    names = [*(f"s{i:02}" for i in range(40)), None]
    rows = [
        (i, random_text(rng, rng.randint(0, 9) ** 3), names[i % 41]) for i in range(200)
    ]
    rows += [
        (None, "one", "s00"),
        (None, "no id at all", "s00"),
        *[(7, "all of us", "s01")] * 5,
    ]
    with settings_applied(spark, {MIN_SLICE_ROWS_KEY: "10"}):
        mix = production_mix(documents(spark, rows, ", source STRING"))

    sizes = [
        sum(count_words(text) for _, text, source in rows if source == name)
        for name in names
    ]
    targets = reference_targets(sizes, [3, 1, 2] * len(names))
    expected = []
    ordered_docs = mix.documents.orderBy(F.xxhash64(F.lit(0), "row_hash", "copy"))
    ordered_docs = collect_rows(ordered_docs.select("doc_id", "size", "source"))
    assert Counter(ordered_docs) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in rows
    )
    for name, total, target in zip(names, sizes, targets):
        stream = [
            i
            for i, row in enumerate(ordered_docs)
            if row[2] == name
            for _ in range(row[1])
        ]
        sampled_words = Counter((stream * 2)[: round(target)])
        source_docs = [
            (i, *row) for i, row in enumerate(ordered_docs) if row[2] == name
        ]
        expected += [
            (doc_id, name, size, total, target, sampled_words[i])
            for i, doc_id, size, _ in source_docs
        ]
    assert_same_rows(mix.taken(), expected)


def test_shard_assignment_scales_to_100_billion_blocks():
    quotas = np.array([3 * 10**10, 7 * 10**10])
    rng = np.random.default_rng(1)
    counts = [sample_hypergeometric(rng, quotas, 5 * 10**10)[0] for _ in range(1000)]
    assert np.var(counts) == pytest.approx(5 * 10**10 * 0.3 * 0.7 / 2, rel=0.15)
    assigned = {
        pair
        for shard in range(5)
        for pair in zip(*shard_blocks(quotas, 10**8, shard, 0))
    }
    assert len(assigned) == 5000 and all(
        0 <= block < quotas[source] for source, block in assigned
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 60), min_size=1), st.integers(1, 9), st.integers(0, 5))
def test_shards_are_balanced_and_contain_every_block_exactly_once(
    quotas, n_shards, seed
):
    shards = [
        list(zip(*shard_blocks(np.array(quotas), n_shards, shard, seed)))
        for shard in range(n_shards)
    ]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    all_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(sum(shards, [])) == all_blocks


def test_shard_source_distribution_matches_global_shuffle():
    counts = [
        (shard_blocks(np.array([300, 700]), 5, 3, seed)[0] == 0).sum()
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_sample_sources_meet_their_targets(spark, sample_dir):
    docs = {
        row["doc_id"]: row for row in read_table_rows(sample_dir("sf0.01"), "documents")
    }
    sizes, totals = Counter(), Counter()
    for row in docs.values():
        sizes[row["source"]] += count_words(row["text"])
    names = sorted(sizes)
    targets = dict(
        zip(names, reference_targets([sizes[n] for n in names], [3, 1, 2] * len(names)))
    )

    mixed = collect_rows(source_mix(spark, sample_dir("sf0.01")))
    assert sorted(row[0] for row in mixed) == sorted(docs)
    for doc_id, size, source_size, target, sampled_words in mixed:
        source = docs[doc_id]["source"]
        assert (size, source_size) == (count_words(docs[doc_id]["text"]), sizes[source])
        assert (
            target == pytest.approx(targets[source]) and 0 <= sampled_words <= 2 * size
        )
        totals[source] += sampled_words
    assert all(abs(totals[name] - targets[name]) <= 0.5 for name in names)


def test_shards_and_positions_are_independent_of_input_order_and_partitioning(spark):
    mixed = collect_rows(apply_mix(*build_skewed_mix(spark, skewed_rows())))
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            apply_mix(*build_skewed_mix(spark, skewed_rows()[::-1])), mixed
        )
    sizes = Counter(shard for *_, shard, _ in mixed)
    expected_positions = [
        (shard, i) for shard in range(len(sizes)) for i in range(sizes[shard])
    ]
    assert len(sizes) > 3 and sorted(row[-2:] for row in mixed) == expected_positions


def test_apply_mix_preserves_rows_and_matches_planned_word_counts(spark, no_broadcasts):
    rows = skewed_rows()
    docs, mix = build_skewed_mix(spark, rows)
    mixed = [
        row[:-2]
        for row in collect_rows(apply_mix(docs, mix).orderBy("shard", "position"))
    ]
    assert Counter(mixed) <= Counter(rows * 2)
    assert Counter(mixed) >= Counter(
        row for row in rows * 2 if row[2] == "Z" and row[1]
    )
    assert sum(a[2] != b[2] for a, b in zip(mixed, mixed[1:])) > 50

    totals = mix.taken().groupBy("source", "target").agg(F.sum("taken"), F.max("size"))
    for source, target, sampled_words, max_size in collect_rows(totals):
        assert abs(sampled_words - target) <= 0.5
        assert (target == 0) == (source in ("unwanted", "wordless"))
        assert (
            abs(
                sum(count_words(row[1]) for row in mixed if row[2] == source)
                - sampled_words
            )
            <= max_size / 2
        )
