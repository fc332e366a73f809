import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_text
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import create_df
from tillworks.llm import nra, shards
from tillworks.llm.postings import invert
from tillworks.llm.queries import benchmark_matches
from tillworks.llm.ranked_search import Scoring, index_terms, rank_documents
from tillworks.plans.expected import expected_sql
from tillworks.sources.workspace import materialize


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_rankings(docs, queries, k):
    """Yield the top-k documents for each query by exhaustively scoring every document."""
    doc_stats = [
        (doc_id, terms, terms.total())
        for doc_id, text in docs
        if (terms := count_terms(text))
    ]
    doc_freqs = Counter(term for _, terms, _ in doc_stats for term in terms)
    n_docs = len(doc_stats)
    n_terms = sum(doc_length for *_, doc_length in doc_stats)
    for query_id, text in queries:
        scores = []
        for doc_id, tf, doc_length in doc_stats:
            length_norm = 75 + 25 * doc_length * n_docs // n_terms
            weight = lambda term: floor(
                1000 * log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            impact = (
                lambda term: 10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm)
            )
            if score := sum(
                weight(t) * impact(t) for t in count_terms(text).elements() if t in tf
            ):
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, doc_id, -score


def build_impact_lists(texts):
    shard = invert(np.arange(len(texts)), pa.array(texts))
    vocabulary = shard["terms"][0].values
    doc_freqs = shard["doc_counts"][0].values.to_numpy()
    scoring = Scoring(len(texts), sum(count_terms(text).total() for text in texts))
    return (
        nra.ImpactLists([shard], vocabulary, scoring.impacts),
        vocabulary,
        doc_freqs,
        scoring,
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 9), st.booleans())
def test_nra_top_k_matches_reference_including_ties_and_scores(
    seed, n_docs, k, has_min_score
):
    rng = random.Random(seed)
    make_text = lambda: " ".join(
        rng.choices("abcdefg", range(1, 8), k=rng.randint(1, 6))
    )
    texts = [make_text() for _ in range(n_docs)]
    query = make_text()
    impact_lists, vocabulary, doc_freqs, scoring = build_impact_lists(texts)
    query_tf = [count_terms(query)[term.encode()] for term in vocabulary.to_pylist()]
    expected = [
        row[2:] for row in reference_rankings(enumerate(texts), [(0, query)], k)
    ]
    min_score = rng.choice(expected)[1] if expected and has_min_score else 0
    actual = impact_lists.top(
        np.arange(len(query_tf)), scoring.weights(doc_freqs) * query_tf, k, min_score
    )
    assert list(zip(*actual)) == [row for row in expected if row[1] >= min_score]


def test_nra_terminates_early():
    rng = random.Random(2)
    texts = [
        f"{'common ' * rng.randint(1, 9)}{random_text(rng, 30)}" for _ in range(5000)
    ]
    impact_lists, vocabulary, doc_freqs, scoring = build_impact_lists(
        texts + [random_text(rng, 30) for _ in range(500)]
    )
    term_ids = np.array([vocabulary.to_pylist().index("common")])
    assert (
        len(impact_lists.top(term_ids, scoring.weights(doc_freqs[term_ids]), 10)[0])
        == 10
    )
    assert impact_lists.n_read < 5000 / 4


def test_benchmark_matches_equal_reference_sql_on_sample_data(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    sql = expected_sql(benchmark_matches)
    assert (
        assert_matches_sql(benchmark_matches(spark, data_dir), sql, data_dir) == 40 * 20
    )


@pytest.mark.usefixtures("no_broadcasts", "tiny_batches")
def test_edge_case_rankings_match_reference_across_shards_waves_and_blocks(
    spark, monkeypatch
):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(300)] + [
        "Tied, KA_lo—É!"
    ] * 150
    texts += [None, "", "?!", random_text(rng, 100_000), "unique 7\0x"]
    rng.shuffle(texts)
    docs = [*enumerate(texts), (-1, "twice"), (-1, "twice")]
    queries = [(str(i), random_text(rng, rng.choice([1, 3, 80]))) for i in range(12)]
    queries += [
        ("a", "tied TIED lo—É"),
        ("b", None),
        ("c", "unheard"),
        ("d", "twice"),
        ("e", "é"),
    ]
    queries += [("f", "unique x"), ("f", "ka"), (None, "ka ki")]

    monkeypatch.setattr(shards, "WAVE_GROWTH", 1)
    monkeypatch.setattr(shards, "GROUP_DOCS", 60)
    index_df = materialize(
        index_terms(documents(spark, [*docs, (None, "tied")], ", terms INT"))
    )
    queries_df = create_df(
        spark, "query_id STRING, text STRING, given_id INT", queries + queries[:3]
    )
    result_df = rank_documents(index_df, queries_df, 5, block_bytes=500)
    assert_same_rows(result_df, list(reference_rankings(docs, queries, 5)))
