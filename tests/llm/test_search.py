import platform
import random
import tracemalloc
from collections import Counter
from math import log
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.corpus import documents, random_text, write_corpus
from tests.support.compare import collect_rows
from tests.support.tables import create_df, read_table_rows
from tillworks.llm import search as searching
from tillworks.llm import shards, wand
from tillworks.llm.batches import release_idle_memory
from tillworks.llm.postings import invert, read_postings
from tillworks.llm.queries import benchmark_matches, similar_documents
from tillworks.llm.wand import Bm25, ShardSearcher
from tillworks.sources.workspace import materialize


def count_terms(text):
    return Counter(regex.findall(r"[\pL\pN]+", (text or "").lower()))


def assert_matches_exhaustive_ranking(result_df, docs, queries, k):
    doc_terms = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    idf = {
        term: log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(terms.total() for _, terms in doc_terms) / len(docs)
    expected = []
    for query_id, text in sorted(queries):
        query_terms, scores = count_terms(text).keys(), []
        for doc_id, terms in doc_terms:
            length_norm = 1.2 * (0.25 + 0.75 * terms.total() / avg_doc_length)
            if term_scores := [
                idf[t] * 2.2 * terms[t] / (terms[t] + length_norm)
                for t in query_terms & terms.keys()
            ]:
                scores.append((-round(sum(sorted(term_scores)), 9), doc_id))
        top_k = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, doc_id, pytest.approx(-s, abs=1e-6))
            for rank, (s, doc_id) in top_k
        ]
    assert expected and sorted(collect_rows(result_df)) == expected


def test_similar_documents_match_exhaustive_ranking_on_sample_data(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir("sf0.01"), "documents")
    ]
    queries = [doc for doc in docs if doc[0] % 20 == 0]
    assert_matches_exhaustive_ranking(
        similar_documents(spark, sample_dir("sf0.01")), docs, queries, 10
    )


def test_search_matches_exhaustive_ranking_across_shards_waves_and_query_blocks(
    spark, monkeypatch
):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(900)] + [
        "Tied, ka—LO!"
    ] * 100
    texts += [None, "", "?!", random_text(rng, 100_000), "unique 7"]
    rng.shuffle(texts)
    docs = [*enumerate(texts), (-1, "twice"), (-1, "twice")]
    queries = [
        (query_id, random_text(rng, rng.choice([1, 3, 80]))) for query_id in range(20)
    ]
    queries += [
        (50, "tied"),
        (51, None),
        (52, "unheard"),
        (53, "twice"),
        (54, "unique ka"),
    ]

    monkeypatch.setattr(shards, "WAVE_GROWTH", 1)
    monkeypatch.setattr(shards, "GROUP_DOCS", 50)
    docs_df = documents(spark, [*docs, (None, "tied")], ", terms INT")
    index_df = materialize(searching.build_index(docs_df, shard_bytes=30_000))
    input_queries = [
        *queries[:-1],
        (54, "unique"),
        (54, "ka"),
        (54, "ka"),
        (None, "ka"),
    ]
    input_queries = create_df(
        spark, "query_id BIGINT, text STRING, terms INT", input_queries
    )
    assert_matches_exhaustive_ranking(
        searching.search(index_df, input_queries, 5, block_bytes=3500), docs, queries, 5
    )


def test_wand_prunes_most_documents():
    rng = random.Random(2)
    shard = invert(
        np.arange(5000), pa.array([random_text(rng, 60) for _ in range(5000)])
    )
    vocabulary = shard["terms"][0].values
    doc_freqs = shard["doc_counts"][0].values.to_numpy()
    searcher = ShardSearcher(
        [shard], vocabulary, np.log(5001 / doc_freqs), Bm25(1.2, 0.75, 60)
    )
    for start in range(0, 400, 20):
        searcher.top(np.arange(start, start + 20), 10)
    assert searcher.n_scored < 0.1 * 20 * 5000


def build_skewed_shard(n_docs):
    """Build a shard with highly skewed document lengths.

    Return its searcher, each document's term IDs, and the document-by-term BM25 score matrix.
    """
    rng = np.random.default_rng(3)
    lengths = rng.lognormal(4.5, 1.1, n_docs).astype(int) + 1
    texts = [" ".join(map(str, rng.zipf(1.15, length) % 3000)) for length in lengths]
    shard = invert(np.arange(n_docs), pa.array(texts))
    vocabulary = shard["terms"][0].values
    doc_freqs = shard["doc_counts"][0].values.to_numpy()
    term_freqs = np.array(
        [np.bincount(np.array(text.split(), int), minlength=3000) for text in texts]
    )
    term_freqs = term_freqs[:, vocabulary.cast("int32").to_numpy()]
    idf = np.log((n_docs + 1) / doc_freqs)
    bm25 = Bm25(1.2, 0.75, lengths.mean())
    term_scores = (
        bm25.gains(idf, term_freqs, bm25.damping(lengths)[:, None]) / wand.SCALE
    )
    return (
        ShardSearcher([shard], vocabulary, idf, bm25),
        list(map(np.flatnonzero, term_freqs)),
        term_scores,
    )


def test_full_document_queries_score_few_documents():
    searcher, doc_terms, term_scores = build_skewed_shard(3000)
    for terms in doc_terms[:40]:
        top_scores = np.sort(term_scores[:, terms].sum(axis=1))[:-11:-1]
        assert (
            searcher.top(terms, 10, top_scores[-1])[1].tolist() == top_scores.tolist()
        )
    assert searcher.n_scored < 40 * 80


@pytest.mark.parametrize("block_weight", [0.1, 0.55, 8])
@pytest.mark.parametrize("floor_rank", [None, 3, 50])
def test_top_k_is_exact_for_any_block_size_with_small_batches(
    monkeypatch, block_weight, floor_rank
):
    monkeypatch.setattr(wand, "BLOCK_WEIGHT", block_weight)
    for limit in ("PIVOTS", "MATCHES", "TERMS", "ROWS"):
        monkeypatch.setattr(wand, f"{limit}_AT_ONCE", 300)
    monkeypatch.setattr(wand, "SUMS_AT_ONCE", 5000)
    searcher, doc_terms, term_scores = build_skewed_shard(600)
    queries = [
        *doc_terms[:30],
        doc_terms[0][:0],
        doc_terms[0][:1],
        np.arange(term_scores.shape[1]),
    ]
    scores = np.array([term_scores[:, terms].sum(axis=1) for terms in queries])
    min_scores = (
        np.sort(scores)[:, -floor_rank] if floor_rank else np.zeros(len(queries))
    )
    results = searcher.top_of_each(queries, 10, min_scores)
    for (doc_ids, top_scores), doc_scores, min_score in zip(
        results, scores, min_scores, strict=True
    ):
        expected_ids = np.argsort(-doc_scores, kind="stable")[:10]
        expected_ids = expected_ids[
            (doc_scores[expected_ids] >= min_score) & (doc_scores[expected_ids] > 0)
        ]
        assert (doc_ids.tolist(), top_scores.tolist()) == (
            expected_ids.tolist(),
            doc_scores[expected_ids].tolist(),
        )


@pytest.mark.parametrize("query", [similar_documents, benchmark_matches])
def test_each_shard_and_piece_is_stored_in_its_own_row_group(
    spark, monkeypatch, tmp_path, query
):
    metadata_by_first_column = {}

    def materialize_and_record_metadata(df):
        materialized_df = materialize(df)
        metadata_by_first_column.setdefault(materialized_df.columns[0], []).extend(
            map(pq.read_metadata, materialized_df.inputFiles())
        )
        return materialized_df

    monkeypatch.setattr(shards, "materialize", materialize_and_record_metadata)
    monkeypatch.setattr(shards, "GROUP_DOCS", 500)
    monkeypatch.setattr(shards, "PIECE_BYTES", 1)
    rng = random.Random(4)
    n_docs = 1000 + 40 * spark.sparkContext.defaultParallelism
    rows = [(doc_id, random_text(rng, 10)) for doc_id in range(n_docs)]
    query(spark, write_corpus(spark, tmp_path, documents=rows, benchmark=rows[::20]))
    for file_metadata in map(metadata_by_first_column.get, ["piece", "doc_ids"]):
        assert max(file.num_rows for file in file_metadata) > 1
        assert [file.num_row_groups for file in file_metadata] == [
            file.num_rows for file in file_metadata
        ]


@pytest.mark.parametrize(
    ("largest", "width"), [(255, 1), (256, 2), (65_535, 2), (65_536, 4)]
)
def test_postings_use_smallest_integer_width(largest, width):
    shard = invert(
        np.arange(largest + 1), pa.array(["ka"] * largest + ["ka " * largest])
    )
    for column in ("places", "frequencies"):
        assert len(shard[column][0].as_buffer()) == width * (largest + 1)
    postings = sorted(zip(*(values.tolist() for values in read_postings(shard))))
    assert postings == [
        *((doc_index, 1) for doc_index in range(largest)),
        (largest, largest),
    ]


def test_searcher_merges_mixed_width_and_empty_shards():
    narrow_shard = invert(np.array([1, 2]), pa.array(["ka lo", "lo lo"]))
    wide_shard = invert(np.array([3, 4]), pa.array(["ka lo", "lo lo"]))
    columns = [[values.astype("<i4").tobytes()] for values in read_postings(wide_shard)]
    wide_shard = pa.record_batch(
        [*wide_shard.columns[:-2], *columns], schema=wide_shard.schema
    )
    shard_group = [narrow_shard, invert(np.array([5]), pa.array(["?!"])), wide_shard]
    searcher = ShardSearcher(
        shard_group, pa.array(["lo", "me", "ka"]), np.ones(3), Bm25(1.2, 0.75, 2)
    )
    doc_ids, scores = searcher.top(np.arange(3), 10)
    assert (doc_ids.tolist(), scores.tolist()) == ([1, 3, 2, 4], [2, 2, 1.375, 1.375])


def test_searcher_does_not_duplicate_postings_in_memory():
    texts = [" ".join(map(str, range(start, start + 200))) for start in range(1000)]
    shard = invert(np.arange(1000), pa.array(texts))
    vocabulary = shard["terms"][0].values
    tracemalloc.start()
    try:
        searcher = ShardSearcher(
            [shard], vocabulary, np.ones(1199), Bm25(1.2, 0.75, 200)
        )
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes < 6 * 200 * 1000
    assert searcher.top(np.arange(200), 2)[0].tolist() == [0, 1]


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap is trimmed"
)
def test_release_idle_memory_returns_fragmented_heap_to_os():
    def get_rss_kib():
        return int(
            regex.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    arrays = [np.ones(2**16, np.uint8) for _ in range(2**11)]
    release_idle_memory()
    rss_before = get_rss_kib()
    del arrays[::2]
    release_idle_memory()
    assert rss_before - get_rss_kib() > 2**15
