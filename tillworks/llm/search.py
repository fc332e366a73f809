"""Exact BM25 search over a full corpus using block-max WAND, for any number of queries."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import shards
from tillworks.llm.postings import tokenize
from tillworks.llm.wand import Bm25, ShardSearcher

K1, B = 1.2, 0.75
# Larger values would overflow the integer that stores a term's score contribution.
MAX_K1 = 50


def build_index(docs: DataFrame, shard_bytes: int = shards.SHARD_BYTES) -> DataFrame:
    """Build the inverted index, one row per shard. Write it as ``shards.store`` does to search it.

    Terms are alphanumeric sequences in the lowercased text. Null and empty texts count as documents
    but match nothing. Rows with a null id are dropped, and duplicate rows are indexed separately.
    """
    return shards.build_shards(docs, tokenize, shard_bytes)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = K1,
    b: float = B,
    block_bytes: int = shards.BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``index`` is read from its files, and ``queries`` must have ``query_id`` and ``text``. Each
    distinct query term adds ``idf * f * (k1 + 1) / (f + k1 * (1 - b + b * length / mean length))``,
    with ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))``. Ranks start at 1, ties are broken by smallest
    id, and documents with no query terms are omitted. Query rows with the same id are combined into
    one query; rows with a null id are dropped.
    """
    if k < 1 or not 0 < k1 <= MAX_K1 or not 0 <= b <= 1:
        raise ValueError(
            f"k and k1 must be positive, k1 at most {MAX_K1}, and b between 0 and 1"
        )
    n_docs, mean_length = (
        shards.document_lengths(index).agg(F.count("*"), F.avg("length")).first()
    )
    searcher = partial(_search_group, Bm25(k1, b, mean_length or 1), n_docs, k)
    queries = queries.select(F.col("query_id").cast("bigint"), "text").dropna()
    return shards.search_shards(
        index, queries, tokenize, searcher, "DOUBLE", k, block_bytes
    )


def _search_group(
    bm25: Bm25,
    n_docs: int,
    k: int,
    group: list[pa.RecordBatch],
    block: shards.QueryBlock,
) -> list[tuple[np.ndarray, np.ndarray]]:
    idf = np.log1p((n_docs - block.holders + 0.5) / (block.holders + 0.5))
    # The searcher copies the postings, so release each shard as soon as it is read.
    shard_iter = (group.pop(0) for _ in range(len(group)))
    searcher = ShardSearcher(shard_iter, block.vocabulary, idf, bm25)
    return searcher.top_of_each(block.terms, k, block.floors)
