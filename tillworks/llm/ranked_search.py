"""Rank documents for each query by integer BM25, using NRA over impact-sorted posting lists.

Scores are integers, so rankings are deterministic across machines and partitionings.
"""

from collections.abc import Iterator
from functools import partial
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import shards
from tillworks.llm.nra import ImpactLists
from tillworks.llm.words import WordSplitter
from tillworks.sources.workspace import materialize

# BM25's k1 in tenths, and its b in hundredths.
K1_TENTHS, B_PERCENT = 12, 25

_SPLITTER = WordSplitter(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


class Scoring(NamedTuple):
    """Integer BM25 scoring for ``n_docs`` non-empty documents with ``n_terms`` tokens in total."""

    n_docs: int
    n_terms: int
    k1_tenths: int = K1_TENTHS
    b_percent: int = B_PERCENT

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the IDF weight, in thousandths, for each document frequency."""
        ratios = ((2 * self.n_docs + 2) / (2 * n + 1) for n in doc_freqs.tolist())
        return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)

    def impacts(self, term_freqs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length-normalized term frequency factor of each posting, in millionths."""
        lengths, term_freqs = pa.array(lengths).dictionary_encode(), term_freqs.astype(
            np.int64
        )
        # Use Python integers because the product can overflow 64 bits.
        b, n_terms = self.b_percent, max(self.n_terms, 1)
        norms = [
            100 - b + b * n * self.n_docs // n_terms
            for n in lengths.dictionary.to_pylist()
        ]
        damping = (self.k1_tenths * np.array(norms, np.int64))[
            lengths.indices.to_numpy()
        ]
        return 10**9 * term_freqs // (1000 * term_freqs + damping)


def index_terms(docs: DataFrame, shard_bytes: int = shards.SHARD_BYTES) -> DataFrame:
    """Build the index for ``rank_documents``, one row per shard. Write it as ``shards.store`` does.

    Text is split on non-alphanumeric ASCII characters, and only A to Z are lowercased. Rows with a
    null id are dropped, and duplicate rows are indexed separately.
    """
    return shards.build_shards(docs, _tokenize, shard_bytes)


def rank_documents(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    k1_tenths: int = K1_TENTHS,
    b_percent: int = B_PERCENT,
    block_bytes: int = shards.BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents: ``query_id``, ``rank``, ``doc_id``, ``score``.

    The score is the sum of weight times impact (see ``Scoring``) over the terms in the query's
    ``text``, including repeated terms. Only positive scores are returned. Ranks start at 1, and
    ties are broken by smallest id. Texts with no terms, including nulls, match nothing and are
    excluded from the document count.

    ``query_id`` may have any type, and null is a valid id. Duplicate query rows are deduplicated,
    and different texts with the same id are ranked separately. Other columns are ignored.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k must be positive, k1_tenths not negative, and b_percent from 0 to 100"
        )
    lengths = shards.document_lengths(index).filter("length > 0")
    n_docs, n_terms = lengths.agg(F.count("*"), F.sum("length")).first()
    searcher = partial(
        _search_group, Scoring(n_docs, n_terms or 0, k1_tenths, b_percent), k
    )

    query_df = queries.select(F.col("query_id").alias("given_id"), "text").distinct()
    query_df = materialize(
        query_df.withColumn("query_id", F.monotonically_increasing_id())
    )
    results = shards.search_shards(
        index, query_df, _tokenize, searcher, "BIGINT", k, block_bytes
    )
    return results.join(query_df.drop("text"), "query_id").select(
        F.col("given_id").alias("query_id"), "rank", "doc_id", "score"
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    words = _SPLITTER(texts)
    terms = pa.DictionaryArray.from_arrays(
        words.numbers, words.vocabulary.view(pa.string())
    )
    return pa.ListArray.from_arrays(words.offsets.astype(np.int32), terms)


def _search_group(
    scoring: Scoring, k: int, group: list[pa.RecordBatch], block: shards.QueryBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    impact_lists = ImpactLists(group, block.vocabulary, scoring.impacts)
    weights = scoring.weights(block.holders)
    for terms, term_freqs, min_score in zip(block.terms, block.repeats, block.floors):
        yield impact_lists.top(terms, weights[terms] * term_freqs, k, min_score)
