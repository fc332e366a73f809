"""Exact BM25 top-k over one shard, pruned by block-max WAND.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011.

A block of documents is scored only if it is a pivot: the block maxima of the query's posting lists
sum to at least the threshold, the k-th best score so far. Cursor moves are vectorized and shallow:
they read compact upper bounds, never term frequencies. Blocks are kept small enough that nearly
all of them fall below the threshold, even when the query is a whole document. The pivots of many
queries are then scored in one batch, so each block is decoded only once.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapreplace
from itertools import accumulate, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import release_idle_memory, equal_value_slices
from tillworks.llm.matches import NO_MATCHES, Matches, top_k_matches
from tillworks.llm.postings import narrowed, lookup_term_ids, read_postings

# Target block weight, relative to one of the longest documents, and nominal max documents per block.
BLOCK_WEIGHT, BLOCK_DOCS = 0.55, 8
# Blocks are rebuilt smaller when queries have to score more than this fraction of them.
MAX_PIVOT_SHARE = 1 / 32
# A posting list is long if it covers this fraction of the shard's documents. Only the longest
# lists that fit the byte budget qualify.
LONG_LIST_SHARE = 1 / 48
MAX_LONG_LIST_BYTES = 48 * 2**20
# Block maxima of long lists are quantized, rounding up, so that a sum of this many fits in a byte.
LISTS_AT_ONCE = 8
QUANTIZATION_LEVELS = 255 // LISTS_AT_ONCE
# A short-list posting is packed into 32 bits: the block id in the high bits and the term score,
# rounded up, in the low bits. Shards are grouped so that their block ids fit.
GAIN_BITS = 10
# Each term score is rounded to a multiple of 1 / SCALE. Sums are then exact, so identical
# documents tie regardless of shard or scoring order.
SCALE = 2.0**30
# Batch sizes that bound memory use, regardless of the number of queries or tied matches.
PIVOTS_AT_ONCE = 2**20
MATCHES_AT_ONCE = 2**18
TERMS_AT_ONCE = 2**16
# Long lists are stored in strips of STRIP_BLOCKS blocks, which stay in the CPU cache while many
# queries read them. The other two limit the rows read per step and the sums held in memory.
STRIP_BLOCKS = 128
ROWS_AT_ONCE = 2**11
SUMS_AT_ONCE = 2**21


class Bm25(NamedTuple):
    """BM25 parameters and the mean document length of the corpus."""

    k1: float
    b: float
    mean_length: float

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization: the frequency at which a term scores half its max."""
        return self.k1 * (
            1 - self.b + self.b * np.maximum(lengths, 1) / self.mean_length
        )

    def gains(
        self, idf: np.ndarray, term_freq: np.ndarray, length_norm: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 term scores, multiplied by ``SCALE`` and rounded."""
        scores = term_freq.astype(float)
        scores /= scores + length_norm
        scores *= idf * ((self.k1 + 1) * SCALE)
        return np.rint(scores, out=scores)


class ShardSearcher:
    """Searches a group of shards as one index, for ``vocabulary`` terms with corpus-wide ``idf``.

    Shards are read one at a time and not retained. ``n_scored`` counts the documents that have
    been fully scored.
    """

    def __init__(
        self,
        shards: Iterable[pa.RecordBatch],
        vocabulary: pa.Array,
        idf: np.ndarray,
        bm25: Bm25,
    ):
        self.n_scored = 0
        self._postings = _Postings(shards, vocabulary, idf, bm25)
        self._blocks: _BlockMaxima | None = None

    def top(
        self, terms: np.ndarray, k: int, min_score: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``k`` that reach ``min_score``. Lower ids win ties."""
        return self.top_of_each([terms], k, np.array([min_score]))[0]

    def top_of_each(
        self, queries: Sequence[np.ndarray], k: int, min_scores: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Batched ``top``, much cheaper per query. Each query is an array of distinct terms."""
        thresholds = np.maximum((min_scores * SCALE).astype(np.int64), 1)
        # A threshold derived from these shards alone is low, so it needs tighter bounds.
        weight = (
            BLOCK_WEIGHT
            if 2 * np.count_nonzero(min_scores) > len(min_scores)
            else BLOCK_WEIGHT / 2
        )
        results, pending = {}, np.argsort(list(map(len, queries))).tolist()
        while pending:
            if not self._blocks or self._blocks.weight > weight:
                del self._blocks
                self._blocks = _BlockMaxima(self._postings, weight)
            batch = [queries[i] for i in pending]
            batch_thresholds = thresholds[pending]
            pivots = self._pivots(batch, k, batch_thresholds)
            query_ids, doc_ids, scores = self._best(batch, pivots, k, batch_thresholds)
            offsets = query_ids.searchsorted(np.arange(len(pivots) + 1)).tolist()
            for i, (start, end) in zip(pending, pairwise(offsets)):
                results[i] = doc_ids[start:end], scores[start:end] / SCALE
            pending, n_blocks = pending[len(pivots) :], len(self._blocks.members)
            too_many_pivots = sum(map(len, pivots)) > MAX_PIVOT_SHARE * n_blocks * len(
                pivots
            )
            if too_many_pivots and n_blocks < len(self._postings.doc_ids):
                weight /= 2
        return [results[i] for i in range(len(queries))]

    def _pivots(
        self, queries: Sequence[np.ndarray], k: int, thresholds: np.ndarray
    ) -> list[np.ndarray]:
        """Return the pivot blocks for as many leading queries as fit in one scoring batch.

        Unset ``thresholds`` are raised in place to a score that k blocks are guaranteed to reach.
        """
        pivots, n_pivots, step = [], 0, self._blocks.step
        for i, upper_bounds in enumerate(self._blocks.bounds(queries)):
            if thresholds[i] == 1 and len(upper_bounds) >= k:
                lower_bounds = self._blocks.assured(queries[i], upper_bounds)
                thresholds[i] = max(np.partition(lower_bounds, -k)[-k] * step, 1)
            is_pivot = upper_bounds >= _ceil_div(int(thresholds[i]), step)
            pivots.append(is_pivot.nonzero()[0].astype(np.int32))
            n_pivots += len(pivots[-1])
            if n_pivots >= PIVOTS_AT_ONCE:
                break
        return pivots

    def _best(
        self,
        queries: Sequence[np.ndarray],
        blocks: list[np.ndarray],
        k: int,
        thresholds: np.ndarray,
    ) -> Matches:
        """Return each query's top ``k`` documents within its ``blocks``."""
        candidates, n_buffered = [NO_MATCHES], 0
        for matches in self._matches(queries, blocks, thresholds):
            candidates.append(matches)
            n_buffered += len(matches.owners)
            if n_buffered >= MATCHES_AT_ONCE:
                candidates = [top_k_matches(candidates, k)]
                n_buffered = 0
        return top_k_matches(candidates, k)

    def _matches(
        self,
        queries: Sequence[np.ndarray],
        blocks: list[np.ndarray],
        thresholds: np.ndarray,
    ) -> Iterator[Matches]:
        """Score each block for the queries that list it; yield matches that reach the threshold."""
        query_ids = np.arange(len(blocks), dtype=np.int32).repeat(
            list(map(len, blocks))
        )
        blocks = np.concatenate(blocks)
        query_lengths = np.array(list(map(len, queries)))
        query_ids = query_ids[blocks.argsort()]
        doc_vector = np.zeros(len(self._postings.idf), np.int64)
        ends = np.bincount(blocks).cumsum().tolist()
        for positions, (start, end) in zip(self._blocks.members, pairwise([0, *ends])):
            self.n_scored += len(positions) * (end - start)
            while start < end:
                n_terms = query_lengths[query_ids[start:end]]
                offsets = n_terms.cumsum() - n_terms
                offsets = offsets[offsets < TERMS_AT_ONCE]
                batch_ids, start = query_ids[start : start + len(offsets)], start + len(
                    offsets
                )
                query_terms = np.concatenate(
                    [queries[i] for i in batch_ids.tolist()]
                ).astype(np.intp)
                batch_thresholds = thresholds[batch_ids]
                for position in positions:
                    terms, term_scores = self._postings.of_document(position)
                    doc_vector[terms] = term_scores
                    scores = np.add.reduceat(doc_vector.take(query_terms), offsets)
                    doc_vector[terms] = 0
                    if len(hits := (scores >= batch_thresholds).nonzero()[0]):
                        doc_ids = self._postings.doc_ids[position].repeat(len(hits))
                        yield Matches(batch_ids[hits], doc_ids, scores[hits])


class _Postings:
    """Forward index of a group of shards: the vocabulary's postings, stored once, by document."""

    def __init__(
        self,
        shards: Iterable[pa.RecordBatch],
        vocabulary: pa.Array,
        idf: np.ndarray,
        bm25: Bm25,
    ):
        self.idf = idf
        self.bm25 = bm25
        self.holders = np.zeros(len(idf), np.int32)
        self._shards, doc_ids, lengths = [], [], []
        for shard in shards:
            doc_ids.append(shard["doc_ids"][0].values.to_numpy().copy())
            lengths.append(shard["lengths"][0].values.to_numpy().copy())
            self._load(shard, vocabulary)
        self._first_places = [0, *accumulate(map(len, doc_ids))]
        self.doc_ids = np.concatenate(doc_ids)
        self.lengths = np.concatenate(lengths)
        self.damping = bm25.damping(self.lengths)

    def _load(self, shard: pa.RecordBatch, vocabulary: pa.Array) -> None:
        """Copy a shard's postings into the narrowest dtypes, dropping terms that no query uses."""
        terms = lookup_term_ids(shard, vocabulary)
        doc_freqs = shard["doc_counts"][0].values.to_numpy()
        release_idle_memory()
        in_vocabulary = (terms >= 0).repeat(doc_freqs)
        terms, doc_freqs = terms[terms >= 0], doc_freqs[terms >= 0]
        self.holders[terms] += doc_freqs
        positions, term_freqs = (
            narrowed(values[in_vocabulary]) for values in read_postings(shard)
        )
        offsets = np.append(
            0, np.bincount(positions, minlength=len(shard["doc_ids"][0])).cumsum()
        )
        order = positions.argsort(kind="stable")
        self._shards.append(
            (offsets, terms.repeat(doc_freqs)[order], term_freqs[order])
        )

    def of_terms(
        self, term_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (term, document position, frequency) for the terms in ``term_mask``."""
        for shard_start, (offsets, terms, term_freqs) in zip(
            self._first_places, self._shards
        ):
            positions = shard_start + np.arange(len(offsets) - 1)
            sizes = np.diff(offsets)
            for docs in equal_value_slices(offsets[:-1] // TERMS_AT_ONCE):
                rows = slice(offsets[docs.start], offsets[docs.stop])
                term_ids = terms[rows].astype(np.intp)
                selected = term_mask[term_ids].nonzero()[0]
                yield term_ids[selected], positions[docs].repeat(sizes[docs])[
                    selected
                ], term_freqs[rows][selected]

    def of_document(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and term scores of the document at position ``place``."""
        shard_idx = bisect_right(self._first_places, place) - 1
        (offsets, terms, term_freqs), i = (
            self._shards[shard_idx],
            place - self._first_places[shard_idx],
        )
        rows = slice(offsets[i], offsets[i + 1])
        terms = terms[rows].astype(np.intp)
        return terms, self.gains(terms, place, term_freqs[rows])

    def gains(
        self, terms: np.ndarray, positions: np.ndarray | int, term_freqs: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 term scores of these postings, multiplied by ``SCALE``."""
        return self.bm25.gains(
            self.idf[terms], term_freqs, self.damping[positions]
        ).astype(np.int64)


class _BlockMaxima:
    """Per-block upper bounds on scores. ``members`` lists each block's document positions."""

    def __init__(self, postings: _Postings, block_weight: float):
        weights = np.maximum(postings.lengths, 1) / (1 + postings.damping)
        blocks, self.members = _assign_blocks(
            weights / (block_weight * np.quantile(weights, 0.999))
        )
        self.weight = block_weight
        self._sizes = np.bincount(blocks)
        # Bounds are in units of ``step``, chosen so that every term score fits in ``GAIN_BITS``.
        max_term_score = ceil(
            postings.idf.max(initial=0) * ((postings.bm25.k1 + 1) * SCALE)
        )
        self.step = max_term_score // (2**GAIN_BITS - 1) + 1

        long_terms = np.flatnonzero(postings.holders >= LONG_LIST_SHARE * len(blocks))
        long_terms = long_terms[
            np.argsort(-postings.holders[long_terms])[
                : MAX_LONG_LIST_BYTES // len(self.members)
            ]
        ]
        self._long_list = np.full(len(postings.idf), -1, np.int32)
        self._long_list[long_terms] = np.arange(len(long_terms))
        self._short_lists = self._pack_short_lists(postings, blocks)
        release_idle_memory()
        self._units, self._strips = self._spread_long_lists(postings, blocks)

    def bounds(self, queries: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each query's per-block upper bounds on document scores, in units of ``step``."""
        batch_size = ceil(SUMS_AT_ONCE / (len(self._strips) * STRIP_BLOCKS))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            yield from map(self._with_short_lists, batch, self._long_levels(batch))

    def assured(self, terms: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        """Return a lower bound on each block's best score: its unrounded bound over its size."""
        n_long = np.int64(len(self._long_lists(terms)))
        unrounded = upper_bounds.astype(np.int64) - n_long * self._units
        return unrounded // self._sizes - (len(terms) - n_long)

    def _long_lists(self, terms: np.ndarray) -> np.ndarray:
        list_ids = self._long_list.take(terms)
        return list_ids[list_ids >= 0]

    def _long_levels(self, queries: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """For each query, sum the quantized maxima of its long lists in each block."""
        lists = list(map(self._long_lists, queries))
        order = np.argsort([-len(list_ids) for list_ids in lists])
        matrices = list(_iter_padded_matrices([lists[i] for i in order]))
        sum_dtype = np.min_scalar_type(QUANTIZATION_LEVELS * len(matrices[0][1]))
        sums = np.empty((len(self._strips), len(queries), STRIP_BLOCKS), sum_dtype)
        for strip, strip_sums in zip(self._strips, sums):
            for query_slice, rows in matrices:
                levels = strip.take(rows, axis=0).reshape(LISTS_AT_ONCE, -1)
                subtotals = np.add.reduce(levels, 0, np.uint8)
                totals = strip_sums[query_slice].ravel()
                np.add.reduce(subtotals.reshape(-1, len(totals)), 0, sum_dtype, totals)
        return (
            sums[:, i].ravel()[: len(self.members)] for i in order.argsort().tolist()
        )

    def _with_short_lists(self, terms: np.ndarray, levels: np.ndarray) -> np.ndarray:
        packed = self._short_lists.take(terms)
        packed = np.frombuffer(
            packed.buffers()[2], np.uint32, packed.total_values_length // 4
        )
        fits_uint32 = len(terms) + len(packed) < 2 ** (31 - GAIN_BITS)
        bounds = np.multiply(
            levels, self._units, dtype=np.uint32 if fits_uint32 else np.uint64
        )
        np.add.at(
            bounds, (packed >> GAIN_BITS).astype(np.intp), packed & (2**GAIN_BITS - 1)
        )
        return bounds

    def _pack_short_lists(self, postings: _Postings, blocks: np.ndarray) -> pa.Array:
        """Pack each short list into one binary value. Postings that share a block (rare) add up."""
        is_short = self._long_list < 0
        offsets = np.append(0, (postings.holders * is_short).cumsum(dtype=np.int64))
        packed = np.empty(offsets[-1], np.uint32)
        next_free = offsets[:-1].copy()
        for terms, positions, term_freqs in postings.of_terms(is_short):
            scores = _ceil_div(postings.gains(terms, positions, term_freqs), self.step)
            order = terms.argsort()
            starts = _run_starts(terms[order])
            unique_terms = terms[order[starts]]
            counts = np.diff(starts, append=len(terms))
            indices = (next_free[unique_terms] - starts).repeat(counts) + np.arange(
                len(terms)
            )
            packed[indices] = (blocks[positions] << GAIN_BITS | scores)[order]
            next_free[unique_terms] += counts
        offsets *= packed.itemsize
        return _cut(pa.py_buffer(packed), offsets)

    def _spread_long_lists(
        self, postings: _Postings, blocks: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each block's steps per quantization level, and each long list's block levels."""
        is_long = self._long_list >= 0
        block_maxima = np.ones(len(self.members), np.int64)
        for terms, positions, term_freqs in postings.of_terms(is_long):
            np.maximum.at(
                block_maxima,
                blocks[positions],
                postings.gains(terms, positions, term_freqs),
            )
        units = _ceil_div(block_maxima, QUANTIZATION_LEVELS * self.step)
        # The last list stays empty and serves as padding.
        shape = ceil(len(units) / STRIP_BLOCKS), is_long.sum() + 1, STRIP_BLOCKS
        strips = np.zeros(shape, np.uint8)
        base_indices = blocks // STRIP_BLOCKS * strips[0].size + blocks % STRIP_BLOCKS
        score_per_level = units[blocks] * self.step
        for terms, positions, term_freqs in postings.of_terms(is_long):
            levels = _ceil_div(
                postings.gains(terms, positions, term_freqs), score_per_level[positions]
            )
            indices = base_indices[positions] + self._long_list[terms] * STRIP_BLOCKS
            np.maximum.at(strips.ravel(), indices, levels.astype(np.uint8))
        return units.astype(np.uint32), strips


def _iter_padded_matrices(
    arrays: list[np.ndarray],
) -> Iterator[tuple[slice, np.ndarray]]:
    """Batch arrays, given longest first, into matrices with one per column, padded with -1."""
    start = 0
    while start < len(arrays):
        height = max(ceil(len(arrays[start]) / LISTS_AT_ONCE), 1) * LISTS_AT_ONCE
        batch = slice(start, start + ceil(ROWS_AT_ONCE / height))
        matrix = np.full((height, len(arrays[batch])), -1)
        for column, values in enumerate(arrays[batch]):
            matrix[: len(values), column] = values
        yield batch, matrix
        start = batch.stop


def _assign_blocks(weights: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
    """Pack documents into blocks of weight about 1; return block ids and each block's documents."""
    weights = np.clip(weights, 1 / BLOCK_DOCS, 1)
    loads = [(0.0, block) for block in range(ceil(weights.sum()))]
    blocks = np.zeros(len(weights), np.int64)
    members = [[] for _ in loads]
    order = np.argsort(-weights)
    for position, weight in zip(order.tolist(), weights[order].tolist()):
        load, block = loads[0]
        heapreplace(loads, (load + weight, block))
        blocks[position] = block
        members[block].append(position)
    return blocks, members


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _ceil_div(values: np.ndarray | int, divisor: np.ndarray | int) -> np.ndarray | int:
    return (values + (divisor - 1)) // divisor


def _cut(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Wrap consecutive lists as a binary array, the cheapest layout to gather a few lists from."""
    buffers = [None, pa.py_buffer(offsets), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
