"""Exact top-k over impact-sorted posting lists, with no random access (NRA).

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", PODS 2001, section 8.

A query's posting lists are scanned together in descending impact order, doubling the stride each
round. A document's lower bound is its accumulated score. Its upper bound adds the next impact of
every list in which it has not been seen yet. A document is pruned once its upper bound falls below
the k-th highest lower bound. Scanning continues until the bounds of every remaining candidate
converge, which determines the top-k documents, their ties and their exact scores.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tillworks.llm.postings import lookup_term_ids, read_postings

INITIAL_STRIDE = 64

# Maps term frequencies and document lengths to impacts below 2^31. Must be non-decreasing in the
# term frequency.
ImpactFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ImpactLists:
    """Posting lists for the ``vocabulary`` terms across shards, sorted by descending impact.

    ``n_read`` counts the postings scanned by all searches so far.
    """

    def __init__(
        self,
        shards: Sequence[pa.RecordBatch],
        vocabulary: pa.Array,
        impact_fn: ImpactFunction,
    ):
        self.n_read = 0
        shard_arrays, n_docs = [], 0
        for shard in shards:
            doc_ids, lengths, doc_counts = (
                shard[name][0].values.to_numpy()
                for name in ("doc_ids", "lengths", "doc_counts")
            )
            term_ids = lookup_term_ids(shard, vocabulary).repeat(doc_counts)
            doc_indices, frequencies = (
                values[term_ids >= 0].astype(np.int32)
                for values in read_postings(shard)
            )
            impacts = impact_fn(frequencies, lengths[doc_indices]).astype(np.int32)
            min_impacts = impact_fn(np.ones_like(lengths), lengths)
            shard_arrays.append(
                (
                    doc_ids,
                    min_impacts,
                    term_ids[term_ids >= 0],
                    doc_indices + n_docs,
                    impacts,
                )
            )
            n_docs += len(doc_ids)

        self._doc_ids, self._weakest, term_ids, doc_indices, impacts = map(
            np.concatenate, zip(*shard_arrays)
        )
        order = np.argsort((term_ids.astype(np.int64) << 32) - impacts)
        # Append a sentinel impact so that a cursor past the last posting stays in bounds.
        self._places = doc_indices[order]
        self._impacts = np.append(impacts[order], np.int32(0))
        self._starts = np.append(
            0, np.cumsum(np.bincount(term_ids, minlength=len(vocabulary)))
        )

    def top(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``k`` documents with score > 0 and >= ``min_score``.

        A score is the sum of weight times impact over the distinct terms. Ties are broken by
        ascending document id.
        """
        cursors = self._starts[term_ids]
        ends = self._starts[term_ids + 1]
        lower_bounds = np.zeros(len(self._doc_ids), np.int64)
        is_candidate = np.ones(len(self._doc_ids), bool)
        # List index and document index of each posting read so far for a remaining candidate.
        seen_lists = seen_docs = np.empty(0, np.intp)
        is_active, stride = weights > 0, INITIAL_STRIDE
        while is_active.any():
            steps = np.minimum(ends - cursors, stride) * is_active
            cursors = cursors + steps
            list_indices, doc_indices, impacts = self._read(
                cursors, steps, is_candidate
            )
            np.add.at(lower_bounds, doc_indices, weights[list_indices] * impacts)
            seen_lists = np.append(seen_lists, list_indices)
            seen_docs = np.append(seen_docs, doc_indices)

            # A list cannot contain a document once it drops below that document's impact for a
            # single occurrence.
            frontier = self._impacts[cursors]
            frontier = (
                weights
                * frontier
                * ((cursors < ends) & (frontier >= self._weakest[is_candidate].min()))
            )
            upper_bounds = lower_bounds + frontier.sum()
            np.subtract.at(upper_bounds, seen_docs, frontier[seen_lists])

            candidate_scores = lower_bounds[is_candidate]
            kth_score = (
                np.partition(candidate_scores, -k)[-k]
                if len(candidate_scores) >= k
                else 0
            )
            is_candidate &= upper_bounds >= max(kth_score, min_score, 1)
            retained = np.flatnonzero(is_candidate[seen_docs])
            seen_lists = seen_lists[retained]
            seen_docs = seen_docs[retained]
            is_active = (frontier > 0) & (
                np.bincount(seen_lists, minlength=len(term_ids)) < is_candidate.sum()
            )
            stride *= 2

        top_docs = np.flatnonzero(is_candidate & (lower_bounds > 0))
        top_docs = top_docs[
            np.lexsort([self._doc_ids[top_docs], -lower_bounds[top_docs]])[:k]
        ]
        return self._doc_ids[top_docs], lower_bounds[top_docs]

    def _read(
        self, cursors: np.ndarray, steps: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list index, document index and impact of this round's candidate postings."""
        list_indices = np.repeat(np.arange(len(steps)), steps)
        offsets = np.arange(len(list_indices)) + np.repeat(
            cursors - np.cumsum(steps), steps
        )
        self.n_read += len(offsets)
        retained = np.flatnonzero(is_candidate[self._places[offsets]])
        return (
            list_indices[retained],
            self._places[offsets[retained]],
            self._impacts[offsets[retained]],
        )
