"""Keep the best matches of many queries at once, inside a task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """Documents with their scores, each found for the query whose number is among ``owners``."""

    owners: np.ndarray
    doc_ids: np.ndarray
    scores: np.ndarray


NO_MATCHES = Matches(*np.zeros((3, 0), np.int64))


def top_k_matches(parts: Iterable[Matches], k: int) -> Matches:
    """The ``k`` best matches of each query, in order. Small ids win ties."""
    owners, doc_ids, scores = map(np.concatenate, zip(*parts))
    order = np.lexsort([doc_ids, -scores, owners])
    order = order[_ranks_within_group(owners[order]) <= k]
    return Matches(owners[order], doc_ids[order], scores[order])


def update_score_thresholds(floors: np.ndarray, best: Matches, k: int) -> None:
    """Set the floor of each query that has ``k`` matches in ``best`` to the score of the last."""
    is_last = _ranks_within_group(best.owners) == k
    floors[best.owners[is_last]] = best.scores[is_last]


def _ranks_within_group(owners: np.ndarray) -> np.ndarray:
    return np.arange(1, len(owners) + 1) - owners.searchsorted(owners)
