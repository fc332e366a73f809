"""A smoothed, byte-level, variable-order Markov model for short strings.

An n-gram is a symbol with up to ``ORDER`` symbols of context, packed into one integer. The model
stores whichever n-grams it is given, so contexts are long where the data supports them and short
elsewhere; see Ron, Singer and Tishby, "The power of amnesia", 1996. Orders are combined with
Witten-Bell interpolation; see Witten and Bell, "The zero-frequency problem", 1991.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ORDER = 5
# Bytes map to symbols 1 to 256. No symbol is 0, so n-grams of different orders never collide.
SYMBOL_BITS, BOUNDARY = 9, 257


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-grams of the binary texts, and the number of n-grams per text.

    Each text has one n-gram per byte, plus one for the end-of-text boundary.
    """
    values = texts.to_pylist()
    ngrams_per_text = np.array([len(value) + 1 for value in values], np.int64)
    data = np.frombuffer(b"".join(values), np.uint8).astype(np.int16) + 1
    symbols = np.insert(
        data, np.append(0, np.cumsum(ngrams_per_text - 1)).repeat(ORDER), BOUNDARY
    )
    starts = np.arange(ngrams_per_text.sum()) + (
        np.arange(len(ngrams_per_text)) * (ORDER - 1)
    ).repeat(ngrams_per_text)
    ngrams = np.zeros(len(starts), np.int64)
    for offset in range(ORDER + 1):
        ngrams = ngrams << SYMBOL_BITS | symbols[starts + offset]
    return ngrams, ngrams_per_text


def backoff_ngrams(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-grams truncated to each context length from 0 to ``ORDER``."""
    return (ngrams & 2 ** (SYMBOL_BITS * length) - 1 for length in range(1, ORDER + 2))


class MarkovModel:
    """A model built from distinct ``ngrams`` of any order and their ``counts``; uniform if empty."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        observed = np.flatnonzero(counts)
        observed = observed[np.argsort(ngrams[observed])]
        self._grams = ngrams[observed]
        self._counts = counts[observed]
        self._contexts, context_idx = np.unique(
            self._grams >> SYMBOL_BITS, return_inverse=True
        )
        self._totals = np.bincount(context_idx, self._counts)
        self._varieties = np.bincount(context_idx)

    def __len__(self) -> int:
        return len(self._grams)

    def chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probs = np.full(len(ngrams), 1 / BOUNDARY)
        for suffixes in backoff_ngrams(ngrams) if len(self) else ():
            ngram_idx, ngram_found = _lookup_keys(self._grams, suffixes)
            context_idx, context_found = _lookup_keys(
                self._contexts, suffixes >> SYMBOL_BITS
            )
            n_successors = self._varieties[context_idx]
            smoothed_counts = (
                self._counts[ngram_idx] * ngram_found + n_successors * probs
            )
            probs = np.where(
                context_found,
                smoothed_counts / (self._totals[context_idx] + n_successors),
                probs,
            )
        return probs


def _lookup_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys
