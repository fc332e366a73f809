"""A linear-chain conditional random field with two labels and named features.

See Lafferty, McCallum and Pereira, "Conditional random fields", ICML 2001.
"""

from collections.abc import Sequence
from itertools import repeat
from math import fsum
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FIT_STEPS = 80
LEARNING_RATE = 0.25
# L2 regularisation strength (the weight of the Gaussian prior).
REGULARISATION = 0.3
# Features that occur in fewer chains than this are dropped, since they would only overfit.
MIN_CHAINS = 2

Chain = Sequence[Sequence[str]]


class Crf(NamedTuple):
    """CRF parameters: ``weights`` score label 1; ``transitions[a][b]`` scores label b after a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @staticmethod
    def mean(models: Sequence["Crf"]) -> "Crf":
        """Average the models' parameters, independent of order. Empty input gives a zero model."""
        names = sorted(set().union(*(model.weights for model in models)))
        n = len(models) or 1
        weights = {
            name: fsum(m.weights.get(name, 0) for m in models) / n for name in names
        }
        transitions = [
            [fsum(m.transitions[a][b] for m in models) / n for b in (0, 1)]
            for a in (0, 1)
        ]
        return Crf(weights, transitions)

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels for a chain of feature lists, using Viterbi decoding."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0 = score_1 = 0.0
        backpointers = []
        for i, features in enumerate(chain):
            if i:
                backpointers.append(
                    (
                        score_1 + trans_10 > score_0 + trans_00,
                        score_1 + trans_11 > score_0 + trans_01,
                    )
                )
                score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                    score_0 + trans_01, score_1 + trans_11
                )
            score_1 += sum(map(self.weights.get, features, repeat(0.0)))
        labels = [score_1 > score_0] if chain else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(chains: pa.ListArray, labels: pa.ListArray) -> Crf:
    """Fit a CRF with Adam, maximising the likelihood of the labels given each item's features."""
    items = chains.flatten()
    lengths = chains.value_lengths().to_numpy()
    encoded = items.flatten().dictionary_encode()
    feature_ids = encoded.indices.to_numpy().astype(int)
    item_ids = np.repeat(np.arange(len(items)), items.value_lengths())
    feature_chain_pairs = np.unique(
        feature_ids * len(lengths)
        + np.repeat(np.arange(len(lengths)), lengths)[item_ids]
    )
    is_frequent = np.bincount(feature_chain_pairs // len(lengths)) >= MIN_CHAINS
    names = encoded.dictionary.filter(is_frequent).to_pylist()
    keep_mask = is_frequent[feature_ids]
    feature_ids = (np.cumsum(is_frequent) - 1)[feature_ids[keep_mask]]
    item_ids = item_ids[keep_mask]

    targets = labels.flatten().to_numpy(zero_copy_only=False).astype(int)
    positions = np.arange(len(items)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    successors = np.flatnonzero(positions)
    items_by_position = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]
    observed_pairs = np.bincount(
        2 * targets[successors - 1] + targets[successors], minlength=4
    )

    theta = np.zeros(len(names) + 4)
    momentum = 0.0
    variance = 0.0
    for step in range(1, FIT_STEPS + 1):
        scores = np.bincount(item_ids, theta[feature_ids], len(items))
        marginals, expected_pairs = compute_marginals(
            scores, theta[-4:].reshape(2, 2), items_by_position
        )
        feature_gradient = np.bincount(
            feature_ids, (targets - marginals)[item_ids], len(names)
        )
        gradient = (
            np.append(feature_gradient, observed_pairs - expected_pairs.ravel())
            - REGULARISATION * theta
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.9 * variance + 0.1 * gradient**2
        theta += (
            LEARNING_RATE
            * (1 - step / FIT_STEPS)
            * momentum
            / (np.sqrt(variance) + 1e-8)
        )
    return Crf(dict(zip(names, theta.tolist())), theta[-4:].reshape(2, 2).tolist())


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, items_by_position: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's probability of label 1 and the expected count of each label transition.

    Chains are concatenated, and ``items_by_position`` lists the indices of the items that are
    second, third, etc. in their chain, so forward-backward is vectorised over all chains. Messages
    are log-odds.
    """

    def compute_message(log_odds: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        score_0, score_1 = (
            np.logaddexp(matrix[0, j], log_odds + matrix[1, j]) for j in (0, 1)
        )
        return score_1 - score_0

    forward = scores.astype(float)
    backward = scores.astype(float)
    for indices in items_by_position:
        forward[indices] += compute_message(forward[indices - 1], transitions)
    for indices in reversed(items_by_position):
        backward[indices - 1] += compute_message(backward[indices], transitions.T)

    successors = np.concatenate([np.empty(0, int), *items_by_position])
    labels = np.arange(2)
    alpha = forward[successors - 1, None, None]
    beta = backward[successors, None, None]
    joint = transitions + alpha * labels[:, None] + beta * labels
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    expected_pairs = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return (1 + np.tanh((forward + backward - scores) / 2)) / 2, expected_pairs
