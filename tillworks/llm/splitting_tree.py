"""Assign block quotas to shards as a global shuffle would, computing each shard independently.

See Sanders et al., "Efficient parallel random sampling", ACM TOMS 2018.
"""

import numpy as np

FEISTEL_ROUNDS = 4


def shard_blocks(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quota index and block index of each block in a shard, in shuffled order."""
    total, low, high = int(quotas.sum()), 0, n_shards
    counts, offsets = quotas, np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        # Seed the RNG with the node's shard range so that all shards under it get the same sample.
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, n_left
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            counts = counts - left_counts
            offsets = offsets + left_counts

    quota_ids = np.repeat(np.arange(len(quotas)), counts)
    positions = (
        np.arange(len(quota_ids)) + (offsets - np.cumsum(counts) + counts)[quota_ids]
    )
    keys = np.random.default_rng([seed]).integers(
        2**64, size=len(quotas), dtype=np.uint64
    )
    order = np.random.default_rng([seed, low, high]).permutation(len(quota_ids))
    return (
        quota_ids[order],
        _feistel_permute(positions, quotas[quota_ids], keys[quota_ids])[order],
    )


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n: int
) -> np.ndarray:
    """Sample ``n`` items without replacement and return the count per category.

    Supports populations of any size. Bernoulli sampling gives a uniformly random subset of roughly
    the right size. Items are then added or removed in the same way until the size is exact.
    """
    sampled = np.zeros_like(population)
    while deficit := n - int(sampled.sum()):
        candidates = population - sampled if deficit > 0 else sampled
        sampled += np.sign(deficit) * rng.binomial(
            candidates, abs(deficit) / candidates.sum()
        )
    return sampled


def _feistel_permute(
    values: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each value through the pseudorandom permutation of ``range(size)`` given by its key.

    The Feistel network permutes a domain whose size is a power of four, so it is reapplied to
    out-of-range results (cycle walking).
    """
    values = values.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        left = values[pending] >> bits
        right = values[pending] & (1 << bits) - 1
        for round_idx in range(FEISTEL_ROUNDS):
            mixed = (
                keys[pending] + right * FEISTEL_ROUNDS + round_idx
            ) * 0x9E3779B97F4A7C15
            left, right = (
                right,
                left ^ (mixed ^ mixed >> 32) * 0x9E3779B97F4A7C15 >> 64 - bits,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
