"""Score a full text by how strongly its hashed words and character n-grams predict a label.

The weights are naive Bayes log-count ratios, intended as regression features; see Wang and Manning,
"Baselines and bigrams", ACL 2012. Spark aggregates the counts into a fixed-size table.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import slice_by_bytes

NGRAM_BYTES = 6
BUCKET_BITS = 18
# Pseudo-count added to each bucket, split between the labels according to the class prior.
SMOOTHING = 10
# Example weights are scaled by this factor and rounded up to integers, so that sums are exact.
WEIGHT_SCALE = 2**16
N_FEATURES = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_ngrams(examples: DataFrame) -> np.ndarray:
    """Sum the weights of the examples containing each bucket, indexed by half, label and bucket.

    ``examples`` has space-joined ``words``, a ``weight``, and the booleans ``half`` and ``label``.
    An extra final bucket holds the total weight of all examples.
    """
    group_index = 2 * F.col("half").cast("int") + F.col("label").cast("int")
    scaled_weight = F.ceil(F.col("weight") * WEIGHT_SCALE)
    totals = (
        examples.select(
            "words", group_index.alias("side"), scaled_weight.alias("units")
        )
        .mapInArrow(_count_buckets, "cell BIGINT, units BIGINT")
        .groupBy("cell")
        .agg(F.sum("units").alias("units"))
        .toArrow()
    )
    counts = np.zeros((2, 2, 2**BUCKET_BITS + 1))
    counts.ravel()[totals["cell"].to_numpy()] = (
        totals["units"].to_numpy() / WEIGHT_SCALE
    )
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's positive-to-negative log-count ratio from counts by label and bucket."""
    class_prior = (counts[:, -1:] + 1) / (counts[:, -1].sum() + 2)
    log_negative, log_positive = np.log(counts[:, :-1] / class_prior + SMOOTHING)
    return (log_positive - log_negative).astype(np.float32)


def ngram_features(ratios: np.ndarray, words: str) -> list[float]:
    """Return the max and mean ratio of a text's words, then of its n-grams; zeros if it is empty."""
    if not words:
        return [0.0] * N_FEATURES
    ratio_arrays = map(ratios.take, hash_to_buckets(words))
    return [
        float(stat)
        for values in ratio_arrays
        for stat in (values.max(), values.sum() / len(values))
    ]


def hash_to_buckets(words: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the words (keyed by length and first eight bytes) and the n-grams."""
    data = f" {words} ".encode()
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    space_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    word_lengths = (space_offsets[1:] - space_offsets[:-1] - 1).view(np.uint64)
    # The left shifts discard the bytes past the end of a word or n-gram.
    prefixes = windows[space_offsets[:-1] + 1] << 8 * (8 - np.minimum(word_lengths, 8))
    hashes = (prefixes + word_lengths) * _HASH_MULTIPLIER, windows[:-2] * (
        _HASH_MULTIPLIER << 8 * (8 - NGRAM_BYTES)
    )
    return tuple((values >> 64 - BUCKET_BITS).view(np.int64) for values in hashes)


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((4, 2**BUCKET_BITS + 1), np.int64)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["words"]):
            for words, group_index, weight in zip(
                *batch[row_slice].to_pydict().values()
            ):
                # NumPy fancy indexing increments a repeated index only once.
                totals[
                    group_index, np.concatenate([*hash_to_buckets(words), [-1]])
                ] += weight
    nonzero_indices = np.flatnonzero(totals)
    yield pa.record_batch(
        {"cell": nonzero_indices, "units": totals.ravel()[nonzero_indices]}
    )
