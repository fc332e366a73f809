"""Self-join 64-bit fingerprints by Hamming distance, using a grid over per-segment popcounts.

A fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints.

Points within distance d differ on at most d axes. The axes are partitioned into g groups, and one
grid is built for each combination of d groups, with cells that are unbounded along those axes and
have unit width along all others. Points within distance d therefore share a cell in at least one
grid.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import rebatch_by_key
from tillworks.llm.joins import broadcast_if_small

# Popcounts of wider segments concentrate around their mean, which makes them less selective.
SEGMENT_BITS = 2
# Larger cells are split into blocks of about this size, and each block pair is joined separately.
BLOCK_POINTS = 1024
# Approximate cost, in comparisons, of shuffling a point to one additional grid.
COMPARISONS_PER_SHUFFLE = 100


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each cell emits
    a spanning forest of its verified pairs, so a dense cluster is never expanded into all pairs.
    """
    if 32 % segment_bits or not 0 <= max_distance < 64 // segment_bits:
        raise ValueError(
            "segments must divide 32 bits and outnumber the bits that may differ"
        )
    masks = grid_masks(fingerprints.count(), max_distance, segment_bits)
    points = fingerprints.select(
        "fingerprint", embed(F.col("fingerprint"), segment_bits).alias("point")
    )
    cells = points.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    ).select(
        F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask"))).alias("cell"),
        "point",
        "fingerprint",
    )
    salted_cells = (
        _split_skewed_cells(cells, block_points)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return salted_cells.mapInArrow(
        partial(_find_edges_in_cells, max_distance), "a BIGINT, b BIGINT"
    )


def embed(fingerprint: Column, segment_bits: int = SEGMENT_BITS) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """

    def encode_segment(offset: int) -> Column:
        segment = F.shiftrightunsigned(fingerprint, offset).bitwiseAND(
            2**segment_bits - 1
        )
        power = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.bit_count(segment)
        )
        return F.shiftleft(power - 1, offset)

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, 64, segment_bits))
    )


def grid_masks(
    n_points: int, max_distance: int, segment_bits: int = SEGMENT_BITS
) -> list[int]:
    """Return one bitmask per grid that selects a point's cell key. Larger inputs get finer grids."""
    n_axes = 64 // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_groups: int) -> float:
        n_neighbours = n_points * collision_prob ** (
            n_axes * (1 - max_distance / n_groups)
        )
        return comb(n_groups, max_distance) * (
            COMPARISONS_PER_SHUFFLE + n_neighbours / 2
        )

    n_groups = min(range(max_distance + 1, n_axes + 1), key=estimate_cost)
    axis_masks = [
        (2**segment_bits - 1) << offset for offset in range(0, 64, segment_bits)
    ]
    group_masks = [sum(axis_masks[group::n_groups]) for group in range(n_groups)]
    masks = [
        sum(key_groups)
        for key_groups in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_skewed_cells(cells: DataFrame, block_points: int) -> DataFrame:
    block_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / block_points).alias("n_blocks")
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    own_block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_block = F.col("other")
    return (
        cells.join(
            broadcast_if_small(block_counts.filter("n_blocks > 1")), "cell", "left"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            F.xxhash64(
                "cell",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ).alias("cell"),
            "point",
            "fingerprint",
        )
    )


def _find_edges_in_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "cell"):
        cells, points, fingerprints = (column.to_numpy() for column in table.columns)
        roots = np.arange(len(cells))
        for left, right in _pairs_by_offset(cells):
            # Filter on the lower bound first, then verify the exact Hamming distance.
            for bits in (points.view(np.uint64), fingerprints.view(np.uint64)):
                is_close = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
                left, right = left[is_close], right[is_close]
            roots = _union_components(roots, left, right)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[roots][is_non_root], "b": fingerprints[is_non_root]}
        )


def _pairs_by_offset(cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of rows in the same cell, at row offsets 1, 2, 3 and so on."""
    ends = np.searchsorted(cells, cells, "right")
    left = np.arange(len(cells))
    for offset in count(1):
        left = left[left + offset < ends[left]]
        if not len(left):
            return
        yield left, left + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
