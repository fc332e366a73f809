"""A size-bounded blocked Bloom filter, built with Spark and probed on executors.

All bits for a key are in one 64-bit block, so a probe needs one memory read. See Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters", WEA 2007.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 3
# 32 MiB. Exceeding the capacity raises the false positive rate but never causes false negatives.
MAX_CELLS = 2**22
# The six hash bits at each offset select a bit, and the remaining high bits select the block.
BIT_PLACES, CELL_PLACE = (0, 6, 12, 18), 24


class BloomFilter:
    """A Bloom filter over the BIGINT column ``hash``, sized for about ``n_keys`` values."""

    def __init__(self, keys_df: DataFrame, n_keys: int):
        n_blocks = min(2 ** (n_keys // KEYS_PER_BLOCK).bit_length(), MAX_CELLS)
        block_index = F.shiftrightunsigned("hash", CELL_PLACE) % n_blocks
        bits = (
            F.expr(f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))")
            for offset in BIT_PLACES
        )
        bitmask = F.bit_or(reduce(Column.bitwiseOR, bits))
        blocks = (
            keys_df.groupBy(block_index.alias("cell"))
            .agg(bitmask.alias("marks"))
            .toArrow()
        )
        self._cells = np.zeros(n_blocks, np.uint64)
        self._cells[blocks["cell"].to_numpy()] = (
            blocks["marks"].to_numpy().view(np.uint64)
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each unsigned hash for membership. False positives are possible."""
        blocks = self._cells[hashes >> CELL_PLACE & len(self._cells) - 1]
        matches = reduce(
            np.bitwise_and, (blocks >> (hashes >> offset & 63) for offset in BIT_PLACES)
        )
        return (matches & 1).astype(bool)
