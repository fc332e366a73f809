"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a few MB of text.

See Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space", SODA 2018,
and Boucher et al., "PHONI: streamed matching statistics with multi-genome references", DCC 2021.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Two ranks and a position must fit into one 63-bit sort key.
MAX_SYMBOLS = 2**21 - 1
SEPARATOR = 1


class RunLengthIndex:
    """Index texts by their BWT runs, which are few when the texts are similar.

    Positions refer to the concatenated texts, each followed by a separator; ``starts`` holds the
    offset of each text. The suffix array is sampled only at run boundaries, where the index stores
    the longest common prefix (LCP) length to use when a match leaves the run. Positions and lengths
    are measured in symbols of ``width`` bytes each.
    """

    def __init__(self, texts: Sequence[bytes], width: int = 1):
        self._lengths = np.array([len(text) // width for text in texts])
        self._ends = np.cumsum(self._lengths + 1) - 1
        self.starts = self._ends - self._lengths
        n = int(self._ends[-1]) + 1
        if n > MAX_SYMBOLS:
            raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
        data = bytes(width).join([*texts, bytes(8)])
        symbols = _dense_symbols(np.frombuffer(data, f"<u{width}", n), self._ends)

        ranks = suffix_ranks(symbols)
        suffix_array = np.empty(n, np.int32)
        suffix_array[ranks] = np.arange(n, dtype=np.int32)
        bwt = symbols.take(suffix_array - 1)
        self._end_rows = ranks[self._ends]

        is_head = np.zeros(-(-n // 64) * 64, bool)
        is_head[0], is_head[1:n] = True, bwt[1:] != bwt[:-1]
        self._head_bits = np.packbits(is_head, bitorder="little").view("<u8")
        heads_per_word = np.bitwise_count(self._head_bits).astype(np.int64)
        self._heads_before = np.cumsum(heads_per_word) - heads_per_word

        # LF mapping moves each run as a contiguous block to its position among the sorted runs.
        heads = np.flatnonzero(is_head)
        tails = np.append(heads[1:], n) - 1
        order = np.argsort(bwt[heads], kind="stable")
        heads, tails = heads[order], tails[order]
        suffix_lengths = np.repeat(self._ends, self._lengths + 1) - np.arange(n)
        neighbours = suffix_array[tails[:-1]] - 1, suffix_array[heads[1:]] - 1
        lcp = _common_prefix_lengths(data, width, suffix_lengths, *neighbours)
        shifts = np.cumsum(tails - heads + 1) - tails - 1
        self._runs = np.empty((len(heads), 5), np.int32)
        self._runs[order] = np.column_stack(
            [heads, tails, shifts, np.append(0, lcp), np.append(lcp, 0)]
        )

    @property
    def n_runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._runs)

    def matching_statistics(self, text_indices: np.ndarray) -> np.ndarray:
        """Return the length of the longest match elsewhere for each position of the given texts.

        The texts are scanned right to left in lockstep. A suffix's longest match is one of its two
        neighbours in the suffix array. Within a run, LF mapping preserves both neighbours and each
        LCP grows by one; at a run boundary, the stored LCP of the sampled neighbour is used.
        """
        text_indices = text_indices[np.argsort(-self._lengths[text_indices])]
        lengths = self._lengths[text_indices]
        ends = self._ends[text_indices]
        row = self._end_rows[text_indices].astype(np.int64)
        lcp_above = lcp_below = np.zeros(len(text_indices), np.int32)
        match_lengths = np.zeros(self._ends[-1] + 1, np.int32)
        steps = np.arange(1, lengths.max(initial=0) + 1)
        for step, n_active in zip(steps, np.searchsorted(-lengths, -steps, "right")):
            row = row[:n_active]
            head, tail, shift, head_lcp, tail_lcp = self._runs.take(
                self._run_of(row), axis=0
            ).T
            lcp_above = np.where(row == head, head_lcp, lcp_above[:n_active] + 1)
            lcp_below = np.where(row == tail, tail_lcp, lcp_below[:n_active] + 1)
            row = row + shift
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths

    def _run_of(self, row: np.ndarray) -> np.ndarray:
        word_index = row >> 6
        bits_up_to_row = self._head_bits[word_index] << (~row & 63).view(np.uint64)
        return self._heads_before[word_index] + np.bitwise_count(bits_up_to_row) - 1


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling, re-sorting only tied suffixes.

    Symbols must be positive.
    """
    n = len(symbols)
    position_bits = n.bit_length()
    symbol_bits = int(symbols.max()).bit_length()
    prefix_length = (63 - position_bits) // symbol_bits
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: max(n - offset, 0)] |= symbols[offset:]

    ranks = np.zeros(n + 1, np.int32)
    positions = np.arange(n)
    rank_slots = np.arange(1, n + 1, dtype=np.int32)
    while len(keys):
        keys <<= position_bits
        keys |= positions
        keys.sort()
        positions = keys & (2**position_bits - 1)
        keys >>= position_bits
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(rank_slots * is_group_start[:-1])
        ranks[positions] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[tied]
        rank_slots = rank_slots[tied]
        keys = (
            group_ranks[tied].astype(np.int64) << position_bits
            | ranks[prefix_length:][positions]
        )
        prefix_length *= 2
    return ranks[:n] - 1


def _dense_symbols(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Dictionary-encode the symbols so that more of them fit into a sort key."""
    if data.itemsize == 1:
        codes = SEPARATOR + np.cumsum(
            np.bincount(data, minlength=256) > 0, dtype=np.uint16
        )
        symbols = codes.take(data)
    else:
        symbols = SEPARATOR + 1 + pa.array(data).dictionary_encode().indices.to_numpy()
    symbols[separators] = SEPARATOR
    return symbols


def _common_prefix_lengths(
    data: bytes, width: int, suffix_lengths: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, comparing eight bytes at a time."""
    words = np.ndarray(len(suffix_lengths), "<u8", data, strides=(width,)).copy()
    limits = np.minimum(suffix_lengths[a], suffix_lengths[b])
    lengths = limits.copy()
    pending = np.flatnonzero(limits)
    offset = 0
    while len(pending):
        diff_bits = words[offset:][a[pending]] ^ words[offset:][b[pending]]
        n_equal_bits = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lengths[pending] = offset + (n_equal_bits // (8 * width)).astype(int)
        offset += 8 // width
        pending = pending[(diff_bits == 0) & (limits[pending] > offset)]
    return np.minimum(lengths, limits)
