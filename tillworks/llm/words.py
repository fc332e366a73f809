"""Tokenize a batch of texts into word ids, using vectorized operations on their bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash


class TokenizedTexts(NamedTuple):
    """The concatenated tokens of a batch of texts; ``numbers`` indexes a binary ``vocabulary``.

    The tokens of text i span ``offsets[i]:offsets[i + 1]``. ``continues`` is true for a token if
    the next one is in the same text with no break between them.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    continues: np.ndarray


class WordSplitter:
    """Splits texts into words on the ASCII characters in ``spaces`` and ``breaks``, and on LF."""

    def __init__(self, spaces: str, breaks: str = "", lower_case: bool = True):
        replacements = b" " * len(spaces) + b"\n" * len(breaks)
        table = bytes.maketrans(f"{spaces}{breaks}\n".encode(), replacements + b"\n")
        self._table = table.lower() if lower_case else table

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize string or binary values. Nulls have no tokens, and lowercasing is ASCII-only."""
        values = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([b"", *values, b""]).translate(self._table)
        data = np.frombuffer(joined, np.uint8)
        is_break = data == ord("\n")
        is_delimiter = is_break | (data == ord(" "))
        boundaries = np.flatnonzero(is_delimiter[1:] != is_delimiter[:-1])
        starts = boundaries[::2].copy()

        byte_offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(boundaries[1::2] - starts, out=byte_offsets[1:])
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(joined.translate(None, b" \n")),
        ]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        ).dictionary_encode()

        follows = np.ones(len(starts) + 1, bool)
        follows[starts.searchsorted(np.flatnonzero(is_break))] = False
        offsets = starts.searchsorted(
            np.cumsum([0, *(len(value) + 1 for value in values)])
        )
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, follows[1:]
        )


def hashes_of(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    values = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
