"""Encode and decode text with a byte-pair encoding (BPE) vocabulary.

The vocabulary is a byte-level BPE file in the JSON format of the ``tokenizers`` library. Token IDs
match that library's output without added special tokens, truncation or padding. They are stored in
the format trainers read: one BINARY value of little-endian unsigned 32-bit integers per text.
"""

import json
import re
import struct
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillworks.llm.batches import MemoCache, WorkerSingleton, map_text_slices, map_texts
from tillworks.llm.columns import unique_column_name

# Uses about 60 MB per Python worker.
WORD_CACHE_SIZE = 340_000

# The default split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a vocabulary. The rest map sequentially from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Beyond Latin letters and common punctuation, Unicode versions and regex engines may disagree.
SLOW_PATH_CHAR = re.compile(r"[^\x00-\x1b\x20-įı-ɏ‐-‧€]")


def encode(
    docs: DataFrame, vocabulary_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, optionally, its ``decoded`` text, without a shuffle.

    Rows are encoded independently, and null or empty text produces no tokens. The vocabulary file
    is read once, on the driver.
    """
    codec = _load_codec(docs, vocabulary_path)
    text = F.make_valid_utf8("text")
    if not with_decoded:
        return docs.withColumn(
            "token_ids", map_texts(lambda t: codec.get().encode(t), text, "BINARY")
        )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = pa.array(map(codec.get().encode, texts.to_pylist()), pa.binary())
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["token_ids", "decoded"]
        )

    struct_col = unique_column_name(docs, "both")
    return (
        docs.withColumn(
            struct_col,
            map_text_slices(round_trip, text, "token_ids BINARY, decoded STRING"),
        )
        .withColumns(
            {name: F.col(struct_col)[name] for name in ("token_ids", "decoded")}
        )
        .drop(struct_col)
    )


def decode(df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null yields empty text; unknown IDs are skipped."""
    codec = _load_codec(df, vocabulary_path)
    decoded = map_text_slices(
        lambda ids: codec.get().decode(ids), F.col("token_ids"), "STRING"
    )
    return df.withColumn("decoded", decoded)


def _load_codec(df: DataFrame, vocabulary_path: str) -> WorkerSingleton:
    tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")
    _check_supported(json.loads(tokenizer_json))
    return WorkerSingleton(df.sparkSession, Codec, tokenizer_json)


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, a map of pair to ``(rank, merged ID)``, lowest rank and then leftmost first.

    The symbols form a doubly linked list, and a heap holds the candidate merges of adjacent pairs.
    Stale entries, whose symbols have since changed, are skipped when popped, so a word of n symbols
    takes O(n log n) time.
    """
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # None marks a removed symbol. The appended None is the sentinel for both ends of the list.
    symbols = [*symbols, None]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols)))
    while heap:
        merge, pos = heappop(heap)
        second_pos = next_pos[pos]
        if merges.get((symbols[pos], symbols[second_pos])) is not merge:
            continue
        merged = symbols[pos] = merge[1]
        symbols[second_pos] = None
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if merge := merges.get((symbols[left], merged)):
            heappush(heap, (merge, left))
        if merge := merges.get((merged, symbols[right])):
            heappush(heap, (merge, pos))
    return [symbol for symbol in symbols if symbol is not None]


class Codec:
    """A BPE encoder and decoder built from the JSON content of a vocabulary file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

        spare_code_points = iter(range(0x100, 0x200))
        alphabet = [
            chr(byte if byte in PRINTABLE_BYTES else next(spare_code_points))
            for byte in range(256)
        ]
        self._inner = [vocab.get(char) for char in alphabet]
        self._final = [
            vocab.get(char + (model["end_of_word_suffix"] or "")) for char in alphabet
        ]
        self._bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._decodes_bytes = spec["decoder"] is not None

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split
        id_to_bytes = {
            token_id: self._spelt(token)
            for token, token_id in (vocab | self._added).items()
        }
        # Unused IDs map to null, as does the last entry, to which out-of-range IDs are clamped.
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

        self._settled_words = _build_word_splitter(spec)
        self._declared = Tokenizer.from_str(
            json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )
        self._ids_of_word = MemoCache(self._encode_word, WORD_CACHE_SIZE)

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token IDs."""
        packed_ids = []
        for index, part in enumerate(self._around_added(text)):
            if index % 2:
                packed_ids.append(struct.pack("<I", self._added[part]))
            else:
                packed_ids += map(self._ids_of_word.__getitem__, self._words(part))
        return b"".join(packed_ids)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row by concatenating token bytes, or space-joining if there is no decoder."""
        rows = packed_ids.to_pylist()
        offsets, remainders = np.divmod(np.cumsum([0, *map(len, rows)]), 4)
        if remainders.any():
            raise ValueError("token ids take four bytes each")
        ids = np.frombuffer(b"".join(rows), "<u4")
        tokens = self._strings.take(np.minimum(ids, len(self._strings) - 1))
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        tokens_by_row = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(tokens_by_row, b" ").cast(pa.string())
        texts = pc.binary_join(tokens_by_row, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _spelt(self, token: str) -> bytes:
        byte_values = [self._bytes.get(ord(char)) for char in token]
        return (
            bytes(byte_values)
            if self._decodes_bytes and None not in byte_values
            else token.encode()
        )

    def _words(self, text: str) -> list[str]:
        if not SLOW_PATH_CHAR.search(text):
            return self._settled_words(text)
        # Slow path: use ``tokenizers`` to match the Unicode tables the vocabulary was trained with.
        if self._declared.normalizer is not None:
            text = self._declared.normalizer.normalize_str(text)
        words = self._declared.pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(self._bytes).encode("latin-1").decode() for word, _ in words
        ]

    def _encode_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = [
            *map(self._inner.__getitem__, word_bytes[:-1]),
            self._final[word_bytes[-1]],
        ]
        ids = merge_symbols(symbols, self._merges)
        return struct.pack(f"<{len(ids)}I", *ids)


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _build_word_splitter(spec: dict) -> Callable[[str], list[str]]:
    """Build a function that normalizes and splits fast-path text, which is already in NFC."""
    split_step = _get_stage_steps(spec["pre_tokenizer"])[0]
    word_pattern = _compile_fast_path_pattern(
        split_step["pattern"]["Regex"]
        if "pattern" in split_step
        else BYTE_LEVEL_PATTERN
    )
    drops_whitespace = not any(
        map(str.isspace, "".join(word_pattern.findall("a a\t1 \n. ")))
    )
    normalizers = []
    for step in _get_stage_steps(spec["normalizer"]):
        if step["type"] == "Lowercase":
            normalizers.append(str.lower)
        elif step["type"] == "Replace":
            pattern = step["pattern"]["Regex"]
            replacement = step["content"]
            if not (drops_whitespace and (pattern, replacement) == (r"\s+", " ")):
                normalizers.append(
                    partial(
                        _compile_fast_path_pattern(pattern).sub,
                        replacement.replace("\\", r"\\"),
                    )
                )

    def split_words(text: str) -> list[str]:
        for normalize in normalizers:
            text = normalize(text)
        return word_pattern.findall(text)

    return split_words


def _compile_fast_path_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern, expanding its character classes to fast-path characters for speed."""
    fast_path_chars = SLOW_PATH_CHAR.sub("", "".join(map(chr, range(0x2100))))

    def expand_char_class(match: re.Match) -> str:
        class_chars = "".join(
            regex.findall(match[0], fast_path_chars + fast_path_chars.lower())
        )
        return f"[{re.escape(class_chars)}]" if class_chars else r"[^\s\S]"

    return re.compile(
        re.sub(r"\[(?:\\.|[^\]])+\]|\\[pP]\{\w+\}|\\\W", expand_char_class, pattern)
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizers = _get_stage_steps(spec["pre_tokenizer"])
    pre_tokenizer_types = [step["type"] for step in pre_tokenizers]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "normalizer": all(
            step["type"] in ("NFC", "Lowercase") or "Regex" in step.get("pattern", ())
            for step in _get_stage_steps(spec["normalizer"])
        ),
        "pre_tokenizer": pre_tokenizer_types in (["ByteLevel"], ["Split", "ByteLevel"])
        and not pre_tokenizers[-1]["add_prefix_space"]
        and pre_tokenizers[-1]["use_regex"] == (len(pre_tokenizers) == 1)
        and all(
            step["invert"] and step["behavior"] == "Removed"
            for step in pre_tokenizers[:-1]
        ),
        "decoder": (spec["decoder"] or {}).get("type") in (None, "ByteLevel"),
        "added_tokens": not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        ),
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"unsupported {' and '.join(unsupported)} in the vocabulary file"
        )
