"""Undo leetspeak, spacing and repetition by noisy-channel decoding.

Each character of an obfuscated word has several candidates, each with a cost: a digit may stand for
a letter, and a gap or repeated character may be deleted. The Viterbi algorithm finds the most
likely path through this lattice under the channel model and a character language model. Any run of
whitespace or punctuation counts as one gap. A word with only one path is passed through unchanged,
unless the model favours merging it with a neighbour.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import MemoCache, equal_value_slices, slice_by_bytes

# Maps each leetspeak character to the letters it commonly replaces.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
# Zero-width characters that can split a word invisibly: soft hyphen, spaces and joiners.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# A run of this many identical characters, or consecutive doubled ones, suggests an elongated word.
MIN_RUN_LENGTH = 3

# Channel model costs, as negative log-probabilities.
LEET_COST, GAP_COST, REPEAT_COST = 1.5, 0.5, 1.0
# Doubled letters and gaps between longer tokens are common in plain text, so cost more to delete.
DOUBLE_COST, SPLIT_COST = 6.0, 6.0

# The language model predicts one of 32 symbols from the previous three.
ORDER, SYMBOL_BITS = 4, 5
N_SYMBOLS = 2**SYMBOL_BITS
BREAK = 0
DIGIT = 27
ACCENTED = 28
FOREIGN = 29
CONTINUATION = 255
# Uniform smoothing weight, which keeps an unusual word from being merged with its neighbour.
NOVELTY = 0.001

WORD_CACHE_SIZE = 100_000

# One option for a lattice step: (output text, encoded symbols, channel cost).
Candidate = tuple[str, bytes, float]

_LEET_CHARS = re.escape("".join(LEET))
_WORD_CHAR = rf"[\w{_LEET_CHARS}]"
_ASCII_SEPARATOR_TABLE = re.sub(
    rf"[^a-zA-Z{_LEET_CHARS}\x80-\xff]".encode(), b" ", bytes(range(256))
)
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_SPACED_LETTERS = re.compile(r" \S(?: +\S(?= )){2,}")
# Sentinel between the texts of a batch. No normalised text contains it and no context spans it.
_TEXT_DELIMITER = "\x01\x02\x03"
# Matches a run of unambiguous characters, or else a run of one repeated character.
_CHAR_RUN = re.compile(rf"((?:([^\W_{_LEET_CHARS}])(?!\2))++)|((.)\4*+)", re.DOTALL)
_INVISIBLE_CHAR = re.compile(f"[{INVISIBLE_CHARS}]")
_DOUBLED_CHARS = re.compile(rf"(?:(\S)\1(?!\1)){{{MIN_RUN_LENGTH}}}")
_REPEATED_CHAR = re.compile(r"(.)(?=\1)")
_MULTI_CHAR_TOKEN = re.compile(f"{_WORD_CHAR}{{2}}")
_IS_LEET_CHAR = np.array([chr(code) in LEET for code in range(128)])


def _build_symbol_table() -> bytes:
    """Build a translation table from a character's first UTF-8 byte to its symbol."""
    table = np.full(256, BREAK, np.uint8)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    table[ord("0") : ord("9") + 1] = DIGIT
    table[0x80:0xC0] = CONTINUATION
    table[0xC3:0xC9] = ACCENTED
    table[0xC9:0xE2] = table[0xE3:0xF0] = FOREIGN
    return table.tobytes()


_SYMBOL_TABLE = _build_symbol_table()
_LEET_DECODED_SYMBOL_TABLE = bytes(
    _SYMBOL_TABLE[ord(LEET.get(chr(code), chr(code))[0])] for code in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Offsets from a gap that fall within the context window.
_CONTEXT_OFFSETS = np.arange(ORDER - 1)[:, None]


def fit_language_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model and return the cost of every symbol in every context.

    Orders are combined with Witten-Bell interpolation. The model has a fixed size and is uniform if
    there is no text.
    """
    partial_counts = docs.select(F.col("text").cast("binary")).dropna()
    partial_counts = partial_counts.mapInArrow(_count_ngrams, "gram BIGINT, n BIGINT")
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_SYMBOLS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()

    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.reshape(-1, *[N_SYMBOLS] * order).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + n_distinct * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    probs = (1 - NOVELTY) * probs + NOVELTY / N_SYMBOLS
    return -np.log(probs).astype(np.float32).ravel()


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            text = b" ".join([b" " * ORDER, *batch["text"][row_slice].to_pylist(), b""])
            symbols = np.frombuffer(text.translate(_SYMBOL_TABLE), np.uint8)
            symbols = symbols[symbols != CONTINUATION]
            # Truncate each context at the start of its word.
            ngrams = symbols[ORDER:].astype(np.int32)
            in_word = True
            for lag in range(1, ORDER):
                lagged = symbols[ORDER - lag : -lag] * in_word
                ngrams |= lagged.astype(np.int32) << lag * SYMBOL_BITS
                in_word = lagged != BREAK
            counts += np.bincount(ngrams, minlength=len(counts))
    counts[0] = 0
    seen_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": seen_ngrams, "n": counts[seen_ngrams]})


class Deobfuscator:
    """Restores obfuscated text using a language model from ``fit_language_model``."""

    def __init__(self, language_model: np.ndarray):
        self._costs = memoryview(language_model)
        self._decoded = MemoCache(self._decode_quickly, WORD_CACHE_SIZE)

    def restore(self, text: str) -> str:
        """Return the most likely plain text, lower-cased and with single spaces between words."""
        return self.restore_all([text])[0]

    def restore_all(self, texts: Iterable[str]) -> list[str]:
        """Restore a batch of texts. Array operations are shared, but results are independent."""
        text = "".join(
            f" {_normalize_separators(text)} {_TEXT_DELIMITER}" for text in texts
        )
        words = _SPACED_LETTERS.sub(
            lambda match: f" {self._decoded[' '.join(match[0].split())]}", text
        ).split()
        text = " ".join(words)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        space_indices = np.flatnonzero(code_points == ord(" "))
        maybe_obfuscated = _IS_LEET_CHAR.take(code_points, mode="clip")
        maybe_obfuscated[1:] |= code_points[1:] == code_points[:-1]
        restored = words.copy()
        is_ambiguous = self._doubtful_gaps(text, space_indices)
        for i in set(
            space_indices.searchsorted(np.flatnonzero(maybe_obfuscated)).tolist()
        ):
            restored[i] = self._decoded[words[i]]
            # Tokens adjacent to an obfuscated token may belong to the same word.
            if restored[i] != words[i].rstrip("!"):
                is_ambiguous[max(i - 1, 0) : i + 1] = True
        gaps = np.flatnonzero(is_ambiguous)
        is_ambiguous[gaps] = [_can_join(words[i], words[i + 1]) for i in gaps.tolist()]
        run_bounds = np.flatnonzero(np.diff(is_ambiguous, prepend=False, append=False))
        for first, last in run_bounds.reshape(-1, 2).tolist():
            restored[first:last] = [""] * (last - first)
            restored[last] = self.decode(" ".join(words[first : last + 1]))
        return [
            text.strip()
            for text in " ".join(filter(None, restored)).split(_TEXT_DELIMITER)[:-1]
        ]

    def _doubtful_gaps(self, text: str, space_indices: np.ndarray) -> np.ndarray:
        """Flag each gap whose removal could lower the cost under any decoding of nearby gaps."""
        context_size = ORDER - 1
        encoded = text.encode().translate(
            _LEET_DECODED_SYMBOL_TABLE, _CONTINUATION_BYTES + b" "
        )
        symbols = np.frombuffer(
            bytes(context_size) + encoded + bytes(context_size), np.uint8
        )
        gaps = context_size + space_indices - np.arange(len(space_indices))
        is_gap = np.zeros(len(symbols), bool)
        is_gap[gaps] = True
        left_context = (
            symbols.take(gaps - 1 - _CONTEXT_OFFSETS) << _CONTEXT_OFFSETS * SYMBOL_BITS
        ).sum(axis=0)
        right_symbols = symbols.take(gaps + _CONTEXT_OFFSETS)

        # On each side, try the full context and every truncation where another gap may end the word.
        may_start = is_gap.take(gaps - 1 - _CONTEXT_OFFSETS)
        may_end = is_gap.take(gaps + 1 + _CONTEXT_OFFSETS)
        may_start[-1] = may_end[-1] = True
        is_ambiguous = np.zeros(len(gaps), bool)
        for left_offset, right_offset in product(range(context_size), repeat=2):
            indices = np.flatnonzero(may_start[left_offset] & may_end[right_offset])
            context = left_context[indices] & (N_SYMBOLS ** (left_offset + 1) - 1)
            gain = self._gain_of_closing(
                context,
                right_symbols.take(indices, axis=1)
                * (_CONTEXT_OFFSETS <= right_offset),
            )
            is_ambiguous[indices[gain > SPLIT_COST]] = True
        return is_ambiguous

    def _gain_of_closing(
        self, left_context: np.ndarray, right_symbols: np.ndarray
    ) -> np.ndarray:
        """Return the cost saved per gap by joining ``right_symbols`` onto ``left_context``."""
        costs = np.asarray(self._costs)
        joined_ngram = left_context
        split_ngram = 0
        in_word = True
        gain = costs.take(left_context << SYMBOL_BITS)
        for symbol in right_symbols.astype(np.intp):
            joined_ngram = (joined_ngram << SYMBOL_BITS | symbol) & (len(costs) - 1)
            split_ngram = split_ngram << SYMBOL_BITS | symbol
            gain += in_word * (costs.take(split_ngram) - costs.take(joined_ngram))
            in_word = symbol != BREAK
        return gain

    def _decode_quickly(self, observed: str) -> str:
        """Like ``decode``, but skip the lattice in the common case of just two candidates."""
        collapsed = _REPEATED_CHAR.sub("", observed)
        if len(collapsed) + 1 != len(observed) or not observed.isalpha():
            return self.decode(observed)
        return (
            collapsed
            if self._cost(collapsed) + DOUBLE_COST < self._cost(observed)
            else observed
        )

    def _cost(self, word: str) -> float:
        costs = self._costs
        n_ngrams = N_SYMBOLS**ORDER
        ngram = 0
        total = 0.0
        for symbol in _encode_symbols(f"{word} "):
            if ngram := (ngram << SYMBOL_BITS | symbol) % n_ngrams:
                total += costs[ngram]
            ngram = symbol and ngram
        return total

    def decode(self, observed: str) -> str:
        """Return the lowest-cost decoding of a word or token sequence. Numbers are preserved."""
        if not any(map(str.isalpha, observed)):
            return " ".join(re.findall(r"\w+", observed))
        costs = self._costs
        n_contexts = N_SYMBOLS ** (ORDER - 1)
        # Maps each context to the best path ending in it: (cost, path as a reversed linked list).
        paths = {0: (0.0, None)}
        for candidates in build_lattice(observed):
            next_paths = {}
            for context, (cost, path) in paths.items():
                for output, symbols, channel_cost in candidates:
                    next_context, total = context, cost + channel_cost
                    for symbol in symbols:
                        if ngram := next_context << SYMBOL_BITS | symbol:
                            next_context = symbol and ngram % n_contexts
                            total = total + costs[ngram]
                    if (
                        next_context not in next_paths
                        or total < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total, (output, path)
            paths = next_paths
        outputs, path = [], paths[0][1]
        while path:
            output, path = path
            outputs.append(output)
        return " ".join("".join(reversed(outputs)).split())


def _normalize_separators(text: str) -> str:
    """Lower-case the text, strip invisible characters and replace separators with spaces."""
    if not text.isascii():
        text = _NON_ASCII_SEPARATOR.sub(" ", _INVISIBLE_CHAR.sub("", text).lower())
    return text.encode().lower().translate(_ASCII_SEPARATOR_TABLE).decode()


def _encode_symbols(text: str) -> bytes:
    return text.encode().translate(_SYMBOL_TABLE, _CONTINUATION_BYTES)


def _can_join(left: str, right: str) -> bool:
    """Check if two tokens may merge. Numbers and scripts the model maps to ``FOREIGN`` may not."""
    is_foreign = FOREIGN in (left[-1] + right[0]).encode().translate(_SYMBOL_TABLE)
    return (
        not is_foreign and any(map(str.isalpha, left)) and any(map(str.isalpha, right))
    )


def _get_candidates(character: str, gap_cost: float) -> list[Candidate]:
    literal = character if character.isalnum() else " "
    candidates = [(literal, _encode_symbols(literal), 0.0)]
    candidates += [
        (letter, _encode_symbols(letter), LEET_COST)
        for letter in LEET.get(character, "")
    ]
    return candidates + [("", b"", gap_cost)] * (literal == " ")


_LATIN_CANDIDATES = {
    key: _get_candidates(*key)
    for key in product(map(chr, range(256)), (GAP_COST, SPLIT_COST))
}


def build_lattice(observed: str) -> Iterator[list[Candidate]]:
    """Yield each character's candidates, then a final break. Unambiguous runs form one step."""
    gap_cost = SPLIT_COST if _MULTI_CHAR_TOKEN.search(observed) else GAP_COST
    is_elongated = _DOUBLED_CHARS.search(observed)
    for literal, _, run, character in _CHAR_RUN.findall(observed):
        if literal:
            yield [(literal, _encode_symbols(literal), 0.0)]
            continue
        candidates = _LATIN_CANDIDATES.get((character, gap_cost)) or _get_candidates(
            character, gap_cost
        )
        yield candidates
        if n_repeats := len(run) - 1:
            double_cost = DOUBLE_COST + LEET_COST * (character in LEET)
            cost = (
                REPEAT_COST
                if is_elongated or n_repeats + 1 >= MIN_RUN_LENGTH
                else double_cost
            )
            yield from [[*candidates, ("", b"", cost)]] * n_repeats
    yield [(" ", _encode_symbols(" "), 0.0)]
