"""Compute exact counts of the frequent phrases in a corpus using the stripes pattern.

A stripe holds the counts of the words that follow a prefix. Each task builds stripes for a chunk of
texts, and stripes with the same prefix are then summed element-wise. See Lin and Dyer,
"Data-intensive text processing with MapReduce", 2010, section 3.2.

Prefixes start empty and grow by one word per pass. A phrase can only be frequent if it is also
frequent without its first word and without its last, so a Bloom filter of the previous pass's
frequent phrases prunes nearly all rare ones before the shuffle. Each stripe is hashed by prefix to
a slot, where it is merged. To limit skew, the stripe of a hot prefix is salted across a band of
slots by the hash of the next word, so that no task has to hold all of it.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.llm.batches import MAX_BATCH_BYTES, slice_by_bytes
from tillworks.llm.bloom import BloomFilter
from tillworks.llm.words import WordSplitter, TokenizedTexts, hashes_of
from tillworks.session import settings_applied, get_shuffle_partitions
from tillworks.sources.workspace import materialize_with_metrics

# Bytes of text to build stripes for at a time. Each Arrow batch holds a few such chunks.
CHUNK_BYTES = 5 * 2**20
SMALL_BATCH_SETTINGS = {MAX_BATCH_BYTES: str(3 * CHUNK_BYTES)}
# Target occurrences per slot. A prefix is salted if it exceeds both this and 1/MAX_BANDED_PREFIXES
# of all occurrences. This bounds the list of salted prefixes, which is broadcast to every task.
SLOT_OCCURRENCES = 2**18
MAX_BANDED_PREFIXES = 2**20

_KEY_FIELDS = {"lang": pa.binary(), "prefix": pa.binary()}
# A chunk's stripes for one slot are shuffled as one packed row (a bundle), which is far smaller
# than map columns: newline-delimited prefixes, space-delimited words, and 32-bit sizes and counts.
_PACKED_COLUMNS = ["lang", "prefixes", "sizes", "words", "counts"]
BUNDLE_SCHEMA = pa.schema(
    {"slot": pa.int32(), **dict.fromkeys(_PACKED_COLUMNS, pa.binary())}
)
ELEMENT_SCHEMA = pa.schema(
    {**_KEY_FIELDS, "word": pa.binary(), "n": pa.int64(), "hash": pa.int64()}
)
_ELEMENT_KEY = ["slot", "key", "word"]


class _FrequentPrefixes(NamedTuple):
    """A pass's Bloom filter of frequent prefixes, plus the hot prefixes and their band widths."""

    prefixes: BloomFilter
    banded: pa.Array
    band_widths: pa.Array


def count_stripes(
    docs: DataFrame, split: WordSplitter, max_words: int, min_count: int
) -> DataFrame:
    """Return one row per merged stripe element: ``lang``, ``prefix``, ``word`` and count ``n``.

    ``docs`` must have ``text`` and a non-null ``lang``. Each phrase of up to ``max_words`` words
    that occurs at least ``min_count`` times gets a row, with its last word in ``word`` and the rest
    space-joined in ``prefix``. An empty ``word`` covers all rarer words and phrase boundaries, so
    the rows of a frequent prefix sum to its count.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("lang").cast("binary"), F.col("text").cast("binary"))
    is_phrase = F.length("word") > 0
    n_partitions = get_shuffle_partitions(spark)
    pass_results = []
    known = None
    n_slots = n_partitions
    for length in range(max_words):
        build_fn = partial(_build_stripes, split, length, known, n_slots)
        merged = (
            texts.mapInArrow(build_fn, from_arrow_schema(BUNDLE_SCHEMA))
            .repartitionById(n_partitions, "slot")
            .sortWithinPartitions("slot")
            .mapInArrow(
                partial(_merge_stripes, length, min_count),
                from_arrow_schema(ELEMENT_SCHEMA),
            )
        )
        with settings_applied(spark, SMALL_BATCH_SETTINGS):
            elements, metrics = materialize_with_metrics(
                merged, n_phrases=F.count_if(is_phrase), n_occurrences=F.sum("n")
            )
        pass_results.append(elements)
        if known:
            known.destroy()
        if not metrics["n_phrases"] or length + 1 == max_words:
            break
        known = spark.sparkContext.broadcast(
            _summarize_prefixes(elements.where(is_phrase), **metrics)
        )
        n_slots = n_partitions * ceil(
            metrics["n_occurrences"] / SLOT_OCCURRENCES / n_partitions
        )
    string_cols = (F.col(name).cast("string") for name in (*_KEY_FIELDS, "word"))
    return reduce(DataFrame.union, pass_results).select(*string_cols, "n")


def _summarize_prefixes(
    phrases: DataFrame, n_phrases: int, n_occurrences: int
) -> _FrequentPrefixes:
    is_hot = F.col("n") > max(SLOT_OCCURRENCES, n_occurrences // MAX_BANDED_PREFIXES)
    hot_prefixes = phrases.where(is_hot).select(
        "hash", F.ceil(F.col("n") / SLOT_OCCURRENCES)
    )
    columns = (
        column.combine_chunks().view(pa.uint64())
        for column in hot_prefixes.toArrow().columns
    )
    return _FrequentPrefixes(BloomFilter(phrases, n_phrases), *columns)


def _build_stripes(
    split: WordSplitter,
    length: int,
    known: Broadcast | None,
    n_slots: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Group by language before chunking, as texts in one language share many more prefixes.
        by_lang = pa.table({"lang": batch["lang"], "row": np.arange(len(batch))})
        by_lang = _aggregate_by_key(by_lang, ["lang"], row="list")
        for lang, row_indices in zip(by_lang["lang"], by_lang["row"]):
            texts = batch["text"].take(row_indices.values)
            for chunk in slice_by_bytes(texts, CHUNK_BYTES):
                tokens = split(texts[chunk])
                if known:
                    counts = _count_next_words(
                        lang, tokens, length, known.value, n_slots
                    )
                else:
                    counts = _count_words(tokens, n_slots)
                yield _pack_bundles(lang, tokens.vocabulary, counts)


def _count_words(tokens: TokenizedTexts, n_slots: int) -> pa.Table:
    """Count unigrams, which form the stripe of the empty prefix."""
    slots = (hashes_of(tokens.vocabulary) % n_slots).astype(np.int32)
    return pa.table(
        {"slot": slots, "word": np.arange(len(slots)), "n": np.bincount(tokens.numbers)}
    )


def _count_next_words(
    lang: pa.Scalar,
    tokens: TokenizedTexts,
    length: int,
    known: _FrequentPrefixes,
    n_slots: int,
) -> pa.Table:
    """Count the words that follow each potentially frequent prefix.

    The result has one column per prefix word, then ``slot``, the next ``word`` and ``n``.
    """
    word_hashes = hashes_of(tokens.vocabulary)
    empty_word_id = len(tokens.vocabulary)
    starts = np.arange(len(tokens.numbers))
    for offset in range(length - 1):
        starts = starts[tokens.continues[starts + offset]]
    prefix_word_hashes = (
        word_hashes[tokens.numbers[starts + offset]] for offset in range(length)
    )
    hashes = reduce(_extend_hashes, prefix_word_hashes, hashes_of(pa.array([lang])))
    is_frequent = known.prefixes.may_hold(hashes)
    starts, hashes = starts[is_frequent], hashes[is_frequent]

    # Record the next word only if the phrase that starts one word later may also be frequent.
    candidates = np.flatnonzero(
        (np.diff(starts) == 1) & tokens.continues[starts[:-1] + length - 1]
    )
    next_word_ids = np.full(len(starts), empty_word_id, np.int32)
    next_word_ids[candidates] = tokens.numbers[starts[candidates] + length]
    band_widths = known.band_widths.take(
        pc.index_in(hashes[candidates], known.banded)
    ).fill_null(1)
    hashes[candidates] += (
        word_hashes[next_word_ids[candidates]] % band_widths.to_numpy()
    )
    key_cols = {
        f"prefix{offset}": tokens.numbers[starts + offset] for offset in range(length)
    }
    key_cols |= {"slot": (hashes % n_slots).astype(np.int32), "word": next_word_ids}
    return _aggregate_by_key(
        pa.table({**key_cols, "n": next_word_ids}), list(key_cols), n="count"
    )


def _pack_bundles(
    lang: pa.Scalar, vocabulary: pa.Array, counts: pa.Table
) -> pa.RecordBatch:
    """Group the counts into stripes and pack the stripes of each slot into one row."""
    vocabulary = pa.concat_arrays([vocabulary, pa.array([b""])])
    stripes = _aggregate_by_key(
        counts, counts.column_names[:-2], word="list", n="list"
    ).sort_by("slot")
    *prefix_cols, slots, words, n = (
        column.combine_chunks() for column in stripes.columns
    )
    prefix_cols = [vocabulary.take(word_ids) for word_ids in prefix_cols] or [
        pa.repeat(b"", len(slots))
    ]
    prefixes = pc.binary_join_element_wise(*prefix_cols, b" ")

    stripe_offsets = np.flatnonzero(np.diff(slots, prepend=-1, append=-2)).astype(
        np.int32
    )
    element_offsets = words.offsets.to_numpy()[stripe_offsets]
    columns = [
        slots.take(stripe_offsets[:-1]),
        pa.repeat(lang, len(stripe_offsets) - 1),
        pc.binary_join(pa.ListArray.from_arrays(stripe_offsets, prefixes), b"\n"),
        _pack_binary(words.value_lengths(), stripe_offsets),
        pc.binary_join(
            pa.ListArray.from_arrays(element_offsets, vocabulary.take(words.values)),
            b" ",
        ),
        _pack_binary(n.values, element_offsets),
    ]
    return pa.record_batch(columns, BUNDLE_SCHEMA)


def _pack_binary(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(np.asarray(values, "<i4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_bundles(bundles: pa.RecordBatch) -> pa.Table:
    """Unpack bundles into stripe elements. ``key`` is the newline-joined prefix and language."""
    sizes, n = (
        np.frombuffer(b"".join(bundles[c].to_pylist()), "<i4")
        for c in ("sizes", "counts")
    )
    prefixes = pc.split_pattern(bundles["prefixes"], "\n")
    parents = bundles.select(["slot", "lang"]).take(prefixes.value_parent_indices())
    keys = pc.binary_join_element_wise(prefixes.flatten(), parents["lang"], b"\n")
    stripe_ids = np.repeat(np.arange(len(keys)), sizes)
    words = pc.split_pattern(bundles["words"], " ")
    key_cols = parents["slot"].take(stripe_ids), keys.take(stripe_ids), words.flatten()
    return pa.table([*key_cols, n.astype(np.int64)], [*_ELEMENT_KEY, "n"])


def _merge_stripes(
    length: int, min_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum bundles that are sorted by slot. Only the last slot's sums carry over between batches."""
    carryover = []
    for bundles in batches:
        sums = _aggregate_by_key(
            pa.concat_tables([*carryover, _unpack_bundles(bundles)]),
            _ELEMENT_KEY,
            n="sum",
        )
        is_last_slot = pc.equal(sums["slot"], bundles["slot"][-1])
        carryover = [sums.filter(is_last_slot)]
        yield _finalize_stripes(sums.filter(pc.invert(is_last_slot)), length, min_count)
    yield from (_finalize_stripes(sums, length, min_count) for sums in carryover)


def _finalize_stripes(sums: pa.Table, length: int, min_count: int) -> pa.RecordBatch:
    """Build the output rows, aggregating each stripe's rare words under the empty word."""
    masked_words = pc.if_else(pc.greater_equal(sums["n"], min_count), sums["word"], b"")
    sums = _aggregate_by_key(
        sums.drop_columns("word").append_column("word", masked_words),
        _ELEMENT_KEY,
        n="sum",
    )
    _, keys, words, n = (column.combine_chunks() for column in sums.columns)
    keys = pc.split_pattern(keys, "\n", max_splits=1)
    prefixes, langs = (pc.list_element(keys, i) for i in (0, 1))
    prefix_words = pc.split_pattern(prefixes, " ")
    hash_inputs = [
        langs,
        *(pc.list_element(prefix_words, i) for i in range(length)),
        words,
    ]
    hashes = reduce(_extend_hashes, map(hashes_of, hash_inputs))
    return pa.record_batch(
        [langs, prefixes, words, n, hashes.view(np.int64)], ELEMENT_SCHEMA
    )


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each phrase hash with the hash of the next word."""
    return (hashes ^ hashes >> 29) * np.uint64(0x9E3779B97F4A7C15) + word_hashes


def _aggregate_by_key(table: pa.Table, key: list[str], **aggregations: str) -> pa.Table:
    """Group by ``key`` and aggregate the given columns, keeping their original names."""
    aggregated = table.group_by(key, use_threads=False).aggregate(
        list(aggregations.items())
    )
    agg_cols = [f"{name}_{function}" for name, function in aggregations.items()]
    return aggregated.select([*key, *agg_cols]).rename_columns([*key, *aggregations])
