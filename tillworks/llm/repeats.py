"""Remove long duplicate substrings from a corpus.

Matches are found with a run-length index, which must fit in a single task. The corpus is therefore
partitioned so that identical windows (substrings of the minimum match length) are co-located:

1. Each window selects an *anchor*, a minimizer that depends only on its content. Adjacent windows
   with the same anchor form a *segment*, and all segments with the same anchor form a *bucket*.
2. A segment that is the only one in its bucket has no duplicates. Identical segments are counted
   instead of shuffled: all are marked as duplicates, and one is kept as their representative.
3. The distinct segments of each bucket are indexed together and streamed against that index.
4. A bucket too large for one index, such as the boundary of a licence text quoted by a third of the
   corpus, is repartitioned with longer anchors. This terminates because a bucket's segments are
   identical once the anchor covers the whole window.

The same algorithm finds duplicate word sequences by encoding each word as a fixed-width symbol.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillworks.llm.batches import (
    map_text_slices,
    equal_value_slices,
    slice_by_bytes,
    rebatch_by_key,
)
from tillworks.llm.columns import WHITE_SPACE, null_to_empty, unique_column_name
from tillworks.llm.joins import broadcast_if_small
from tillworks.llm.run_index import RunLengthIndex
from tillworks.llm.words import WordSplitter, hashes_of
from tillworks.session import get_shuffle_partitions
from tillworks.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    delete_scratch_tables,
)

MIN_BYTES = 400
# Size in bytes of the hash that represents a word.
WORD_WIDTH = 4
MAX_BUCKET_BYTES = 2**20
# Small buckets share an index of about this size, which fits in the CPU cache.
INDEX_BYTES = 2**18
# Maximum windows per segment, even in a text that repeats a single character.
SEGMENT_WINDOWS = 2**12
# Number of windows processed at a time when scanning a long text for anchors.
SWEEP_WINDOWS = 2**16
# Each repartitioning round shrinks the part of a window outside its anchor by this factor.
REFINEMENT = 20

# A piece is a substring of one document, which is identified by its id and text hash.
PIECE_FIELDS = [
    ("doc_id", pa.int64()),
    ("text_hash", pa.int64()),
    ("origin", pa.int32()),
]
PIECE_KEY = [name for name, _ in PIECE_FIELDS]
SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
COUNT_FIELDS = [("copies", pa.int32()), ("anchors", pa.int32())]
SEGMENT_SCHEMA = pa.schema(
    [
        *PIECE_FIELDS,
        *SPAN_FIELDS,
        ("bucket", pa.int64()),
        ("digest", pa.binary()),
        *COUNT_FIELDS,
    ]
)
EXCERPT_SCHEMA = pa.schema(
    [*PIECE_FIELDS, ("data", pa.binary()), ("bucket", pa.int64()), ("open", pa.bool_())]
)
SPAN_SCHEMA = pa.schema([*PIECE_FIELDS[:2], *SPAN_FIELDS])
REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct(SPAN_FIELDS)),
        "kept": pa.binary(),
        "n_repeated_words": pa.int64(),
    }
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``removed``, the maximal duplicate spans (``start``, exclusive ``end``), and ``kept``.

    A byte of a text's UTF-8 encoding is removed if it is part of a ``min_bytes``-byte substring
    that also occurs at another position, in the same text or another. Overlapping occurrences
    count, and every occurrence is removed. ``kept`` holds the remaining bytes, as BINARY because a
    span boundary can split a character. Duplicate rows count as duplicates, and ids may be null.

    This rule misses passages made of short words and passages that differ in whitespace. If
    ``min_words`` is set, ``n_repeated_words`` counts the words in any sequence of that length that
    also occurs at another position. These words are reported but not removed. Words are split on
    ASCII whitespace and compared by their 32-bit hashes.
    """
    if min_bytes < 1 or max_bucket_bytes > MAX_BUCKET_BYTES:
        raise ValueError(
            f"min_bytes must be positive, max_bucket_bytes at most {MAX_BUCKET_BYTES}"
        )
    data = null_to_empty("text").cast("binary")
    doc_key = [F.coalesce("doc_id", F.lit(0)).cast("bigint"), F.xxhash64("text")]

    def find_spans(symbols: Column, width: int, window: int) -> DataFrame:
        pieces = docs.select(*doc_key, F.lit(0), symbols).toDF(*PIECE_KEY, "data")
        pieces = pieces if width == 1 else materialize(pieces)
        spans = reduce(
            DataFrame.union, _repeated_spans(pieces, width, window, max_bucket_bytes)
        )
        return spans.withColumn("width", F.lit(width))

    spans = materialize_with_cleanup(find_spans, data, 1, min_bytes)
    if min_words:
        words = map_text_slices(_word_symbols, data, "BINARY")
        spans = spans.union(
            materialize_with_cleanup(find_spans, words, WORD_WIDTH, min_words)
        )

    temp_col = unique_column_name(docs, "found")
    packed_span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    spans_by_doc = spans.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.when(F.col("width") == 1, packed_span)).alias("bytes"),
        F.collect_set(F.when(F.col("width") == WORD_WIDTH, packed_span)).alias("words"),
    )
    spans_by_doc = broadcast_if_small(
        spans_by_doc.select(F.struct("*").alias(temp_col))
    )
    join_condition = [
        doc_key[0] == F.col(f"{temp_col}.doc_id"),
        doc_key[1] == F.col(f"{temp_col}.text_hash"),
    ]
    remove_udf = F.arrow_udf(
        _remove_spans_in_batches, from_arrow_type(REMOVAL_RESULT_TYPE)
    )
    output_cols = (
        REMOVAL_RESULT_TYPE.names if min_words else REMOVAL_RESULT_TYPE.names[:-1]
    )
    return (
        docs.join(spans_by_doc, join_condition, "left")
        .withColumn(
            temp_col,
            remove_udf(data, F.col(f"{temp_col}.bytes"), F.col(f"{temp_col}.words")),
        )
        .withColumns({name: F.col(temp_col)[name] for name in output_cols})
        .drop(temp_col)
    )


def _repeated_spans(
    pieces: DataFrame, width: int, window: int, max_bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield materialized span tables that cover all duplicate windows, measured in symbols."""
    anchor = max(window // (3 * width), min(window, 8))
    while True:
        segments = _shared_segments(pieces, width, window, anchor)
        distinct_segments = materialize(
            segments.dropna()
            .groupBy("bucket", "digest")
            .agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct(*PIECE_KEY, "start", "end")).alias("at"),
            )
        )
        duplicate_digests = broadcast_if_small(
            distinct_segments.where("copies > 1").select("digest")
        )
        duplicates = segments.join(duplicate_digests, "digest", "left_semi")
        yield materialize(
            duplicates.unionByName(segments.where("digest IS NULL")).select(
                *SPAN_SCHEMA.names
            )
        )

        # Once the anchor is the whole window, only a hash collision can leave a bucket unresolved.
        is_oversized = (F.col("n_symbols") * width > max_bucket_bytes) & F.lit(
            anchor < window
        )
        unresolved = _unresolved_segments(distinct_segments, is_oversized)
        excerpts = _fetch(pieces, width, unresolved.where("NOT crowded"))
        yield materialize(_matches(excerpts, width, window))
        is_done = unresolved.where("crowded").isEmpty()
        if not is_done:
            pieces = _fetch(pieces, width, unresolved.where("crowded")).select(
                *PIECE_KEY, "data"
            )
            pieces = materialize(pieces)
        delete_scratch_tables(segments, distinct_segments, unresolved)
        if is_done:
            return
        anchor = window - (window - anchor) // REFINEMENT


def _shared_segments(
    pieces: DataFrame, width: int, window: int, anchor: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, plus duplicate spans already found."""
    extract = partial(_extract_segments, width, window, anchor)
    segments = materialize(
        pieces.mapInArrow(extract, from_arrow_schema(SEGMENT_SCHEMA))
    )
    shared_buckets = (
        segments.groupBy("bucket")
        .agg(F.sum("anchors").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    candidates = segments.join(
        broadcast_if_small(shared_buckets), "bucket", "left_semi"
    )
    candidates = materialize(candidates.unionByName(segments.where("digest IS NULL")))
    delete_scratch_tables(segments)
    return candidates


def _unresolved_segments(
    distinct_segments: DataFrame, is_oversized: Column
) -> DataFrame:
    """Return the distinct segments of buckets in which some segment has no exact duplicate."""
    buckets = (
        distinct_segments.groupBy("bucket")
        .agg(
            F.sum(F.col("at.end") - F.col("at.start") + 1).alias("n_symbols"),
            F.min("copies").alias("fewest"),
        )
        .where("fewest = 1")
        .select("bucket", is_oversized.alias("crowded"))
    )
    unresolved = distinct_segments.join(broadcast_if_small(buckets), "bucket")
    return materialize(
        unresolved.select("at.*", "bucket", "crowded", F.expr("copies = 1 AS open"))
    )


def _fetch(pieces: DataFrame, width: int, segments: DataFrame) -> DataFrame:
    requested_spans = F.collect_list(F.struct("start", "end", "bucket", "open")).alias(
        "wanted"
    )
    requests = broadcast_if_small(segments.groupBy(*PIECE_KEY).agg(requested_spans))
    joined = pieces.join(requests, PIECE_KEY)
    return joined.mapInArrow(
        partial(_extract_excerpts, width), from_arrow_schema(EXCERPT_SCHEMA)
    )


def _matches(excerpts: DataFrame, width: int, window: int) -> DataFrame:
    # Indexing is expensive per byte, so small partitions must not be coalesced.
    by_bucket = excerpts.repartition(
        get_shuffle_partitions(excerpts.sparkSession), "bucket"
    )
    by_bucket = by_bucket.dropDuplicates(["bucket", *PIECE_KEY]).sortWithinPartitions(
        "bucket"
    )
    return by_bucket.mapInArrow(
        partial(_match_buckets, width, window), from_arrow_schema(SPAN_SCHEMA)
    )


def iter_segments(
    data: bytes, window: int, anchor: int, width: int = 1
) -> Iterator[list[int]]:
    """Yield the start, end, bucket and anchor occurrence count of each segment."""
    segment = None
    for offset in range(0, len(data) // width - window + 1, SWEEP_WINDOWS):
        chunk = data[offset * width : (offset + SWEEP_WINDOWS + window - 1) * width]
        anchor_starts = _pick_anchors(chunk, width, window, anchor)
        for run in equal_value_slices(anchor_starts):
            start = offset + run.start
            anchor_start = offset + int(anchor_starts[run.start])
            end = offset + run.stop + window - 1
            bucket = (
                xxhash.xxh3_64_intdigest(
                    data[anchor_start * width : (anchor_start + anchor) * width]
                )
                >> 1
            )
            if (
                segment
                and segment[2] == bucket
                and start - segment[0] < SEGMENT_WINDOWS
            ):
                segment[1], segment[3] = end, segment[3] + 1
                continue
            if segment:
                yield segment
            segment = [start, end, bucket, 1]
    if segment:
        yield segment


def _pick_anchors(data: bytes, width: int, window: int, anchor: int) -> np.ndarray:
    """Return each window's minimizer position: its leftmost anchor with the lowest prefix hash."""
    n_anchors = len(data) // width - anchor + 1
    anchors_per_window = window - anchor + 1
    prefixes = np.ndarray(n_anchors, "<u8", data + bytes(8), strides=(width,))
    # Shifting the multiplier discards the bytes past the end of an anchor shorter than 8 bytes.
    keys = prefixes * np.uint64(
        (0x9E3779B97F4A7C15 << 8 * max(8 - anchor * width, 0)) % 2**64
    )
    keys.view("<u4")[::2] = np.arange(n_anchors, dtype=np.uint32)
    n_covered = 1
    while n_covered < anchors_per_window:
        step = min(n_covered, anchors_per_window - n_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered += step
    return keys.astype(np.uint32)


def _word_symbols(texts: pa.Array) -> pa.Array:
    words = WordSplitter(WHITE_SPACE, lower_case=False)(texts)
    symbols = hashes_of(words.vocabulary).astype(f"<u{WORD_WIDTH}")[words.numbers]
    return pa.array([text.tobytes() for text in np.split(symbols, words.offsets[1:-1])])


def _extract_segments(
    width: int, window: int, anchor: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct segments with counts, plus duplicate spans with a null digest."""
    for pieces in _iter_row_chunks(batches):
        segments_by_digest, duplicate_rows = {}, []
        for *key, origin, data in pieces:
            duplicate_spans = []
            for start, end, bucket, n_anchors in iter_segments(
                data, window, anchor, width
            ):
                digest = sha256(data[start * width : end * width]).digest()[:16]
                span = origin + start, origin + end
                if existing := segments_by_digest.get(digest):
                    existing[-2:] = existing[-2] + 1, existing[-1] + n_anchors
                    duplicate_spans.append(span)
                else:
                    segments_by_digest[digest] = [
                        *key,
                        origin,
                        *span,
                        bucket,
                        digest,
                        1,
                        n_anchors,
                    ]
            duplicate_rows += [
                (*key, origin, *run, None, None, None, None)
                for run in _merge_spans(duplicate_spans)
            ]
        yield _to_record_batch(
            [*map(tuple, segments_by_digest.values()), *duplicate_rows], SEGMENT_SCHEMA
        )


def _extract_excerpts(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_keys = set()
    for pieces in _iter_row_chunks(batches):
        # Duplicate rows share a join key and receive the same requests, so deduplicate by key.
        new_pieces = {
            piece[:-2]: piece for piece in pieces if piece[:-2] not in seen_keys
        }
        seen_keys.update(new_pieces)
        rows = [
            (
                *key,
                start,
                data[(start - origin) * width : (end - origin) * width],
                bucket,
                is_unresolved,
            )
            for *key, origin, data, requested_spans in new_pieces.values()
            for start, end, bucket, is_unresolved in map(dict.values, requested_spans)
        ]
        yield _to_record_batch(rows, EXCERPT_SCHEMA)


def _match_buckets(
    width: int, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "bucket"):
        buckets, texts = table["bucket"].to_numpy(), table["data"].to_pylist()
        offsets = np.cumsum([0, *(len(text) // width + 1 for text in texts)])
        for rows in equal_value_slices(
            offsets[np.searchsorted(buckets, buckets)] // INDEX_BYTES
        ):
            index, excerpts = RunLengthIndex(texts[rows], width), table[rows]
            is_duplicate = (
                index.matching_statistics(np.flatnonzero(excerpts["open"])) >= window
            )
            boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
            first = boundaries[::2]
            last = boundaries[1::2] - 1
            excerpt_indices = np.searchsorted(index.starts, first, "right") - 1
            doc_id, text_hash, origin = (
                excerpts[name].to_numpy()[excerpt_indices] for name in PIECE_KEY
            )
            shift = origin - index.starts[excerpt_indices]
            columns = [doc_id, text_hash, first + shift, last + shift + window]
            yield pa.record_batch(columns, schema=SPAN_SCHEMA)


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        for rows in slice_by_bytes(columns[0]):
            results = map(
                _remove_spans, *(column[rows].to_pylist() for column in columns)
            )
            yield pa.array(list(results), REMOVAL_RESULT_TYPE)


def _remove_spans(
    data: bytes, byte_spans: list[int] | None, word_spans: list[int] | None
) -> tuple:
    merged_byte_spans, merged_word_spans = (
        _merge_spans(divmod(span, 2**32) for span in sorted(spans or ()))
        for spans in (byte_spans, word_spans)
    )
    boundaries = [0, *chain.from_iterable(merged_byte_spans), len(data)]
    remaining = b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        merged_byte_spans,
        remaining,
        sum(end - start for start, end in merged_word_spans),
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterable[tuple]]:
    for batch in batches:
        for rows in slice_by_bytes(batch["data"]):
            yield zip(*(column[rows].to_pylist() for column in batch.columns))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
