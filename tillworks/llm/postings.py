"""Build the inverted index for a shard of texts, using Arrow and numpy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import slice_by_bytes

# Schema of one index row (a shard). ``lengths`` is aligned with ``doc_ids``, and ``doc_counts`` with
# ``terms``. The two binary columns hold the concatenated posting lists, each packed as the smallest
# little-endian integer type that fits: the document's index in ``doc_ids``, and the term frequency.
SHARD_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("terms", pa.list_(pa.string())),
        ("doc_counts", pa.list_(pa.int32())),
        ("places", pa.binary()),
        ("frequencies", pa.binary()),
    ]
)

# Maps each text to its list of terms. Terms must not contain spaces.
Tokenizer = Callable[[pa.Array], pa.ListArray]

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text and split it into alphanumeric tokens, preserving their order."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\pL\pN\x00-\x7f]", " "
    )
    delimited = (
        text.translate(_ASCII_NON_ALNUM_TO_SPACE)
        for text in normalized.cast("binary").to_pylist()
    )
    trimmed = pa.array([text.strip() or None for text in delimited], pa.binary()).view(
        pa.string()
    )
    return pc.ascii_split_whitespace(trimmed)


def count_terms(texts: pa.Array, tokenize: Tokenizer) -> pa.Table:
    """Return ``row``, dictionary-encoded ``term`` and ``frequency`` for each text's distinct terms."""
    tokens = tokenize(texts)
    encoded = tokens.flatten().dictionary_encode()
    row_term_keys = (
        pc.list_parent_indices(tokens).to_numpy() << 32 | encoded.indices.to_numpy()
    )
    row_term_keys, frequencies = np.unique(row_term_keys, return_counts=True)
    terms = pa.DictionaryArray.from_arrays(
        row_term_keys.astype(np.int32), encoded.dictionary
    )
    columns = [
        (row_term_keys >> 32).astype(np.int32),
        terms,
        frequencies.astype(np.int32),
    ]
    return pa.table(columns, ["row", "term", "frequency"])


def invert(
    doc_ids: np.ndarray, texts: pa.Array, tokenize: Tokenizer = tokenize
) -> pa.RecordBatch:
    """Build one index shard, clustering similar documents so that scores within a block are close."""
    chunk_counts = {
        rows.start: count_terms(texts[rows], tokenize) for rows in slice_by_bytes(texts)
    }
    doc_indices = np.concatenate(
        [offset + chunk["row"].to_numpy() for offset, chunk in chunk_counts.items()]
    )
    term_counts = pa.concat_tables(chunk_counts.values()).unify_dictionaries()
    terms = term_counts["term"].combine_chunks()
    frequencies = term_counts["frequency"].to_numpy()

    term_ids = terms.indices.to_numpy()
    lengths = np.bincount(doc_indices, frequencies, len(texts)).astype(np.int64)
    # Use a document's most frequent term as a proxy for its language.
    top_terms = np.zeros(len(texts), np.int64)
    np.maximum.at(top_terms, doc_indices, frequencies.astype(np.int64) << 32 | term_ids)
    doc_order = np.lexsort([lengths, top_terms.astype(np.int32)])
    doc_indices = np.argsort(doc_order).astype(np.int32)[doc_indices]

    posting_order = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(np.int32)
    list_values = [
        doc_ids[doc_order],
        lengths[doc_order],
        terms.dictionary,
        np.bincount(term_ids).astype(np.int32),
    ]
    columns = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in list_values
    ]
    for values in map(narrowed, (doc_indices, frequencies)):
        columns.append([values[posting_order].astype(f"<u{values.itemsize}").tobytes()])
    return pa.record_batch(columns, schema=SHARD_SCHEMA)


def count_postings(shard: pa.RecordBatch) -> int:
    """Return the total number of postings in a shard."""
    return int(shard["doc_counts"][0].values.to_numpy().sum())


def read_postings(shard: pa.RecordBatch) -> list[np.ndarray]:
    """Return zero-copy views of a shard's document indices and term frequencies.

    Integer widths are inferred from the buffer sizes and the number of postings.
    """
    n_postings = count_postings(shard)
    buffers = (shard[name][0].as_buffer() for name in ("places", "frequencies"))
    return [
        np.frombuffer(data, f"<u{len(data) // n_postings if data else 1}")
        for data in buffers
    ]


def lookup_term_ids(shard: pa.RecordBatch, vocabulary: pa.Array) -> np.ndarray:
    """Return each shard term's index in a deduplicated ``vocabulary``, or -1 if it is missing."""
    terms = shard["terms"][0].values
    # Build the hash table on the shard's terms, which stay small regardless of vocabulary size.
    shard_indices = pc.index_in(vocabulary, terms)
    term_ids = np.full(len(terms), -1, np.int32)
    term_ids[shard_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        shard_indices.is_valid()
    ).to_numpy()
    return term_ids


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Return a copy of non-negative integers, downcast to the smallest dtype that fits."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
