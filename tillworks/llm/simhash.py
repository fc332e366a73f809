"""Near-duplicate detection using SimHash fingerprints.

See Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002.
"""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import map_texts
from tillworks.llm.columns import unique_column_name
from tillworks.llm.joins import broadcast_if_small
from tillworks.llm.popcount_grid import find_spanning_edges
from tillworks.operators.components import connected_components
from tillworks.operators.lookup import lookup
from tillworks.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a BIGINT.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` words forms a
    single shingle. A null text or one without words yields 0.
    """
    return map_texts(
        partial(_compute_simhash, shingle_words), text.cast("binary"), "BIGINT"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Duplicate rows are preserved.
    ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return lookup(
        fingerprints,
        _group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    ).select("row.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the smallest id, with all its columns."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _group_representatives(fingerprints, max_distance)
    row_counts = (
        lookup(fingerprints, representatives, ["fingerprint"])
        .groupBy("row", "leader")
        .count()
    )
    is_representative = F.col("row") == F.col("leader")
    decision_col = unique_column_name(docs, "verdict")
    # Most rows are kept and occur only once, so only the duplicates need to be joined back.
    duplicates = row_counts.filter(~is_representative | (F.col("count") > 1))
    duplicates = broadcast_if_small(
        duplicates.select(
            F.struct("row", is_representative.alias("stays")).alias(decision_col)
        )
    )
    join_condition = _row_key() == F.col(f"{decision_col}.row")
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    repeated_keys = duplicates.filter(f"{decision_col}.stays")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_keys, join_condition)
        .dropDuplicates([decision_col])
        .drop(decision_col)
    )


def _row_key() -> Column:
    """Return a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint(F.col("text"), shingle_words)
    return materialize(
        docs.select(_row_key().alias("row"), simhash.alias("fingerprint"))
    )


def _group_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to the smallest row key in its group.

    Identical fingerprints are deduplicated before the similarity join.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    edges = find_spanning_edges(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(distinct.join(components, "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = lookup(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)
