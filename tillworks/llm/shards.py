"""Run a generic top-k search over a document-partitioned inverted index.

Each task indexes the texts it reads, so no text is shuffled. Every shard is searched with global
corpus statistics, so merging the per-shard top k gives the exact global top k. Queries are stored
in size-bounded blocks, and each task reads one block and a few shards directly from their files:
neither side is broadcast, shuffled per block or collected to the driver. Shards are searched in
waves of increasing size, each using the k-th best scores so far as pruning thresholds, so later
shards skip most documents and return few results.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.llm.batches import MAX_BATCH_BYTES, release_idle_memory, slice_by_bytes
from tillworks.llm.matches import (
    NO_MATCHES,
    Matches,
    top_k_matches,
    update_score_thresholds,
)
from tillworks.llm.postings import (
    SHARD_SCHEMA,
    Tokenizer,
    count_postings,
    count_terms,
    invert,
    narrowed,
)
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import top_k
from tillworks.session import settings_applied
from tillworks.sources.workspace import (
    materialize,
    materialize_with_metrics,
    delete_scratch_tables,
)

# Bytes of text indexed per shard. A shard is a single row, so it must stay small.
SHARD_BYTES = 12 * 2**20
# Target size of a query block. Only a single oversized query can make a block much larger.
BLOCK_BYTES = 128 * 2**20
# Blocks are stored as pieces with terms already dictionary-encoded, as every reader needs the ids.
PIECE_BYTES = 8 * 2**20
# Number of index files in the first wave, and the growth factor for each subsequent wave.
WAVE_GROWTH = 8
# In large waves, each task reads more files per block, as long as every core has enough tasks.
FILES_PER_TASK = 2
MAX_FILES_PER_TASK = 16
TASKS_PER_CORE = 8
# Each query evaluation has a fixed overhead, so tasks search shards in groups up to these sizes.
GROUP_POSTINGS, GROUP_DOCS = 7_000_000, 2**20

# Parquet options for shards and query pieces. By default, a whole file of such large rows becomes
# one page per column, and a reader holds several copies of each page, some of them off-heap.
PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    # Otherwise the writer retains each row group's min and max values, and therefore every row.
    "parquet.column.statistics.enabled": "false",
}

# Read each file as one partition, and transfer shards one at a time.
SEARCH_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(2**36),
    "spark.sql.files.openCostInBytes": str(2**36),
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    # Vectored reads leave an off-heap buffer allocated on every thread that has performed one.
    "parquet.hadoop.vectored.io.enabled": "false",
    MAX_BATCH_BYTES: str(2**21),
}


class QueryBlock(NamedTuple):
    """Queries encoded as term ids into ``vocabulary``, with document frequencies in ``holders``.

    Each query has its distinct ``terms``, their query term frequencies in ``repeats``, and the
    minimum score for a match in ``floors``. Document frequencies cover the whole corpus.
    """

    vocabulary: pa.Array
    holders: np.ndarray
    ids: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    floors: np.ndarray


# Returns the ids and scores of the top documents in a group of shards for each query in a block.
Searcher = Callable[
    [list[pa.RecordBatch], QueryBlock], Iterable[tuple[np.ndarray, np.ndarray]]
]


def build_shards(
    docs: DataFrame, tokenize: Tokenizer, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build an inverted index of the rows with a non-null id, one row per shard."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    index_partition = partial(_invert_batches, tokenize, shard_bytes)
    return texts.where("doc_id IS NOT NULL").mapInArrow(
        index_partition, from_arrow_schema(SHARD_SCHEMA)
    )


def store(df: DataFrame, input_bytes: int = SHARD_BYTES) -> DataFrame:
    """Materialize shards or query pieces so that they are built, written and read one at a time.

    Each is built from about ``input_bytes`` of input. To persist an index, write it with
    ``PARQUET_OPTIONS``.
    """
    with settings_applied(
        df.sparkSession, PARQUET_OPTIONS | {MAX_BATCH_BYTES: str(input_bytes)}
    ):
        return materialize(df)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the token count of every indexed document as ``length``."""
    return index.select(F.explode("lengths").alias("length"))


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    tokenize: Tokenizer,
    searcher: Searcher,
    score_type: str,
    k: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``index`` is read from its files. ``queries`` must have ``text`` and a non-null BIGINT
    ``query_id``; rows with the same id are combined into one query. Ranks start at 1, and ties are
    broken by smallest document id.
    """
    spark = index.sparkSession
    files = sorted(index.inputFiles())
    if not files:
        raise ValueError("the index has to be stored as Parquet before it is searched")
    queries, metrics = materialize_with_metrics(
        _with_term_statistics(queries, index, tokenize),
        n_bytes=F.sum(F.octet_length("terms") + 12 * F.size("holders") + 32),
    )
    min_blocks = ceil((metrics["n_bytes"] or 0) / block_bytes)
    match_schema = f"query_id BIGINT, doc_id BIGINT, score {score_type}"
    results = materialize(_best(spark.createDataFrame([], match_schema).limit(0), k))
    n_files = WAVE_GROWTH
    while files:
        wave_files = files[:n_files]
        files = files[n_files:]
        n_files = n_files * WAVE_GROWTH
        n_cores = spark.sparkContext.defaultParallelism
        files_per_task = min(
            len(wave_files) * min_blocks // (TASKS_PER_CORE * n_cores),
            MAX_FILES_PER_TASK,
        )
        n_groups = ceil(len(wave_files) / max(files_per_task, FILES_PER_TASK))
        thresholds = results.where(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        # When a wave has few shards, use smaller query blocks to keep all cores busy.
        n_blocks = max(min_blocks, ceil(n_cores / n_groups))
        blocks = queries.join(thresholds, "query_id", "left").repartition(n_blocks)
        blocks = store(
            blocks.mapInArrow(_serialize_query_batches, "piece BINARY"), PIECE_BYTES
        )
        with settings_applied(spark, SEARCH_SETTINGS):
            wave_shards = (
                spark.read.schema(index.schema).parquet(*wave_files).coalesce(n_groups)
            )
            matches = _build_tiles(blocks, wave_shards).mapInArrow(
                partial(_search_tile, searcher, k), match_schema
            )
            previous_results, results = results, materialize(
                _best(matches.union(results.drop("rank")), k)
            )
        delete_scratch_tables(blocks, previous_results)
    delete_scratch_tables(queries)
    return results


def _with_term_statistics(
    queries: DataFrame, index: DataFrame, tokenize: Tokenizer
) -> DataFrame:
    """Return each query's indexed ``terms``, space-joined, with their frequencies.

    ``repeats`` holds the query term frequencies and ``holders`` the document frequencies.
    """
    doc_freqs = (
        index.select(F.inline(F.arrays_zip("terms", "doc_counts")))
        .groupBy(F.col("terms").alias("term"))
        .agg(F.sum("doc_counts").alias("holders"))
    )
    terms = queries.select(
        "query_id", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(
        partial(_tokenize_queries, tokenize),
        "query_id BIGINT, term STRING, repeats INT",
    )
    return (
        lookup(terms, doc_freqs, ["term"])
        .repartition("query_id")
        .groupBy("query_id", "term", "holders")
        .agg(F.sum("repeats").cast("int").alias("repeats"))
        .groupBy("query_id")
        .agg(F.collect_list(F.struct("term", "repeats", "holders")).alias("asked"))
        .select(
            "query_id",
            F.array_join("asked.term", " ").alias("terms"),
            "asked.repeats",
            "asked.holders",
        )
    )


def _build_tiles(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """Build one partition (tile) per pair of input partitions: ``queries`` first, then ``shard``.

    Every input partition is prefixed with a null sentinel row, and data rows join only to the other
    side's sentinel. Each task therefore receives each of its queries and shards exactly once.
    """

    def prepend_sentinel(df: DataFrame, name: str) -> DataFrame:
        # The low 33 bits of this id are the row number within the partition.
        is_first = F.monotonically_increasing_id() % 2**33 == 0
        df = df.select(F.struct("*").alias(name), is_first.alias("is_first"))
        values = F.when(F.col("is_first"), F.array(F.lit(None), name)).otherwise(
            F.array(name)
        )
        return df.select(F.explode(values).alias(name))

    has_one_sentinel = F.col("shard").isNull() != F.col("queries").isNull()
    blocks = prepend_sentinel(blocks, "queries").hint("shuffle_replicate_nl")
    return prepend_sentinel(shards, "shard").join(blocks, has_one_sentinel)


def _best(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k(matches, ["query_id"], [F.desc("score"), "doc_id"], k, "rank")
    return ranked.select("query_id", "rank", "doc_id", "score")


def _invert_batches(
    tokenize: Tokenizer, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in (
            batch.slice(offset, GROUP_DOCS)
            for offset in range(0, len(batch), GROUP_DOCS)
        ):
            for rows in slice_by_bytes(docs["text"], shard_bytes):
                yield invert(
                    docs["doc_id"][rows].to_numpy(), docs["text"][rows], tokenize
                )
    release_idle_memory()


def _tokenize_queries(
    tokenize: Tokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            term_counts = count_terms(batch["text"][rows], tokenize)
            row_indices, terms, term_freqs = (
                column.combine_chunks() for column in term_counts.columns
            )
            columns = [
                batch["query_id"][rows].take(row_indices),
                terms.dictionary_decode(),
                term_freqs,
            ]
            yield pa.record_batch(columns, ["query_id", "term", "repeats"])


def _serialize_query_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each query batch to one binary value: a one-row Arrow stream of list columns."""
    for ids, texts, term_freqs, doc_freq_lists, thresholds in (
        batch.columns for batch in batches
    ):
        terms = pc.split_pattern(texts, " ").flatten().dictionary_encode()
        doc_freqs = np.zeros(len(terms.dictionary), np.int64)
        doc_freqs[terms.indices.to_numpy()] = doc_freq_lists.flatten().to_numpy()
        arrays = {
            "vocabulary": terms.dictionary,
            "holders": doc_freqs,
            "terms": terms.indices,
        }
        arrays |= {
            "repeats": term_freqs.flatten(),
            "sizes": term_freqs.value_lengths(),
            "ids": ids,
        }
        arrays["floors"] = thresholds.fill_null(0)
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in arrays.values()
        ]
        row = pa.table(columns, list(arrays))
        with pa.ipc.new_stream(sink := pa.BufferOutputStream(), row.schema) as stream:
            stream.write(row)
        yield pa.record_batch({"piece": [sink.getvalue().to_pybytes()]})


def _search_tile(
    searcher: Searcher, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's top matches, pruning each shard group with the k-th best scores so far."""
    (block, shard_batches), top_matches = _read_query_block(batches), NO_MATCHES
    release_idle_memory()
    for shards in _groups(shard_batches):
        if block:
            doc_ids, scores = zip(*searcher(shards, block))
            query_indices = np.arange(len(block.ids)).repeat(list(map(len, doc_ids)))
            matches = Matches(
                query_indices, np.concatenate(doc_ids), np.concatenate(scores)
            )
            top_matches = top_k_matches([top_matches, matches], k)
            update_score_thresholds(block.floors, top_matches, k)
        shards.clear()
        release_idle_memory()
    if len(top_matches.owners):
        columns = [
            block.ids[top_matches.owners],
            top_matches.doc_ids,
            top_matches.scores,
        ]
        yield pa.record_batch(columns, ["query_id", "doc_id", "score"])


def _read_query_block(
    batches: Iterator[pa.RecordBatch],
) -> tuple[QueryBlock | None, Iterable[pa.RecordBatch]]:
    """Return the queries at the start of a tile, if any, and the remaining shard batches."""
    pieces, shard_batches = [], ()
    for batch in batches:
        packed = batch["queries"].drop_null().field("piece")
        pieces += map(_deserialize_query_batch, packed.to_pylist())
        if len(packed) < len(batch):
            # Unlike the list, its iterator releases the batch once it is consumed.
            shard_batches = chain(iter([batch[len(packed) :]]), batches)
            break
    if not pieces:
        return None, shard_batches
    merged_vocab = pa.concat_arrays(
        [piece.vocabulary for piece in pieces]
    ).dictionary_encode()
    vocab_ends = np.cumsum([len(piece.vocabulary) for piece in pieces])
    doc_freqs = np.zeros(len(merged_vocab.dictionary), np.int64)
    for piece, term_id_map in zip(
        pieces, np.split(merged_vocab.indices.to_numpy(), vocab_ends)
    ):
        doc_freqs[term_id_map] = piece.holders
        for terms in piece.terms:
            terms[:] = term_id_map.take(terms)
    _, _, ids, terms, term_freqs, thresholds = zip(*pieces)
    query_fields = (
        np.concatenate(ids),
        [*chain(*terms)],
        [*chain(*term_freqs)],
        np.concatenate(thresholds),
    )
    return QueryBlock(merged_vocab.dictionary, doc_freqs, *query_fields), shard_batches


def _deserialize_query_batch(packed: bytes) -> QueryBlock:
    """Deserialize a query piece, copying the data so that the source buffer can be freed."""
    row = pa.ipc.open_stream(packed).read_next_batch()
    doc_freqs, ids, terms, term_freqs, sizes, thresholds = (
        row[name].values.to_numpy().copy()
        for name in ("holders", "ids", "terms", "repeats", "sizes", "floors")
    )
    per_query_arrays = (
        np.split(values, sizes.cumsum()[:-1])
        for values in (terms, narrowed(term_freqs))
    )
    return QueryBlock(
        pa.concat_arrays([row["vocabulary"].values]),
        doc_freqs,
        ids,
        *per_query_arrays,
        thresholds,
    )


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, group_size = [], np.zeros(2, np.int64)
    for shard in chain.from_iterable(map(_iter_shards, batches)):
        shard_size = count_postings(shard), len(shard["doc_ids"][0])
        if group and (group_size + shard_size > (GROUP_POSTINGS, GROUP_DOCS)).any():
            yield group
            group, group_size = [], np.zeros_like(group_size)
        group.append(shard)
        group_size += shard_size
        del shard
    if group:
        yield group


def _iter_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch["shard"].null_count:
        raise RuntimeError("a query reached its task after a shard")
    for i in range(len(batch)):
        yield pa.RecordBatch.from_struct_array(batch["shard"][i : i + 1])
