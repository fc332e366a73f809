"""Sample sources to match target weights, and distribute the mix across shuffled shards.

Each source is treated as a stream of words: its documents in a seeded random order, repeated per
epoch and truncated at its target. The stream is split into blocks, and the block count is the
source's exact quota. A binary tree over the shards splits all quotas with multivariate
hypergeometric draws, which is equivalent to a global shuffle of all blocks. Each shard follows its
own path from the root, takes its own range of each source's permuted blocks and shuffles them, so
shards are computed independently.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.columns import null_to_empty, unique_column_name, word_count
from tillworks.llm.joins import broadcast_if_small
from tillworks.llm.splitting_tree import shard_blocks
from tillworks.operators.lookup import lookup
from tillworks.operators.sequencing import Sequencer, running_count, running_sum
from tillworks.session import get_shuffle_partitions
from tillworks.sources.workspace import materialize, materialize_with_metrics

BLOCK_WORDS = 2048
SHARD_WORDS = 2**21
# The quota array is sent to every task, so its size is capped. Above this many sources, adjacent
# sources share a quota, whose permutation still assigns each source exactly its own blocks.
MAX_QUOTAS = 2**14
# Chunk size for generating the copy indices of a duplicated row.
COPIES_AT_ONCE = 2**16

Weights = Mapping[str | None, float] | Callable[[Column], Column]

_ROW_KEY = ["doc_id", "row_hash", "copy"]


class MixPlan(NamedTuple):
    """Sampling plan for a source mix.

    ``documents`` has one row per corpus row, keyed by ``doc_id``, ``row_hash`` and ``copy`` (its
    index among ``copies`` identical rows). It also holds ``source`` and the word counts ``size``,
    ``source_size`` and ``target``. ``pieces`` lists the sampled spans: ``n_words`` words of a row
    starting at ``first_word`` in one ``epoch``, assigned to the block at ``position`` in ``shard``.
    ``offset`` orders the pieces within a block.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each row's id, source, sizes and words sampled across all epochs (``taken``)."""
        totals = self.pieces.groupBy(_ROW_KEY).agg(F.sum("n_words").alias("taken"))
        rows = lookup(self.documents, totals, _ROW_KEY, "left").fillna({"taken": 0})
        return rows.select("doc_id", "source", "size", "source_size", "target", "taken")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight (default 0) or a function of the source's
    zero-based index in code point order. Null is a separate source and sorts last. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other sources. Every
    source meets its target word count exactly.

    Null and empty texts have no words and are never sampled. Every row counts as a document,
    including duplicates and rows with a null id. The plan is deterministic given the rows and seed.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume cannot be negative, and max_epochs must be positive")
    spark = docs.sparkSession
    size = word_count(null_to_empty("text")).alias("size")
    rows = docs.select("doc_id", _row_hash(docs).alias("row_hash"), "source", size)
    rows = materialize(rows.groupBy(rows.columns).agg(F.count("*").alias("copies")))
    sources, n_sources = _compute_source_targets(rows, weights, volume, max_epochs)
    sources, quotas, n_words = _assign_quotas(
        sources, ceil(n_sources / MAX_QUOTAS) or 1, block_words
    )
    documents = lookup(_explode_copies(rows), broadcast_if_small(sources), ["source"])

    n_shards = max(1, ceil(n_words / shard_words))
    shards = spark.range(
        n_shards, numPartitions=min(n_shards, get_shuffle_partitions(spark))
    )
    assignments = shards.mapInArrow(
        partial(_assign_blocks_to_shards, quotas, n_shards, seed),
        "quota BIGINT, block BIGINT, shard BIGINT, position BIGINT",
    )
    pieces = _pieces(documents, ceil(max_epochs), block_words, seed)
    pieces = pieces.join(assignments, ["quota", "block"]).drop("quota", "block")
    return MixPlan(documents.drop("wanted", "number", "quota", "first_block"), pieces)


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the sampled rows of ``docs`` with their ``shard`` and zero-based ``position`` in it.

    Rows are never split. A row appears once per epoch that samples its middle word, in the block
    containing that word, so each source ends up within half a document of its target.
    """
    placement_col = unique_column_name(docs, "place")
    key_col = unique_column_name(docs, "key")
    has_midpoint = F.expr("size DIV 2 - first_word").between(0, F.col("n_words") - 1)
    row_key = F.struct("doc_id", "row_hash").alias(key_col)
    placements = mix.pieces.filter(has_midpoint)
    placements = placements.select(
        row_key, F.struct("shard", "position", "offset").alias(placement_col)
    )

    rows = docs.withColumn(
        key_col, F.struct("doc_id", _row_hash(docs).alias("row_hash"))
    )
    duplicate_keys = broadcast_if_small(
        mix.documents.filter("copies > 1 AND copy = 0").select(row_key)
    )
    if not duplicate_keys.isEmpty():
        deduplicated = rows.join(duplicate_keys, key_col, "left_semi").dropDuplicates(
            [key_col]
        )
        rows = rows.join(duplicate_keys, key_col, "left_anti").unionByName(deduplicated)
    shard_window = Window.partitionBy("shard").orderBy(placement_col)
    sharded = rows.join(broadcast_if_small(placements), key_col).withColumn(
        "shard", F.col(placement_col)["shard"]
    )
    position = F.row_number().over(shard_window).cast("bigint") - 1
    return sharded.drop(key_col).withColumn("position", position).drop(placement_col)


def _row_hash(docs: DataFrame) -> Column:
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    return F.xxhash64(
        *(c.cast("string") for c in columns), *(c.isNull() for c in columns)
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Explode to one row per ``copy``, repartitioning duplicates in chunks first to avoid skew."""
    chunk_starts = F.expr(f"explode(sequence(0, copies - 1, {COPIES_AT_ONCE}))")
    copy_indices = F.expr(
        f"explode(sequence(copy, least(copy + {COPIES_AT_ONCE}, copies) - 1))"
    )
    duplicate_rows = (
        rows.filter("copies > 1")
        .withColumn("copy", chunk_starts)
        .repartition("row_hash", "copy")
    )
    unique_rows = rows.filter("copies = 1").withColumn("copy", F.lit(0))
    return unique_rows.union(duplicate_rows.withColumn("copy", copy_indices))


def _compute_source_targets(
    rows: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> tuple[DataFrame, int]:
    """Return the per-source targets and the number of sources.

    Each source has ``number``, ``source_size``, ``target`` and ``wanted``, the integer word count
    to sample.

    Sources reach their caps in order of size / weight. For each source, assume that all earlier
    ones are capped and allocate the remaining words by weight. The maximum words per unit of weight
    over these candidates is the rate that the uncapped sources actually receive.
    """
    totals = rows.groupBy("source").agg(F.expr("sum(size * copies) AS source_size"))
    totals, corpus_metrics = materialize_with_metrics(
        totals.withColumn("is_null", F.col("source").isNull()),
        n_sources=F.count("*"),
        n_words=F.sum("source_size"),
    )

    def add_running_aggregates(
        sources: DataFrame, order_by: list[str], **scans
    ) -> DataFrame:
        return Sequencer(sources, [], order_by, corpus_metrics["n_sources"]).scan(
            sources, scans
        )

    numbered = add_running_aggregates(
        totals, ["is_null", "source"], number=running_count()
    )
    sources, weight_metrics = materialize_with_metrics(
        _with_weights(numbered.withColumn("number", F.col("number") - 1), weights),
        n_words=F.sum(F.when(F.col("weight") > 0, F.col("source_size"))),
        lightest=F.min("weight"),
    )
    if (weight_metrics["lightest"] or 0) < 0:
        raise ValueError("weights cannot be negative")
    uncapped = add_running_aggregates(
        sources.filter("weight > 0").withColumn(
            "scarcity", F.expr("-source_size / weight")
        ),
        ["scarcity", "number"],
        free_words=running_sum("source_size"),
        free_weight=running_sum("weight"),
    )
    capped_words = max_epochs * ((weight_metrics["n_words"] or 0) - F.col("free_words"))
    words_per_weight = (
        volume * (corpus_metrics["n_words"] or 0) - capped_words
    ) / F.col("free_weight")
    cap = max_epochs * F.col("source_size")
    target = F.least(
        (uncapped.agg(F.max(words_per_weight)).first()[0] or 0) * F.col("weight"), cap
    )
    rounded_target = F.least(F.rint(target).cast("bigint"), F.floor(cap))
    columns = [
        "source",
        "number",
        "source_size",
        target.alias("target"),
        rounded_target.alias("wanted"),
    ]
    return sources.select(columns), corpus_metrics["n_sources"]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        sources = sources.withColumn("weight", weights(F.col("number")).cast("double"))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_rows = sources.sparkSession.createDataFrame(
            weight_rows, "source STRING, weight DOUBLE"
        )
        sources = lookup(sources, weight_rows, ["source"], "left")
    return sources.fillna({"weight": 0})


def _assign_quotas(
    sources: DataFrame, sources_per_quota: int, block_words: int
) -> tuple[DataFrame, np.ndarray, int]:
    """Return sources with ``quota`` and ``first_block``, the blocks per quota, and total words."""
    n_blocks = F.expr(f"(wanted + {block_words - 1}) DIV {block_words}")
    first_block = (
        F.sum(n_blocks).over(Window.partitionBy("quota").orderBy("number")) - n_blocks
    )
    sources = sources.withColumn("quota", F.expr(f"number DIV {sources_per_quota}"))
    totals = sources.groupBy("quota").agg(F.sum(n_blocks), F.sum("wanted")).toArrow()
    _, quotas, word_counts = (
        column.to_numpy() for column in totals.sort_by("quota").columns
    )
    return (
        sources.withColumn("first_block", first_block),
        quotas,
        int(word_counts.sum()),
    )


def _assign_blocks_to_shards(
    quotas: np.ndarray, n_shards: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            quota, block = shard_blocks(quotas, n_shards, shard, seed)
            columns = [quota, block, np.full(len(block), shard), np.arange(len(block))]
            yield pa.record_batch(columns, ["quota", "block", "shard", "position"])


def _pieces(
    documents: DataFrame, n_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split each document's span of its source's word stream at block boundaries."""
    start = F.col("epoch") * F.col("source_size") + F.col("words_before")
    stop = F.least(start + F.col("size"), "wanted")
    blocks = F.expr(f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})")
    piece_start = F.greatest("start", F.col("block") * block_words)
    return (
        _with_word_offsets(documents.filter("size > 0"), seed)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(n_epochs - 1))))
        .withColumns({"start": start, "stop": stop})
        .filter("start < stop")
        .withColumn("block", F.explode(blocks))
        .select(
            *[*_ROW_KEY, "source", "size", "epoch", "quota"],
            (F.col("first_block") + F.col("block")).alias("block"),
            (piece_start % block_words).alias("offset"),
            (piece_start - F.col("start")).alias("first_word"),
            (F.least("stop", (F.col("block") + 1) * block_words) - piece_start).alias(
                "n_words"
            ),
        )
    )


def _with_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``words_before``, each document's word offset within its shuffled source.

    Hashes are uniformly distributed, so their top bits partition any source evenly.
    """
    partition_bits = (4 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    documents = documents.withColumn("lot", F.xxhash64(F.lit(seed), "row_hash", "copy"))
    documents = documents.withColumn("part", F.shiftright("lot", 64 - partition_bits))

    def exclusive_prefix_sum(window):
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    partition_sizes = documents.groupBy("number", "part").agg(
        F.sum("size").alias("size")
    )
    partition_offset = exclusive_prefix_sum(
        Window.partitionBy("number").orderBy("part")
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy("number", "part").orderBy("lot", *_ROW_KEY)
    )
    return documents.join(
        partition_sizes.select("number", "part", partition_offset.alias("before_part")),
        ["number", "part"],
    ).withColumn("words_before", F.col("before_part") + local_offset)
