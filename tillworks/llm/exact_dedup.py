"""Find exact duplicates in a growing document directory with a stateful Spark SQL streaming query.

Texts are equal if they are identical after removing ASCII whitespace. For each digest, non-expiring
RocksDB state holds the count, the row to keep, and the id and locator (file and row index) of the
first occurrence. The state holds no text. When digests match, both texts are fetched by their
locators and compared in full, so a hash collision cannot merge different documents.
"""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.columns import WHITE_SPACE, null_to_empty, unique_column_name
from tillworks.llm.joins import broadcast_if_small
from tillworks.operators.lookup import lookup
from tillworks.session import settings_applied, get_shuffle_partitions
from tillworks.sources.folders import Folder
from tillworks.sources.store import StoredTable, UpsertTable
from tillworks.sources.workspace import (
    materialize,
    resolve_output_dir,
    releasing,
    get_scratch_path,
)
from tillworks.streaming.runner import (
    STATE_SETTINGS,
    run_available_now,
    build_foreach_batch_sink,
)

# Input bytes read per micro-batch for each state partition.
BATCH_BYTES_PER_PARTITION = 2**31
# Filter by file path when matches span at most this many files; otherwise scan all files.
MAX_NAMED_FILES = 10_000
# A stream that is never resumed need not keep its state store loaded on the executors after commit.
ONE_SHOT_STREAM_CONFIG = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 hash of ``content``. This is the default digest."""
    return F.unhex(F.sha2(content, 256))


def track_duplicates(
    spark: SparkSession,
    docs_path: str,
    out_dir: str | None = None,
    digest: Callable[[Column], Column] = sha256,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Process new Parquet files at ``docs_path`` and return a duplicate report for all rows so far.

    Each row has its ``doc_id``, ``digest`` and ``locator``, the ``group_size`` of its duplicate
    group, the ``keep_id`` of the retained row and whether it is that row (``kept``). The row with
    the most code points is retained, with ties broken by smallest id (nulls last) and then by file
    order, so exactly one of several identical rows is kept. Null texts are treated as empty.

    Call again with the same ``out_dir`` after adding files. Existing files must not change. The
    path may be a single file, or a flat or partitioned directory.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    schema = spark.read.parquet(docs_path).schema
    batch_bytes = batch_bytes or BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(
        spark
    )
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Keep tracking files regardless of their age.
    docs = reader.option("maxFileAge", "36500d").parquet(
        _to_stream_path(spark, docs_path)
    )

    store = _DedupStore(
        spark, out_dir, lambda: spark.read.schema(schema).parquet(docs_path)
    )
    sink = build_foreach_batch_sink(
        _track_occurrences(docs, digest), out_dir, store.record
    )
    with settings_applied(spark, STATE_SETTINGS):
        run_available_now(spark, sink.outputMode("update"))
    return store.report()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, preserving all columns of the retained rows.

    A plain Parquet scan is streamed from its source; any other input is materialized first.
    """
    spark = docs.sparkSession
    locator_col = unique_column_name(docs, "at")
    path = _find_parquet_source(docs) or get_scratch_path(materialize(docs))
    with settings_applied(spark, ONE_SHOT_STREAM_CONFIG):
        report = track_duplicates(spark, path)
    duplicates = report.filter("NOT kept").select(F.col("locator").alias(locator_col))
    source_df = spark.read.schema(docs.schema).parquet(path)
    deduplicated = source_df.withColumn(locator_col, _row_locator(source_df)).join(
        broadcast_if_small(duplicates), locator_col, "left_anti"
    )
    return deduplicated.drop(locator_col)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Turn a single-file path into a glob, which the streaming file source requires.

    Directory paths are unchanged, because partition discovery only works without a glob.
    """
    is_file = Folder(spark, path).names() == [path.rpartition("/")[2]]
    return re.sub(r"(\w)$", r"[\1]", path) if is_file else path


def _content() -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITE_SPACE,
        null_to_empty("text"),
    )


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _track_occurrences(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Emit a row per new document with its sort key (``claim``), and a state row per updated digest."""
    sort_key = F.struct(
        (-F.length(null_to_empty("text"))).alias("shortness"),
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        _row_locator(docs).alias("locator"),
    )
    occurrences = docs.select(
        digest(_content()).alias("digest"), sort_key.alias("claim")
    )
    state = (
        occurrences.withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(
            F.count("*").alias("group_size"),
            F.min("claim").alias("keeper"),
            F.min(F.struct("batch_time", "claim.doc_id", "claim.locator")).alias(
                "first"
            ),
        )
    )
    return occurrences.unionByName(state, allowMissingColumns=True)


class _DedupStore:
    """Persists every occurrence with its collision check result, and each digest's latest state."""

    def __init__(
        self, spark: SparkSession, out_dir: str, read_docs: Callable[[], DataFrame]
    ):
        self._spark, self._read_docs = spark, read_docs
        self._sightings = StoredTable(spark, f"{out_dir}/sightings")
        self._groups = UpsertTable(spark, f"{out_dir}/groups", _latest_state)

    @releasing()
    def record(self, batch: DataFrame, number: int) -> None:
        """Write one micro-batch. Idempotent if the batch is replayed after a failure."""
        materialized = materialize(batch)
        # Read via the main session: the streaming session has AQE off and would not split a skewed digest.
        rows = self._spark.read.schema(batch.schema).parquet(
            get_scratch_path(materialized)
        )
        occurrences = rows.filter("claim IS NOT NULL").select("digest", "claim")
        state = rows.filter("claim IS NULL")
        if self._sightings.notes.get("batch", -1) < number:
            collisions = self._clashes(occurrences, state)
            annotated = occurrences.join(
                collisions, F.col("claim.locator") == F.col("at"), "left"
            )
            has_collision = (
                self._sightings.notes.get("any_clash") or not collisions.isEmpty()
            )
            self._sightings.append(
                annotated.drop("at"), batch=number, any_clash=has_collision
            )
        if self._groups.notes.get("batch", -1) < number:
            self._groups.upsert(
                state.select("digest", "group_size", "keeper"), batch=number
            )

    def report(self) -> DataFrame:
        """Return one row per occurrence, joined to its duplicate group."""
        occurrences = self._sightings.read()
        groups = self._groups.read()
        rows = lookup(occurrences, groups, ["digest"])
        if self._sightings.notes["any_clash"]:
            # The state is invalid for digests with a hash collision, so regroup those by content.
            colliding_digests = occurrences.filter("other_content IS NOT NULL").select(
                "digest"
            )
            colliding_rows = occurrences.join(colliding_digests, "digest", "left_semi")
            group_keys = ["digest", "other_content"]
            content_groups = colliding_rows.groupBy(group_keys).agg(
                F.count("*").alias("group_size"), F.min("claim").alias("keeper")
            )
            non_colliding_rows = rows.join(colliding_digests, "digest", "left_anti")
            rows = non_colliding_rows.unionByName(
                lookup(colliding_rows, content_groups, group_keys)
            )
        return rows.select(
            "claim.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("claim.locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "claim.locator",
        )

    def _clashes(self, occurrences: DataFrame, state: DataFrame) -> DataFrame:
        """Return the locator and content of each row that differs from its digest's first occurrence."""
        first_seen = state.filter("group_size > 1").select(
            "digest", F.col("first.locator").alias("at")
        )
        locator = F.col("claim.locator")
        matches = occurrences.join(first_seen, "digest").filter(locator != F.col("at"))
        matches = matches.select(
            "digest", locator.alias("at"), F.lit(False).alias("is_first")
        )
        contents = self._fetch(
            matches.unionByName(first_seen.withColumn("is_first", F.lit(True)))
        )

        # Partial aggregation deduplicates before the shuffle, so each task sends a repeated text once.
        variant_counts = (
            contents.select("digest", "content").distinct().groupBy("digest").count()
        )
        colliding_rows = contents.join(
            broadcast_if_small(variant_counts.filter("count > 1")),
            "digest",
            "left_semi",
        )
        return broadcast_if_small(
            colliding_rows.withColumnRenamed("content", "other_content")
            .join(
                colliding_rows.filter("is_first").select("digest", "content"), "digest"
            )
            .filter("other_content != content")
            .select("at", "other_content")
        )

    def _fetch(self, requests: DataFrame) -> DataFrame:
        """Join each request to the ``content`` at its locator (``at``) and materialize the result."""
        requests = broadcast_if_small(requests)
        docs = self._read_docs()
        files = (
            requests.select("at.file")
            .distinct()
            .orderBy("file")
            .take(MAX_NAMED_FILES + 1)
        )
        file_filter = docs.metadataColumn("_metadata")["file_path"].isin(
            [row.file for row in files]
        )
        requested_docs = (
            docs.filter(file_filter) if len(files) <= MAX_NAMED_FILES else docs
        )
        requested_docs = requested_docs.select(
            _row_locator(docs).alias("at"), "text"
        ).join(requests, "at")
        return materialize(
            requested_docs.select(*requests.columns, _content().alias("content"))
        )


def _latest_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(
        F.max("group_size").alias("group_size"), F.min("keeper").alias("keeper")
    )


def _find_parquet_source(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a plain, full scan of a Parquet file or directory."""
    plan = docs._jdf.queryExecution().optimizedPlan()
    files = docs.inputFiles()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    directories = {file.rpartition("/")[0] for file in files}
    if len(directories) != 1 or re.search(r"[%=*?{\[]", files[0]):
        return None
    if len(files) == 1:
        return files[0]
    directory_df = docs.sparkSession.read.schema(docs.schema).parquet(*directories)
    return directories.pop() if set(directory_df.inputFiles()) == set(files) else None
