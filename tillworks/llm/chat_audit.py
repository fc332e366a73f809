"""Parse formatted conversations to verify that formatting neither lost nor injected content."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.chat import extract_loss_text, parse_turns

# Spark's sha2 needs its input as one value. Conversations with more parts are hashed incrementally.
MAX_JOINED_PARTS = 64


def audit_chats(
    parts: DataFrame, max_joined_parts: int = MAX_JOINED_PARTS
) -> DataFrame:
    """Summarise the output of ``format_chats`` per ``conv_id``.

    Returns ``n_turns``, a digest of every turn's role and text, each followed by a line feed
    (``turns_sha256``), the code point count and digest of the text under the loss mask
    (``loss_chars``, ``loss_sha256``), and ``formatted_chars``. The plan includes a Python UDF only
    if some conversations have more than ``max_joined_parts`` parts, and it processes only those.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    parsed = parts.withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": extract_loss_text(F.col("formatted"), F.col("loss_spans")),
        }
    ).withColumn("lines", F.array_join(lines, ""))
    is_oversized = F.col("n_parts") > max_joined_parts
    if parts.where(is_oversized).isEmpty():
        return _compute_joined_digests(parsed)
    joined_digests = _compute_joined_digests(parsed.where(~is_oversized))
    return joined_digests.union(
        _compute_streamed_digests(parsed.where(is_oversized), joined_digests.schema)
    )


def _compute_joined_digests(parts: DataFrame) -> DataFrame:
    def compute_digest(col_name: str) -> Column:
        """Hash a text column, concatenating the parts first since sha2 needs the full text."""
        is_single_part = F.col("n_parts") == 1
        chunks = F.sort_array(
            F.collect_list(F.when(~is_single_part, F.struct("part", col_name)))
        )[col_name]
        return F.coalesce(
            F.max(F.when(is_single_part, F.sha2(col_name, 256))),
            F.sha2(F.array_join(chunks, ""), 256),
        )

    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest("lines").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        compute_digest("loss").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def _compute_streamed_digests(parts: DataFrame, schema: StructType) -> DataFrame:
    """Compute the same rows as ``_compute_joined_digests`` with one batch in memory at a time."""
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, sorted_parts in groupby(rows, lambda row: row["conv_id"]):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for part in sorted_parts:
                turns_hash.update(part["lines"])
                loss_hash.update(part["loss"])
                n_turns += part["n_turns"]
                loss_chars += part["loss_chars"]
                n_chars += part["formatted_chars"]
            row = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                n_chars,
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    parts = parts.select(
        "conv_id",
        "part",
        F.col("lines").cast("binary"),
        F.col("loss").cast("binary"),
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
    )
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(hash_conversations, schema)
