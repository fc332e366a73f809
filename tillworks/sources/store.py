"""Output tables with atomic commits.

Each write goes to a new directory (a segment) and becomes visible only once a small, versioned
commit file references it::

    <table>/data/segment=<id>/[<day>=.../]part-*.parquet
    <table>/commits/0000000007.json

A job that fails midway therefore leaves the previous version readable, and a rerun does not write
duplicates. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources.folders import Folder

# An upsert table is compacted once it has this many segments, regardless of their size.
MAX_SEGMENTS = 200
# Below this size, merging pending upserts on read is cheaper than compacting them.
MIN_COMPACTION_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Commit:
    """A table version: its segments and their sizes in bytes, schema and metadata (``notes``)."""

    version: int = 0
    segments: dict[str, int] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A Parquet table that supports atomic overwrites and appends.

    Keyword arguments passed to a write are stored as commit metadata (``notes``). Jobs record
    their progress there, so the data and the progress marker are committed atomically.

    Disable ``rebalance`` to avoid a shuffle if rows are already clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.path = path
        self._spark = spark
        self._partition_by = list(partition_by)
        self._rebalance = rebalance
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")
        self._written: set[str] = set()
        commit_files = self._commits.names()
        self._head = (
            Commit(**json.loads(self._commits.read_text(commit_files[-1])))
            if commit_files
            else Commit()
        )

    @property
    def exists(self) -> bool:
        """Whether any data has been committed."""
        return self._head.schema is not None

    @property
    def notes(self) -> Mapping[str, Any]:
        """The latest committed value of each metadata key."""
        return self._head.notes

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._head, list(self._head.segments))

    def read_newest(self) -> DataFrame:
        """Read only the most recently committed segment."""
        return self._read(self._head, list(self._head.segments)[-1:])

    def folders(self) -> list[str]:
        """Return the paths of all segments on disk, including stale and uncommitted ones."""
        return [f"{self.path}/data/{segment}" for segment in self._data.names()]

    def annotate(self, **notes: Any) -> None:
        """Commit metadata without changing the data."""
        self._commit(self._head, notes)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``df``, which may be derived from the current version."""
        self._commit(self._write(df, {}), notes)

    def replace_verified(
        self, df: DataFrame, validate: Callable[[DataFrame], Mapping[str, Any]]
    ) -> None:
        """Overwrite the table, validating the new files before committing them.

        ``validate`` must either raise or return the metadata to commit.
        """
        staged = self._write(df, {})
        self._commit(staged, validate(self._read(staged, list(staged.segments))))

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df`` to the table."""
        self._commit(self._write(df, self._head.segments), notes)

    def purge(self) -> list[str]:
        """Delete the stale segments written by this instance.

        Stale segments from other runs are not deleted because they may still have readers.
        Their paths are returned so that the owner can apply its retention policy.
        """
        stale_segments = set(self._data.names()) - set(self._head.segments)
        for segment in stale_segments & self._written:
            self._data.remove(segment)
        return [
            f"{self.path}/data/{segment}"
            for segment in sorted(stale_segments - self._written)
        ]

    def _read(self, version: Commit, segments: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        schema = StructType.fromJson(version.schema)
        data_dir = f"{self.path}/data"
        reader = self._spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(
            *(f"{data_dir}/{segment}" for segment in segments)
        ).select(*schema.names)

    def _write(self, df: DataFrame, kept: Mapping[str, int]) -> Commit:
        segment = f"segment=s{uuid4().hex}"
        if self._partition_by and self._rebalance:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self._partition_by)
        df.write.partitionBy(*self._partition_by).parquet(f"{self.path}/data/{segment}")
        self._written.add(segment)
        segments = {**kept, segment: self._data.size(segment)}
        return Commit(segments=segments, schema=df.schema.jsonValue())

    def _commit(self, staged: Commit, notes: Mapping[str, Any]) -> None:
        head = replace(
            staged, version=self._head.version + 1, notes={**self.notes, **notes}
        )
        self._commits.publish_text(
            f"{head.version:010d}.json", json.dumps(asdict(head))
        )
        self._head = head


class UpsertTable(StoredTable):
    """A keyed merge-on-read table whose upsert cost scales with the change, not the table size.

    ``combine`` must reduce rows to one per key, preserve their columns, and give the same result
    regardless of batching and row order. Changes are appended as delta segments and merged on
    read. The table is compacted once the deltas are as large as the base segment.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the current version, merged to one row per key."""
        df = super().read()
        return self._combine(df) if len(self._head.segments) > 1 else df

    def upsert(self, df: DataFrame, **notes: Any) -> None:
        """Upsert ``df`` into the table, compacting it if needed."""
        self.append(self._combine(df), **notes)
        base_size, *delta_sizes = self._head.segments.values()
        if len(delta_sizes) >= MAX_SEGMENTS or sum(delta_sizes) >= max(
            base_size, MIN_COMPACTION_BYTES
        ):
            self.replace(self.read())
            self.purge()
