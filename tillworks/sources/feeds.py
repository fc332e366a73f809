"""Landing directories that producers write to and streaming jobs read from."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.folders import Folder
from tillworks.sources.schemas import SCHEMAS

END_OF_FEED = "end_of_feed"

# Spark readers ignore files and directories whose names start with an underscore.
_BACKLOG_DIR = "_backlog"


class Feed:
    """An append-only landing directory with a declared schema.

    Data is appended in deliveries, each a single file or a directory published by atomic rename.
    Deliveries must be ordered by their rows' arrival times; rows within one may be in any order.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._file_format = file_format
        self._options = {"recursiveFileLookup": "true", "lineSep": "\n"}
        self._folder = Folder(spark, path)
        self._folder.create()

    @classmethod
    def of_rows(cls, spark: SparkSession, path: str, schema: str) -> "Feed":
        """Create a Parquet feed that supports ``close``. ``schema`` is DDL or a table name."""
        return cls(spark, path, f"{SCHEMAS.get(schema, schema)}, {END_OF_FEED} BOOLEAN")

    @classmethod
    def of_lines(cls, spark: SparkSession, path: str) -> "Feed":
        """Create a feed of text files, read into the ``raw_line`` column."""
        return cls(spark, path, "raw_line STRING", "text")

    def stream(self, delivery_names: Sequence[str] | None = None) -> DataFrame:
        """Return a stream that reads each file once, optionally limited to ``delivery_names``."""
        path = self._path
        if delivery_names is not None:
            escaped_names = (
                re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)
                for name in delivery_names or ["_none"]
            )
            path += f"/{{{','.join(escaped_names)}}}"
        reader = self._spark.readStream.options(**self._options)
        return reader.load(path, self._file_format, self._schema)

    def deliveries(self, since_ms: int) -> list[tuple[int, int, str]]:
        """List (mtime in ms, size in bytes, name) for each delivery at or after ``since_ms``."""
        entries = ((self._folder.modified(name), name) for name in self._folder.names())
        return [
            (mtime, self._folder.size(name), name)
            for mtime, name in entries
            if mtime >= since_ms
        ]

    def read(self) -> DataFrame:
        """Read all delivered rows as a batch DataFrame."""
        df = self._spark.read.load(
            self._path, self._file_format, self._schema, **self._options
        )
        return df.filter(~is_end_of_feed(df)).drop(END_OF_FEED)

    def deliver(self, df: DataFrame, idempotency_key: str | None = None) -> None:
        """Append rows atomically. Repeated calls with the same ``idempotency_key`` are no-ops."""
        staging_dir = f"_draft-{uuid4().hex}"
        name = f"delivery-{idempotency_key or uuid4().hex}"
        if not self._folder.holds(name):
            df.write.save(f"{self._path}/{staging_dir}", self._file_format)
            self._folder.rename(staging_dir, name)

    @property
    def has_backlog(self) -> bool:
        """Whether a backlog was staged, even if it has since been fully delivered."""
        return self._folder.holds(_BACKLOG_DIR)

    def set_backlog(self, df: DataFrame, partition_col: Column) -> None:
        """Stage rows in a hidden directory, to be delivered in ``partition_col`` order."""
        schema_columns = StructType.fromDDL(self._schema).names
        columns = (name for name in df.columns if name in schema_columns)
        staging_dir = f"_draft-{uuid4().hex}"
        writer = df.select(*columns, partition_col.alias("portion")).write.partitionBy(
            "portion"
        )
        writer.save(f"{self._path}/{staging_dir}", self._file_format)
        self._folder.rename(staging_dir, _BACKLOG_DIR)

    def waiting_portions(self) -> set[int]:
        """Return the IDs of the backlog partitions that are pending delivery."""
        names = Folder(self._spark, f"{self._path}/{_BACKLOG_DIR}").names()
        return {int(name.removeprefix("portion=")) for name in names}

    def deliver_portion(self, partition_id: int) -> None:
        """Deliver a backlog partition if it is still pending."""
        if self._folder.holds(f"{_BACKLOG_DIR}/portion={partition_id}"):
            self._folder.rename(
                f"{_BACKLOG_DIR}/portion={partition_id}", f"delivery-{uuid4().hex}"
            )

    def close(self) -> None:
        """Write the end-of-feed marker, for example at the end of a backfill.

        The watermark advances only on new rows, so without the marker the last windows never close.
        """
        marker = self._spark.range(1, numPartitions=1).select(
            F.lit(True).alias(END_OF_FEED)
        )
        self.deliver(marker, "end")


def is_end_of_feed(df: DataFrame) -> Column:
    """Return whether a row is the ``Feed.close`` marker. Always false for other sources."""
    return F.col(END_OF_FEED).isNotNull() if END_OF_FEED in df.columns else F.lit(False)
