"""Compact the event log into evenly sized files, clustered by device and time for data skipping."""

from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.tiling import with_tiles
from tillworks.session import settings_applied
from tillworks.sources.store import StoredTable
from tillworks.sources.tables import read_with_merged_schema
from tillworks.sources.workspace import resolve_output_dir, releasing

ROWS_PER_FILE = 1_000_000
MIN_FILES = 32
LOOKUP_COLUMNS = ("device_id", "event_time")

_BOUND_STATS = ("min", "max")


class RowMismatchError(RuntimeError):
    """The new files were not committed because their rows do not match the source."""


def compact_event_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Copy the event log into compacted files and return the file number of each row.

    Each file covers a narrow range of devices and times, so a lookup on either column reads about
    the square root of the number of files. Rows are copied unchanged and the source is not modified.
    """
    log = CompactedLog(spark, resolve_output_dir(spark, out_dir))
    log.rewrite(read_with_merged_schema(spark, data_dir, "shop_events"), rows_per_file)
    return log.read().select("event_id", *LOOKUP_COLUMNS, "file_no")


class CompactedLog:
    """The compacted event log and its per-file statistics, updated in a single commit."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark = spark
        self._events = StoredTable(
            spark, f"{out_dir}/compact_events", ["file_no"], rebalance=False
        )

    def read(self) -> DataFrame:
        """Return all rows with their ``file_no``."""
        return self._events.read()

    def files(self) -> DataFrame:
        """Return per-file statistics: ``n_rows`` and the min and max of each lookup column."""
        return self._spark.read.parquet(self._path(self._events.notes["files"]))

    def find(self, column: str, value: Column) -> DataFrame:
        """Return rows where a lookup column equals ``value``, pruning files by min/max statistics."""
        in_range = value.between(F.col(f"min_{column}"), F.col(f"max_{column}"))
        file_numbers = (
            self.files().filter(in_range).agg(F.collect_list("file_no")).first()[0]
        )
        return self.read().filter(
            F.col("file_no").isin(file_numbers) & (F.col(column) == value)
        )

    @releasing()
    def rewrite(self, events: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Overwrite the log with ``events``, committing only if the row count and checksum match.

        ``events`` must be read directly from files, because its ``_metadata`` column is required.
        """
        row_hash = F.xxhash64(*events.columns).cast("decimal(20,0)")
        integrity_aggs = F.count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")
        n_rows, checksum = events.agg(*integrity_aggs).first()
        n_files = max(MIN_FILES, ceil(n_rows / rows_per_file))
        metadata = events.metadataColumn("_metadata")
        tiebreaker = F.xxhash64(metadata["file_path"], metadata["row_index"])
        tiled = with_tiles(
            events, *LOOKUP_COLUMNS, tiebreaker, n_rows, n_files, "file_no"
        )
        tiled = tiled.repartitionById(n_files, F.col("file_no") - 1)

        def write_stats_and_verify(written: DataFrame) -> dict[str, str]:
            bounds = (
                F.expr(f"{stat}({c}) AS {stat}_{c}")
                for c in LOOKUP_COLUMNS
                for stat in _BOUND_STATS
            )
            stats_dir = f"files/{uuid4().hex}"
            written.groupBy("file_no").agg(*integrity_aggs, *bounds).write.parquet(
                self._path(stats_dir)
            )
            file_stats = self._spark.read.parquet(self._path(stats_dir))
            n_written, written_checksum = file_stats.agg(
                F.sum("n_rows"), F.sum("checksum")
            ).first()
            if (n_written or 0, written_checksum) != (n_rows, checksum):
                raise RowMismatchError(
                    f"the {n_written} rows written differ from the {n_rows} read"
                )
            return {"files": stats_dir}

        with settings_applied(self._spark, {"spark.sql.files.maxRecordsPerFile": "0"}):
            sorted_events = tiled.sortWithinPartitions("file_no", *LOOKUP_COLUMNS)
            self._events.replace_verified(sorted_events, write_stats_and_verify)

    def _path(self, name: str) -> str:
        return f"{self._events.path}/{name}"
