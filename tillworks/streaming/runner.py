"""Build streaming sinks and run them with the ``availableNow`` trigger."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillworks.session import settings_applied

# Store state in RocksDB on the executors' disks with bounded memory, and checkpoint only each
# batch's changes. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each state partition preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_table_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a sink that appends ``df`` to a Parquet table with exactly-once semantics."""
    return df.writeStream.format("parquet").options(
        path=f"{path}/data", checkpointLocation=f"{path}/checkpoint"
    )


def build_foreach_batch_sink(
    df: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a sink that calls ``process_batch`` with each micro-batch and its id.

    A batch may be replayed after a failure.
    """
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/checkpoint"
    )


def run_available_now(spark: SparkSession, *sinks: DataStreamWriter) -> None:
    """Run the sinks concurrently on all available input. If one fails, all are stopped."""
    settings = {
        key: spark.conf.get(key, default) for key, default in STATE_SETTINGS.items()
    }
    with settings_applied(spark, settings), ExitStack() as stack:
        queries = []
        for sink in sinks:
            queries.append(sink.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def refresh_table(
    df: DataFrame, path: str, *side_outputs: DataStreamWriter
) -> DataFrame:
    """Update the table at ``path`` and any side outputs with new input, then return the table."""
    run_available_now(df.sparkSession, build_table_sink(df, path), *side_outputs)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/data")
