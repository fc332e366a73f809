"""Manage scratch tables and default output directories.

Both are stored under ``spark.checkpoint.dir``, which is accessible to all executors and survives
executor loss.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.session import is_local
from tillworks.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Directory and name of each scratch table written by this process.
_written: WeakKeyDictionary[DataFrame, tuple[str, str]] = WeakKeyDictionary()
# Scratch tables written so far in the innermost ``releasing`` block.
_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("intermediate")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, or a unique path so that unrelated runs never share state."""
    return out_dir or f"{get_shared_dir(spark)}/output-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like a checkpoint, but the result also supports column pruning and
    has accurate size statistics, so Spark only broadcasts it in later joins if it really is small.
    """
    spark = df.sparkSession
    scratch_dir = _create_scratch_dir(spark, get_shared_dir(spark))
    name = uuid4().hex
    df.write.parquet(f"{scratch_dir}/{name}")
    table = spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")
    _written[table] = scratch_dir, name
    _scratch_tables.get([]).append(table)
    return table


@contextmanager
def releasing() -> Iterator[list[DataFrame]]:
    """Track the scratch tables written in this block in the yielded list; delete them on exit."""
    token = _scratch_tables.set(tables := [])
    try:
        yield tables
    finally:
        _scratch_tables.reset(token)
        delete_scratch_tables(*filter(_written.__contains__, tables))


def materialize_with_cleanup(
    build_df: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    with releasing() as tables:
        materialize(build_df(*args))
        table = tables.pop()
    _scratch_tables.get([]).append(table)
    return table


def get_scratch_path(table: DataFrame) -> str:
    """Return the storage path of a table created by ``materialize``."""
    return "/".join(_written[table])


def delete_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files of tables created by ``materialize``. They must not be read afterwards."""
    for table in tables:
        scratch_dir, name = _written.pop(table)
        Folder(table.sparkSession, scratch_dir).remove(name)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    table, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    return table, metrics["n_rows"]


@cache
def _create_scratch_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent}/scratch-{uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path
