"""Apply Python functions to text columns on executors, in size-bounded Arrow batches."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tillworks

SLICE_BYTES = 2 * 2**20
MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillworks)


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first access."""
        state = self._shared.value
        if "built" not in state:
            # Instances from earlier jobs linger because their memo caches form reference cycles.
            gc.collect()
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class MemoCache(dict):
    """A bounded memoization cache for a single-argument function.

    When full, it evicts the newest half of its entries, as frequent words tend to be seen first.
    """

    def __init__(self, function: Callable, capacity: int):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self._capacity:
            for _ in range(len(self) // 2):
                self.popitem()
        value = self[key] = self._function(key)
        return value


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``SLICE_BYTES``, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, which by default is tens of megabytes
    of text. The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark.conf.get(MAX_BATCH_BYTES, None) is None:
        spark.conf.set(MAX_BATCH_BYTES, str(2 * SLICE_BYTES))


def release_idle_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc (for NumPy) would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_texts(function: Callable, texts: Column, result_type: str) -> Column:
    """Apply ``function`` to each string or binary value, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_elementwise(values: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in values.to_pylist()], arrow_type)

    return map_text_slices(apply_elementwise, texts, result_type)


def map_text_slices(
    function: Callable, texts: Column, result_type: str, n_bytes: int = SLICE_BYTES
) -> Column:
    """Vectorized ``map_texts``: ``function`` maps a small Arrow array to an array of results."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, n_bytes):
                yield function(batch[row_slice].fill_null(""))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_to_slices, DataType.fromDDL(result_type))(texts)


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices of about ``n_bytes``. A longer text is never split."""
    slice_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // n_bytes
    return equal_value_slices(slice_ids)


def equal_value_slices(values: np.ndarray) -> list[slice]:
    """Return one slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if start < stop]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` so that no key spans two output tables."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending_key != keys[-1]):
            yield pa.Table.from_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
        pending_key = keys[-1]
    if pending:
        yield pa.Table.from_batches(pending)
