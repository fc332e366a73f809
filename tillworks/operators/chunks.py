"""Process integer rows on the executors as NumPy matrices of bounded size.

The columns must be non-null BIGINT; otherwise pandas would convert large ids to floats.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import tillworks

# A chunk is emitted as soon as it reaches this many rows.
CHUNK_ROWS = 1_000_000

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillworks)


def map_chunks(
    df: DataFrame, func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return the resulting matrices as a DataFrame.

    Rows are assigned to chunks arbitrarily, so this suits map-side reduction before a shuffle.
    """
    input_columns = df.columns

    def map_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in to_chunks(batches, input_columns):
            yield pd.DataFrame(func(chunk), columns=columns)

    return df.mapInPandas(
        map_partition, ", ".join(f"`{name}` BIGINT" for name in columns)
    )


def to_chunks(
    batches: Iterable[pd.DataFrame], columns: Sequence[str]
) -> Iterator[np.ndarray]:
    """Concatenate the given columns of Spark's small batches into non-empty matrices."""
    pending, n_rows = [], 0
    for batch in filter(len, batches):
        pending.append(
            np.column_stack([batch[name].to_numpy(np.int64) for name in columns])
        )
        n_rows += len(batch)
        if n_rows >= CHUNK_ROWS:
            yield np.concatenate(pending)
            pending, n_rows = [], 0
    if pending:
        yield np.concatenate(pending)
