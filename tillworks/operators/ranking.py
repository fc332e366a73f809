"""Select the first, last or top-k rows of each group.

Spark applies a window group limit both before and after the shuffle, so the task for a hot key
receives only the top few rows from each input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``, with nulls sorting lowest."""
    return top_k(df, key, order, 1, place="_place").drop("_place")


def keep_last(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorting lowest."""
    return keep_first(df, key, [F.desc(column) for column in order])


def top_k(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with a 1-based rank in column ``place``.

    An empty key ranks the whole table.
    """
    if not key:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(place, row_number).filter(F.col(place) <= k)
