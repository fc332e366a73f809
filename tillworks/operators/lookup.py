"""Join to a table aggregated by the join key while still allowing Spark's skew join handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a null-safe join on ``key``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A table that was just aggregated by the key does not: a plain join reuses its partitioning and
    sends all rows of a hot key to one task. Joining on a struct of the key adds one shuffle of the
    smaller side, which allows the split.
    """
    join_key = F.struct(*key)
    keyed = lookup_df.withColumn("_key", join_key).drop(*key)
    return df.join(keyed, join_key == F.col("_key"), how).drop("_key")
