"""Compare two DataFrames as sets or multisets (bags) in one shuffle, with null-safe equality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of copies that a task explodes a row into at a time.
COPIES_PER_BLOCK = 10_000


def count_copies_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of either side with its counts, ``n_left`` and ``n_right``.

    The union, intersection and both differences can be derived from this, whereas ``intersect``
    and ``except`` would each shuffle both inputs again.
    """
    unioned = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return unioned.groupBy(*left.columns).agg(
        F.count_if("_left").alias("n_left"),
        F.count_if(~F.col("_left")).alias("n_right"),
    )


def compare_bags(
    left: DataFrame, right: DataFrame, both: str, left_only: str, right_only: str
) -> DataFrame:
    """Match equal rows one-to-one; return a row with an ``outcome`` per pair or unmatched row."""
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    n_pairs = F.least(n_left, n_right)
    counts = {both: n_pairs, left_only: n_left - n_pairs, right_only: n_right - n_pairs}
    outcomes = (
        F.struct(F.lit(label).alias("outcome"), n.alias("_copies"))
        for label, n in counts.items()
    )
    counted = count_copies_per_side(left, right).select(
        F.inline(F.array(*outcomes)), *left.columns
    )
    return repeat_rows(counted, "_copies")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts across tasks."""
    n = F.col(count_col)
    blocks = (
        df.filter(n > COPIES_PER_BLOCK)
        .withColumn("_done", _explode_range(n, COPIES_PER_BLOCK))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_done")
        .withColumn(count_col, F.least(n - F.col("_done"), F.lit(COPIES_PER_BLOCK)))
        .drop("_done")
    )
    return (
        df.filter(n.between(1, COPIES_PER_BLOCK))
        .unionByName(blocks)
        .withColumn("_copy", _explode_range(n, 1))
        .drop("_copy", count_col)
    )


def _explode_range(stop: Column, step: int) -> Column:
    return F.explode(F.sequence(F.lit(0), stop - 1, F.lit(step)))
