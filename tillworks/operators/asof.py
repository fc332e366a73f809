"""As-of join: match each left row to the latest right row at or before its time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.sequencing import Sequencer, last_non_null


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    distinct: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    ``left_order`` and ``right_order`` each name a time column and an id column. Ties on time go to
    the right row with the highest id. The added columns all come from that one row, and are null if
    there is no match or the join key contains a null. ``distinct`` also deduplicates the left rows.

    The two sides are unioned and sorted rather than joined, so the cost is that of a sort, even for
    a key that is heavily skewed on both sides.
    """
    payload = F.struct(*(name for name in right.columns if name not in key)).alias(
        "_right"
    )
    other_columns = (name for name in left.columns if name not in left_order)
    unioned = left.select(
        *other_columns, *_place(left_order, is_left=True)
    ).unionByName(
        right.dropna(subset=list(key)).select(
            *key, *_place(right_order, is_left=False), payload
        ),
        allowMissingColumns=True,
    )
    time_col, id_col = left_order
    return (
        Sequencer(unioned, key, ["_time", "_is_left", "_id"])
        .scan(unioned, {"_match": last_non_null("_right")}, distinct=distinct)
        .filter("_is_left")
        .withColumnRenamed("_time", time_col)
        .withColumn(id_col, F.col("_id").cast(left.schema[id_col].dataType))
        .select(*left.columns, "_match.*")
    )


def _place(order: tuple[str, str], is_left: bool) -> list[Column]:
    time_col, id_col = map(F.col, order)
    return [
        time_col.alias("_time"),
        F.lit(is_left).alias("_is_left"),
        id_col.alias("_id"),
    ]
