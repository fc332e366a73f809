"""Exact distinct counts for every grouping set of a cube."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_cube(
    df: DataFrame, dimensions: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Count the distinct non-null values of ``value_col`` in each cube cell that has any.

    ``omitted`` is the cell's ``grouping_id``. ``cube`` with ``count_distinct`` expands each row
    into every grouping set and shuffles the copies. This deduplicates and repartitions by
    ``value_col`` first, so the copies are created and counted locally, within each partition.
    """

    def build_cell(grouping_id: int) -> Column:
        grouped_flags = (bit == "0" for bit in f"{grouping_id:0{len(dimensions)}b}")
        values = (
            F.when(F.lit(is_grouped), F.col(dimension)).alias(dimension)
            for dimension, is_grouped in zip(dimensions, grouped_flags)
        )
        return F.struct(F.lit(grouping_id).alias("omitted"), *values)

    return (
        df.filter(F.col(value_col).isNotNull())
        .select(value_col, *dimensions)
        .distinct()
        .repartition(value_col)
        .select(
            value_col, F.inline(F.array(*map(build_cell, range(2 ** len(dimensions)))))
        )
        .distinct()
        .groupBy("omitted", *dimensions)
        .agg(F.count("*").alias(alias))
    )
