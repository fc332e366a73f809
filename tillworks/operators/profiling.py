"""Column profiling: summary statistics and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero


def profile_columns(
    df: DataFrame, integers: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    """Return each column's row count, null count, exact cardinality, min, max and mode.

    For string columns, min and max refer to string length. Ties for the mode go to the value that
    sorts first as a string. All columns share one scan and one shuffle of value counts.
    """
    names = [*integers, *texts]

    def to_cell(index: int, name: str) -> Column:
        number, text = (F.col(name), None) if name in integers else (None, F.col(name))
        return F.struct(
            F.lit(index).alias("index"),
            F.lit(number).cast("bigint").alias("number"),
            F.lit(text).cast("string").alias("text"),
        )

    unpivoted = df.select(
        F.inline(F.array(*(to_cell(*entry) for entry in enumerate(names))))
    )
    value_or_length = F.coalesce("number", F.length("text"))
    label = F.coalesce("text", F.col("number").cast("string"))
    mode = F.min(
        F.when(label.isNotNull(), F.struct(-F.col("count"), label.alias("label")))
    )
    profiles = (
        unpivoted.groupBy("index", "number", "text")
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_or_zero(F.when(label.isNull(), F.col("count"))).alias("n_nulls"),
            F.count(label).alias("n_distinct"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
            mode["label"].alias("top_value"),
            F.max(F.when(label.isNotNull(), F.col("count"))).alias("top_count"),
        )
    )
    columns = df.sparkSession.tvf.posexplode(F.lit(names)).toDF("index", "column_name")
    return (
        columns.join(profiles, "index", "left")
        .fillna(0, ["n_rows", "n_nulls", "n_distinct"])
        .drop("index")
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Find the values that make up at least ``min_share`` of their column's non-null values.

    Returns ``column_name``, ``value``, ``n_rows`` and the column's ``n_values``. All columns must
    have the same type. The first scan builds a fixed-size Misra-Gries sketch per column, which has
    no false negatives; the second counts only those candidates. Only counters are shuffled,
    regardless of cardinality.
    """
    sketch = df.freqItems(list(columns), min_share / 2).toDF(*columns)
    # Small enough to broadcast: at most 2 / min_share rows per column.
    candidates = F.broadcast(
        sketch.unpivot([], list(columns), "column_name", "values")
        .select("column_name", F.explode("values").alias("value"))
        .withColumn("candidate", F.col("value"))
    )
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .join(candidates, ["column_name", "value"], "left")
        .groupBy("column_name", "candidate")
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        counts.groupBy("column_name")
        .agg(
            F.collect_list(F.struct(F.col("candidate").alias("value"), "n_rows")).alias(
                "counts"
            ),
            F.sum("n_rows").alias("n_values"),
        )
        .select("column_name", F.inline("counts"), "n_values")
        .filter(
            F.col("value").isNotNull()
            & (F.col("n_rows") / F.col("n_values") >= min_share)
        )
    )
