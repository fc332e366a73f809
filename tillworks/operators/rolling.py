"""Exact distinct counts over trailing windows of days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero


def rolling_distinct(
    df: DataFrame, id_col: str, day_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """For each day with activity, count distinct IDs in each named window ending on that day.

    ``n_new`` counts IDs seen for the first time. Each active day of an ID is counted only until its
    next active day, so no ID is counted twice and plain sums suffice. Only the aggregated counts,
    not the IDs, are exploded over the following days.
    """
    max_days = max(window_days.values())
    # Window partitions stay small: after deduplication, an ID has at most one row per day.
    window = Window.partitionBy(id_col).orderBy(day_col)
    days_covered = F.least(
        F.datediff(F.lead(day_col).over(window), day_col), F.lit(max_days)
    )
    age, n = F.col("age"), F.col("count")
    return (
        df.select(id_col, day_col)
        .distinct()
        .select(
            day_col,
            days_covered.alias("days"),
            F.lag(day_col).over(window).isNull().alias("is_new"),
        )
        .groupBy(day_col, "days", "is_new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add(day_col, age).alias(day_col))
        .agg(
            *(
                F.sum(F.when(age < n_days, n)).alias(name)
                for name, n_days in window_days.items()
            ),
            sum_or_zero(F.when(F.col("is_new") & (age == 0), n)).alias("n_new"),
            F.min(age).alias("age"),
        )
        .filter(age == 0)
        .drop("age")
    )
