"""Exact percentiles that, unlike the ``percentile`` aggregate, never buffer a group in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.lookup import lookup
from tillworks.operators.sequencing import Sequencer, running_sum
from tillworks.sources.workspace import materialize_with_count


def describe_exact(
    df: DataFrame, key: Sequence[str], value_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev`` and the named percentiles of ``value_col`` per key.

    Percentiles use linear interpolation between adjacent values. Nulls are ignored. The input is
    first aggregated into a histogram, whose cumulative count gives the value at any rank.
    """
    histogram, n_bins = materialize_with_count(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*key, value_col)
        .agg(F.count("*").alias("_weight"))
    )
    value = F.col(value_col).cast("double")
    weight = F.col("_weight")
    n = F.col("n")
    sequencer = Sequencer(histogram, key, [value_col], n_bins)
    cumulative = sequencer.scan(histogram, {"_up_to": running_sum(weight)})
    totals = histogram.groupBy(*key).agg(
        F.sum(weight).alias("n"), (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > rank, value))

    def percentile(fraction: float) -> Column:
        rank = (n - 1) * fraction
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    variance = F.try_divide(F.sum(weight * (value - F.col("mean")) ** 2), n - 1)
    return (
        lookup(cumulative, totals, key)
        .groupBy(*key, "n", "mean")
        .agg(
            F.sqrt(variance).alias("stddev"),
            *(
                percentile(fraction).alias(name)
                for name, fraction in percentiles.items()
            ),
        )
    )
