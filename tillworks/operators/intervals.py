"""Joins and merges over half-open periods, ``[start, end)``.

A null end marks an open-ended period. Empty or reversed periods are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import epoch_seconds
from tillworks.operators.sequencing import Sequencer, running_max
from tillworks.sources.workspace import materialize_with_count

# Keys with at most this many periods are joined on the key alone, without time binning.
MAX_PLAIN_PERIODS = 32
# Spacing between grid levels. A grid cell is 2**level seconds wide.
LEVEL_STEP = 3
# The grid level at which a single cell covers all timestamps.
UNBOUNDED_LEVEL = 63


def interval_join(
    points: DataFrame,
    periods: DataFrame,
    key: Sequence[str],
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to every period that has the same key and contains it.

    Joining on the key alone produces a cross product of points and periods per key, so keys with
    many periods are also joined on a time cell. Each period is binned into a few cells at a grid
    level chosen by its duration, and each point probes its own cell at every level its key uses.
    """
    key = list(key)
    periods = _drop_empty_periods(periods, start, end)
    in_period = (F.col(start) <= F.col(time_col)) & (
        F.col(end).isNull() | (F.col(time_col) < F.col(end))
    )
    duration = epoch_seconds(end) - epoch_seconds(start)
    bounded_level = F.floor(F.log2(duration + 1) / LEVEL_STEP).cast("int") * LEVEL_STEP
    level = F.coalesce(bounded_level, F.lit(UNBOUNDED_LEVEL))

    heavy_keys, n_heavy_keys = materialize_with_count(
        periods.groupBy(*key)
        .agg(F.collect_set(level).alias("_levels"), F.count("*").alias("_n_periods"))
        .filter(F.col("_n_periods") > MAX_PLAIN_PERIODS)
        .drop("_n_periods")
    )
    if not n_heavy_keys:
        return points.join(periods, key).filter(in_period)

    binned = (
        periods.join(heavy_keys, key, "left")
        .withColumn(
            "_level",
            F.when(F.col("_levels").isNull(), UNBOUNDED_LEVEL).otherwise(level),
        )
        .withColumn(
            "_cell", F.explode(F.sequence(_cell(start), _cell(F.coalesce(end, start))))
        )
        .drop("_levels")
    )
    probes = (
        points.join(heavy_keys, key, "left")
        .withColumn(
            "_level", F.explode(F.coalesce("_levels", F.array(F.lit(UNBOUNDED_LEVEL))))
        )
        .withColumn("_cell", _cell(time_col))
        .drop("_levels")
    )
    return (
        probes.join(binned, [*key, "_level", "_cell"])
        .filter(in_period)
        .drop("_level", "_cell")
    )


def label_contiguous_periods(
    periods: DataFrame, key: Sequence[str], start: str, end: str, row_id: str
) -> DataFrame:
    """Add ``period_start``, the start of each run of overlapping or adjacent periods per key."""
    periods = _drop_empty_periods(periods, start, end)
    end_bound = F.struct(F.col(end).isNull().alias("forever"), F.col(end).alias("end"))
    is_contiguous = F.col("_reach.forever") | (F.col(start) <= F.col("_reach.end"))
    return (
        Sequencer(periods, key, [start, row_id])
        .scan(
            periods,
            {"_reach": running_max(end_bound, inclusive=False)},
            {
                "period_start": running_max(
                    F.when(is_contiguous, None).otherwise(F.col(start))
                )
            },
        )
        .drop("_reach")
    )


def _drop_empty_periods(periods: DataFrame, start: str, end: str) -> DataFrame:
    return periods.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))


def _cell(timestamp: Column | str) -> Column:
    # The offset makes pre-1970 times positive, so UNBOUNDED_LEVEL has one cell instead of two.
    return F.call_function(
        "shiftright", epoch_seconds(timestamp) + 2**50, F.col("_level")
    )
