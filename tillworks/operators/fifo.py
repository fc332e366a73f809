"""First-in, first-out allocation of demand to supply."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.sequencing import (
    Sequencer,
    following,
    last_non_null,
    running_sum,
)
from tillworks.sources.workspace import materialize_with_count


def allocate_fifo(
    movements: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    is_supply: str,
    units: str,
    detail: Column,
) -> DataFrame:
    """Match the k-th demanded unit of each key with its k-th supplied unit.

    ``units`` must be positive. The result has one row per matched pair of movements, with
    ``demand`` and ``supply`` (each movement's ``detail``) and the allocated ``units``. Unfulfilled
    demand has a null ``supply``. Duplicate movements are counted once.

    Running totals map both sides to intervals on one axis. Every overlap begins at the start of one
    of its two intervals, so a single sweep finds them all without a range join.
    """
    totals = Sequencer(movements, [*key, is_supply], order).scan(
        movements,
        {"_total": running_sum(units), "_next": following(units)},
        distinct=True,
    )

    def make_interval(start: Column, end: Column, payload: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), payload.alias("detail"))

    total, null = F.col("_total"), F.lit(None)
    interval = make_interval(total - F.col(units), total, detail)
    shortfall = make_interval(total, null, null)
    is_last_supply = F.col(is_supply) & F.col("_next").isNull()
    row_intervals = F.when(is_last_supply, F.array(interval, shortfall)).otherwise(
        F.array(interval)
    )
    intervals, n_intervals = materialize_with_count(
        totals.select(
            *key, (~F.col(is_supply)).alias("is_demand"), F.inline(row_intervals)
        )
    )

    current = F.struct("end", "detail")
    matched = Sequencer(intervals, key, ["start", "is_demand"], n_intervals).scan(
        intervals,
        {
            "demand": last_non_null(F.when(F.col("is_demand"), current)),
            "supply": last_non_null(F.when(~F.col("is_demand"), current)),
        },
    )
    overlap = F.least("demand.end", "supply.end") - F.col("start")
    return matched.filter(F.col("demand").isNotNull() & (overlap > 0)).select(
        F.col("demand.detail").alias("demand"),
        F.col("supply.detail").alias("supply"),
        overlap.alias("units"),
    )
