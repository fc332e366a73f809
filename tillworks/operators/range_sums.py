"""Sliding range sums, computed in a single linear pass with a sweep line.

A ``rangeBetween`` frame with a lower bound is re-aggregated for every row, which is quadratic for a
hot key. Instead, each row emits a positive delta at the start of its range and a negative delta at
the end, and the running sum of the deltas is read at each row's position.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.sequencing import Sequencer, running_sum

# Sort order of sweep events at the same position, which makes both ends of a range inclusive.
_ADD, _READ, _TAKE_BACK = range(3)


class RangeContribution(NamedTuple):
    """The ``values`` a row contributes to rows positioned from ``first`` to ``last``, inclusive."""

    first: Column
    last: Column
    values: Mapping[str, Column]


def range_sums(
    df: DataFrame,
    key: Sequence[str],
    position_col: str,
    row_id: str,
    contributions: Sequence[RangeContribution],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of each named value over same-key rows whose range covers the current row.

    Values should be integers or decimals so that subtracting them is exact. ``like`` is an optional
    cheaper DataFrame to sample instead of ``df``.
    """
    names = [name for contribution in contributions for name in contribution.values]

    def make_event(
        position: Column, phase: int, deltas: Mapping[str, Column]
    ) -> Column:
        delta_cols = (deltas.get(name, F.lit(0)).alias(f"_{name}") for name in names)
        return F.struct(
            position.alias("_at"), F.lit(phase).alias("_phase"), *delta_cols
        )

    events = [make_event(F.col(position_col), _READ, {})]
    for first, last, values in contributions:
        increments = {
            name: F.when(first <= last, value) for name, value in values.items()
        }
        events.append(make_event(first, _ADD, increments))
        events.append(
            make_event(
                last, _TAKE_BACK, {name: -value for name, value in increments.items()}
            )
        )

    is_read = F.col("_phase") == _READ
    has_nonzero_delta = reduce(or_, (F.col(f"_{name}") != 0 for name in names))

    def explode_events(source: DataFrame) -> DataFrame:
        return source.select("*", F.inline(F.array(*events))).filter(
            is_read | has_nonzero_delta
        )

    return (
        Sequencer(
            explode_events(df if like is None else like), key, ["_at", "_phase", row_id]
        )
        .scan(explode_events(df), {name: running_sum(f"_{name}") for name in names})
        .filter(is_read)
        .select(*df.columns, *names)
    )
