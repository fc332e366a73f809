"""Skew-tolerant window functions: running totals, lag/lead and forward fill.

``Window.partitionBy(key)`` sorts all rows of a key in one task. A ``Sequencer`` computes the same
results using a parallel prefix scan:

1. A bounded sample identifies the heavy keys and cut points in their sort order.
2. Light keys use a regular window. Heavy keys use one window per slice.
3. Each slice of a heavy key is aggregated into one summary row. The carry from the other slices is
   computed from these few rows, broadcast, and merged into the window result.

Each row is shuffled once. Sampling affects only load balancing: any cut points give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName, as_column
from tillworks.operators.slicing import SLICE_COLUMN, Slicer


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps that can be evaluated per slice."""

    # Computes the slice-local result, given the ordered window over the row's slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into a summary, given each row's sort key.
    summary: Callable[[Column], Column]
    # Computes the carry from other slices, given the summary and the window over the slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines ``within`` and ``carry`` into the final result. ``carry`` is null if there is none.
    merge: Callable[[Column, Column], Column]


class Sequencer:
    """Evaluates scans per ``key`` in ascending ``order``; an empty key means the whole table.

    ``like`` is sampled once, on construction. It only needs the key and order columns and a similar
    distribution to the scanned data, so pass the cheapest such DataFrame, for example the raw table
    rather than an aggregate of it. Pass ``n_rows`` if its row count is already known.
    """

    def __init__(
        self,
        like: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ):
        self._key = list(key)
        self._order = list(order)
        self._slicer = Slicer(like, key, order, n_rows)

    def scan(
        self,
        df: DataFrame,
        *stages: dict[str, Scan],
        distinct: bool = False,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add a column for each named scan. A stage may use the columns of earlier stages.

        Two optional steps can share the scan's shuffle. ``distinct`` deduplicates the rows first,
        and requires rows with equal key and order values to be exact duplicates. ``finish`` is
        applied to the result and must process each key independently, as does an aggregation
        whose grouping columns include the key.
        """
        light, heavy = self._slicer.split(df)
        results = []
        if light is not None:
            if distinct:
                light = self._drop_adjacent_copies(light)
            results.append(reduce(self._scan_whole_keys, stages, light))
        if heavy is not None:
            if distinct:
                heavy = self._slicer.gather(heavy, DataFrame.distinct)
            results.append(reduce(self._scan_slices, stages, heavy).drop(SLICE_COLUMN))
        return reduce(DataFrame.unionByName, map(finish, results))

    def _drop_adjacent_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate without a hash table, since the scan's sort makes duplicates adjacent."""
        window = Window.partitionBy(*self._key).orderBy(*self._order)
        equals_previous = (
            F.lag(name).over(window).eqNullSafe(F.col(name)) for name in self._order
        )
        is_duplicate = reduce(
            and_, equals_previous, F.lag(F.lit(True), default=False).over(window)
        )
        return (
            df.withColumn("_is_copy", is_duplicate)
            .filter(~F.col("_is_copy"))
            .drop("_is_copy")
        )

    def _scan_whole_keys(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        window = Window.partitionBy(*self._key).orderBy(*self._order)
        return df.withColumns(
            {
                name: scan.merge(scan.within(window), F.lit(None))
                for name, scan in scans.items()
            }
        )

    def _scan_slices(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = df.groupBy(*self._key, SLICE_COLUMN).agg(
            *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
        )
        carry_window = Window.partitionBy(*self._key).orderBy(SLICE_COLUMN)
        carry_cols = (
            scan.carry(F.col(name), carry_window).alias(name)
            for name, scan in scans.items()
        )
        # Safe to broadcast: one row per slice, and the slicer bounds the number of slices.
        carries = F.broadcast(
            summaries.select(SLICE_COLUMN, F.struct(*carry_cols).alias("_carry"))
        )

        window = Window.partitionBy(*self._key, SLICE_COLUMN).orderBy(*self._order)
        carry = F.col("_carry")
        merged = {
            name: scan.merge(F.col(name), carry[name]) for name, scan in scans.items()
        }
        return (
            df.withColumns({name: scan.within(window) for name, scan in scans.items()})
            .join(carries, SLICE_COLUMN, "left")
            .withColumns(merged)
            .drop("_carry")
        )


def running_sum(value: ColumnOrName) -> Scan:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return Scan(
        within=lambda window: F.sum(value).over(_up_to(window, 0)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_up_to(window, -1)),
        merge=lambda within, carry: F.zeroifnull(within) + F.zeroifnull(carry),
    )


def running_count(condition: Column | bool = True) -> Scan:
    """Count rows matching ``condition`` through the current row; by default, the row number."""
    return running_sum(F.lit(condition).cast("int"))


def running_max(value: ColumnOrName, inclusive: bool = True) -> Scan:
    """Return the maximum non-null value so far, including the current row if ``inclusive``."""
    return Scan(
        within=lambda window: F.max(value).over(_up_to(window, 0 if inclusive else -1)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_up_to(window, -1)),
        merge=F.greatest,
    )


def last_non_null(value: ColumnOrName, inclusive: bool = True) -> Scan:
    """Return the last non-null value so far, including the current row if ``inclusive``."""
    is_not_null = as_column(value).isNotNull()
    return Scan(
        within=lambda window: F.last(value, True).over(
            _up_to(window, 0 if inclusive else -1)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(is_not_null, sort_key)),
        carry=lambda summary, window: F.last(summary, True).over(_up_to(window, -1)),
        merge=F.coalesce,
    )


def preceding(value: ColumnOrName) -> Scan:
    """Return the value from the previous row, like ``lag``."""
    return _shift_scan(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> Scan:
    """Return the value from the next row, like ``lead``."""
    return _shift_scan(value, F.lead, F.min_by)


def _shift_scan(
    value: ColumnOrName, shift_fn: Callable, boundary_agg: Callable
) -> Scan:
    def shift_within_slice(window: WindowSpec) -> Column:
        # Distinguishes an adjacent row whose value is null from one that is in another slice.
        in_slice = shift_fn(F.lit(True)).over(window)
        return F.struct(
            in_slice.alias("is_here"), shift_fn(value).over(window).alias("value")
        )

    return Scan(
        within=shift_within_slice,
        summary=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda summary, window: shift_fn(summary).over(window),
        merge=lambda within, carry: F.when(
            within["is_here"], within["value"]
        ).otherwise(carry),
    )


def _up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
