"""Test temporal joins and ordered scans on one hot key too large for an all-pairs comparison."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tillworks.functions.times import from_epoch_micros
from tillworks.operators.asof import asof_join
from tillworks.operators.bags import COPIES_PER_BLOCK, compare_bags
from tillworks.operators.fifo import allocate_fifo
from tillworks.operators.intervals import interval_join
from tillworks.operators.range_sums import RangeContribution, range_sums

N_ROWS = 300_000


@pytest.fixture(scope="module")
def ticks(spark):
    """Return one row per minute for a single key, before and after the Unix epoch."""
    time = from_epoch_micros((F.col("id") - N_ROWS // 2) * 60_000_000)
    return spark.range(N_ROWS).select(
        (F.col("id") * 0).alias("key"), "id", time.alias("time")
    )


def count_by_condition(df, condition):
    return dict(collect_rows(df.groupBy(condition.alias("holds")).count()))


def test_asof_join(ticks):
    every_third = ticks.filter("id % 3 = 0").toDF("key", "match_id", "since")
    joined = asof_join(
        ticks, every_third, ["key"], ("time", "id"), ("since", "match_id")
    )
    assert count_by_condition(
        joined, F.col("match_id") == F.col("id") - F.col("id") % 3
    ) == {True: N_ROWS}


def test_interval_join(ticks):
    row_id, time = F.col("id"), F.col("time")
    duration = F.when(row_id == 1, timedelta(days=100)).when(
        row_id > 1, timedelta(minutes=2)
    )
    intervals = ticks.select("key", row_id, time, time + duration).toDF(
        "key", "period", "a", "b"
    )
    joined = interval_join(ticks, intervals, ["key"], "time", "a", "b")
    assert count_by_condition(joined, F.least("period", F.lit(2))) == {
        0: N_ROWS,
        1: 144_000,
        2: 2 * N_ROWS - 5,
    }


def test_range_sums(ticks):
    contribution = RangeContribution(F.col("id"), F.col("id") + 99_999, {"n": F.lit(1)})
    summed = range_sums(ticks, ["key"], "id", "id", [contribution])
    assert count_by_condition(
        summed, F.col("n") == F.least(F.col("id") + 1, F.lit(100_000))
    ) == {True: N_ROWS}


def test_fifo(ticks):
    moves = ticks.withColumns(
        {"is_supply": F.col("id") % 2 == 0, "units": F.col("id") % 2 + 2}
    )
    allocations = allocate_fifo(
        moves, ["key"], ["time"], "is_supply", "units", F.col("id")
    )
    totals = allocations.groupBy(F.col("supply").isNotNull()).sum("units")
    assert_same_rows(totals, [(True, N_ROWS), (False, N_ROWS // 2)])


def test_compare_bags_with_duplicates_spanning_multiple_blocks(spark):
    def create_duplicates(n):
        return spark.range(n).select(F.lit(None).cast("int").alias("value"))

    surplus = 3 * COPIES_PER_BLOCK + 1
    left = create_duplicates(COPIES_PER_BLOCK)
    right = create_duplicates(COPIES_PER_BLOCK + surplus)
    compared = compare_bags(left, right, "=", "<", ">")
    assert count_by_condition(compared, F.col("outcome")) == {
        "=": COPIES_PER_BLOCK,
        ">": surplus,
    }
