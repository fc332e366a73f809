import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import create_df
from tillworks.operators import slicing
from tillworks.operators.sequencing import (
    Sequencer,
    following,
    last_non_null,
    preceding,
    running_count,
    running_max,
    running_sum,
)
from tillworks.operators.slicing import DEFAULT_MIN_SLICE_ROWS, SLICE_COLUMN, Slicer


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a hot key, a hot null key and small keys, with long runs of nulls."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["heavy", None, str(rng.randrange(60))]),
            rng.choice([None, *range(20)]),
            row_id,
            rng.randrange(-9, 9) if rng.random() < 0.1 else None,
        )
        for row_id in range(600)
    ]
    return create_df(spark, "key STRING, time INT, id INT, value INT", rows)


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("sampled", ["everything", "a misleading part", "nothing"])
def test_scans_match_window_functions_regardless_of_sample(
    rows, tiny_slices, key, sampled
):
    samples = {
        "everything": rows,
        "a misleading part": rows.filter("time = 7"),
        "nothing": rows.limit(0),
    }
    scanned = Sequencer(samples[sampled], key, ["time", "id"]).scan(
        rows,
        {
            "number": running_count(),
            "total": running_sum("value"),
            "highest": running_max("value"),
            "highest_before": running_max("value", inclusive=False),
            "filled": last_non_null("value"),
            "filled_before": last_non_null("value", inclusive=False),
            "before": preceding("value"),
            "after": following("value"),
        },
        {"total_of_totals": running_sum("total")},
    )

    window = Window.partitionBy(*key).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        F.row_number().over(window),
        F.zeroifnull(F.sum("value").over(window)).alias("total"),
        F.max("value").over(window),
        F.max("value").over(preceding_window),
        F.last("value", True).over(window),
        F.last("value", True).over(preceding_window),
        F.lag("value").over(window),
        F.lead("value").over(window),
    ).select("*", F.sum("total").over(window))
    assert_same_rows(scanned, expected)


def test_hot_key_is_sliced_even_when_all_times_tie(spark):
    df = spark.range(3_000_000).select(
        "id",
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"),
        F.lit(0).alias("time"),
    )
    sliced = Slicer(df, ["key"], ["time", "id"]).assign(df)
    slice_sizes = dict(collect_rows(sliced.groupBy(SLICE_COLUMN).count()))
    assert slice_sizes.pop(0) == 2_000_000
    assert max(slice_sizes.values()) < 2.5 * DEFAULT_MIN_SLICE_ROWS


def test_physical_plan_stays_small_with_thousands_of_slices(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(slicing, "SLICES_PER_PARTITION", 4000)
    df = spark.range(200_000).withColumn("key", F.col("id") % 2)
    scanned = Sequencer(df, ["key"], ["id"]).scan(
        df,
        {"before": preceding("id")},
        {"steps": running_sum(F.col("id") - F.col("before"))},
    )
    assert len(get_physical_plan(scanned)) < 200_000
    assert scanned.filter("steps = id - key").count() == 200_000


def test_distinct_scan_deduplicates_small_and_hot_keys(rows, tiny_slices):
    duplicated = rows.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("id") % 3))
    ).drop("col")
    sequencer = Sequencer(rows, ["key"], ["id"])
    counts = sequencer.scan(
        duplicated,
        {"n": running_count()},
        distinct=True,
        finish=lambda df: df.groupBy("key").max("n"),
    )
    assert_same_rows(counts, rows.groupBy("key").count())


@pytest.mark.parametrize("n_copies, n_shuffles", [(2, 1), (300_000, 2)])
def test_heavily_duplicated_rows_are_deduplicated_before_repartition(
    spark, n_copies, n_shuffles
):
    row_id = F.greatest("id", F.lit(n_copies - 1))
    df = spark.range(900_000).select((row_id % 2).alias("key"), row_id.alias("id"))
    slicer = Slicer(df, ["key"], ["id"])
    gathered = slicer.gather(slicer.assign(df), DataFrame.distinct)
    assert get_physical_plan(gathered).count("Exchange hashpartitioning") == n_shuffles
    assert gathered.count() == 900_000 - n_copies + 1


def test_table_without_hot_keys_is_not_sliced(spark):
    df = spark.range(500_000).withColumn("key", F.col("id") % 1000)
    assert not Slicer(df, ["key"], ["id"]).has_heavy_keys


def test_replicate_covers_each_assigned_slice_exactly_once(rows, tiny_slices):
    slicer = Slicer(rows, ["key"], ["id"])
    replicas = collect_rows(slicer.replicate(rows.select("key").distinct()))
    assert len(set(replicas)) == len(replicas)
    assert set(collect_rows(slicer.assign(rows).select("key", SLICE_COLUMN))) <= set(
        replicas
    )
