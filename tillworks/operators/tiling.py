"""Partition a table into similarly sized tiles that each span a narrow range of two columns.

Rows are range-partitioned into strips by one column, and each strip into tiles by the other; see
Leutenegger, Lopez and Edgington, "STR: a simple and efficient algorithm for R-tree packing", 1997.
The boundaries are computed from a sample, so assigning a row to its tile needs no shuffle.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions import pushdown_barrier
from tillworks.operators.slicing import count_preceding_cuts
from tillworks.sources.workspace import materialize

# At this sample size, tile sizes vary by about 5%.
SAMPLES_PER_TILE = 400


def with_tiles(
    rows: DataFrame,
    across: str,
    along: str,
    lot: Column,
    n_rows: int,
    max_tiles: int,
    name: str,
) -> DataFrame:
    """Add a 1-based tile id as column ``name``, using close to but at most ``max_tiles`` tiles.

    ``lot`` is a hash that differs even between identical rows. It drives sampling and breaks ties,
    so skewed values cannot overfill a tile. Only the boundaries are broadcast, one per tile.
    """
    n_strips = isqrt(max_tiles - 1) + 1
    tiles_per_strip = max_tiles // n_strips
    columns = rows.columns
    rows = rows.withColumn("_lot", lot)
    strip_sort_key = F.struct(across, along, "_lot")
    tile_sort_key = F.struct(along, across, "_lot")

    def is_sampled(n_tiles: int) -> Column:
        return F.pmod("_lot", 2**40) < 2**40 * SAMPLES_PER_TILE * n_tiles / max(
            n_rows, 1
        )

    sample = materialize(
        rows.filter(is_sampled(max_tiles)).select(across, along, "_lot")
    )
    strip_bounds = materialize(
        _cuts(sample.filter(is_sampled(4 * n_strips)), [], strip_sort_key, n_strips)
    )

    def with_strip(df: DataFrame) -> DataFrame:
        bucketed = count_preceding_cuts(
            df.withColumn("_cuts", strip_bounds.scalar()), strip_sort_key, n_strips
        )
        return bucketed.select(
            *df.columns, pushdown_barrier(F.col("_passed")).alias("_strip")
        )

    tile_bounds = _cuts(with_strip(sample), ["_strip"], tile_sort_key, tiles_per_strip)
    rows = with_strip(rows).join(F.broadcast(tile_bounds), "_strip", "left")
    tile_id = F.col("_strip") * tiles_per_strip + F.col("_passed") + 1
    return count_preceding_cuts(rows, tile_sort_key, tiles_per_strip).select(
        *columns, tile_id.alias(name)
    )


def _cuts(
    sample: DataFrame, partition_cols: list[str], sort_key: Column, n_buckets: int
) -> DataFrame:
    """Return, per partition, the sorted upper bounds of all equal-sized buckets except the last."""
    bucket = F.ntile(n_buckets).over(
        Window.partitionBy(partition_cols).orderBy(sort_key)
    )
    return (
        sample.withColumn("_part", bucket)
        .filter(F.col("_part") < n_buckets)
        .groupBy(*partition_cols, "_part")
        .agg(F.max(sort_key).alias("_cut"))
        .groupBy(partition_cols)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )
