"""Detect heavy (skewed) keys and range-partition each into ordered slices of similar size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions import pushdown_barrier
from tillworks.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Session config for the minimum target slice size; a single task can easily sort this many rows.
MIN_SLICE_ROWS_KEY = "spark.tillworks.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Slices are hash-partitioned, so using several per shuffle partition evens out collisions.
SLICES_PER_PARTITION = 8
# Bounds the size of the sample and of all broadcast data, regardless of table size.
MAX_CUTS = 50_000
SAMPLES_PER_SLICE = 20


class Slicer:
    """Computes cut points along ``order`` for the keys of ``df`` that are too large for one task.

    Null is treated as a regular key value. An empty ``key`` treats the whole table as one group.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ):
        self._key = list(key)
        self._position = F.struct(*order)
        self._heavy_keys: DataFrame | None = None
        self._most_cuts = 0
        self._has_heavy_ties = False
        n_rows = df.count() if n_rows is None else n_rows
        slice_rows = _target_slice_rows(df.sparkSession, n_rows)
        if n_rows > slice_rows:
            self._find_cuts(df, slice_rows)

    @property
    def has_heavy_keys(self) -> bool:
        """Whether any key is split into slices. If not, no method adds ``SLICE_COLUMN``."""
        return self._heavy_keys is not None

    @property
    def slice_key(self) -> list[str]:
        """The columns that identify a slice. A light key is a single slice."""
        return [*self._key, SLICE_COLUMN] if self.has_heavy_keys else self._key

    def split(self, df: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """Return light-key rows and heavy-key rows with slice IDs; None if a side has no keys."""
        if not self.has_heavy_keys:
            return df, None
        light = self._join_cuts(df, "left_anti") if self._key else None
        return light, self._locate(df, "inner")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: 0 for light keys, else a unique slice ID ascending within a key."""
        return self._locate(df, "left") if self.has_heavy_keys else df

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key, for joining with ``assign`` output."""
        if not self.has_heavy_keys:
            return df
        first_id = F.zeroifnull("_first")
        slice_ids = F.sequence(first_id, first_id + F.zeroifnull(F.array_size("_cuts")))
        return self._join_cuts(df, "left").select(
            *df.columns, F.explode(slice_ids).alias(SLICE_COLUMN)
        )

    def gather(
        self, sliced: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition by slice and deduplicate rows with the aggregation ``merge``.

        The two steps normally share one shuffle. Cut points cannot separate duplicates, however, so
        if the sample shows a row with enough duplicates to fill a slice, ``merge`` runs first.
        """
        if self._has_heavy_ties:
            return merge(sliced).repartition(*self.slice_key)
        return merge(sliced.repartition(*self.slice_key))

    def _find_cuts(self, df: DataFrame, slice_rows: int) -> None:
        stride = min(SAMPLES_PER_SLICE, slice_rows)
        row_number = F.row_number().over(Window.partitionBy(*self._key).orderBy("_cut"))
        cuts = F.sort_array(F.collect_set("_cut"))
        heavy_keys = (
            df.sample(stride / slice_rows, seed=0)
            .select(*self._key, self._position.alias("_cut"))
            .withColumn("_place", row_number)
            .filter(F.col("_place") % stride == 0)
            .groupBy(*(F.col(name).alias(f"_heavy_{name}") for name in self._key))
            .agg(cuts.alias("_cuts"), (F.size(cuts) < F.count("*")).alias("_tied"))
            .filter(F.size("_cuts") > 0)
        )
        # Collect to the driver so that all later stages and retries use the same cut points.
        collected = heavy_keys.toArrow()
        if collected.num_rows:
            self._most_cuts = max(len(cuts) for cuts in collected["_cuts"])
            self._has_heavy_ties = any(collected["_tied"].to_pylist())
            first_ids = [
                1 + index * (self._most_cuts + 1) for index in range(collected.num_rows)
            ]
            self._heavy_keys = df.sparkSession.createDataFrame(
                collected.append_column("_first", [first_ids]),
                heavy_keys.schema.add("_first", "long"),
            )

    def _locate(self, df: DataFrame, how: str) -> DataFrame:
        indexed = count_preceding_cuts(
            self._join_cuts(df, how), self._position, self._most_cuts
        )
        # A slice filter pushed down through the binary search would triple in size at every step.
        slice_id = pushdown_barrier(F.zeroifnull("_first") + F.col("_passed"))
        return indexed.select(*df.columns, slice_id.alias(SLICE_COLUMN))

    def _join_cuts(self, df: DataFrame, how: str) -> DataFrame:
        if not self._key:
            cuts = self._heavy_keys.select("_cuts").scalar()
            return df.withColumns({"_cuts": cuts, "_first": F.lit(1).cast("bigint")})
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_heavy_{name}")) for name in self._key
        ]
        return df.join(F.broadcast(self._heavy_keys), join_condition, how)


def count_preceding_cuts(df: DataFrame, sort_key: Column, max_cuts: int) -> DataFrame:
    """Add ``_passed``, the number of a row's sorted ``_cuts`` that are less than its sort key.

    Uses a binary search, unrolled so that it stays within whole-stage code generation.
    """
    n_preceding = F.col("_passed")
    result = df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        probe = n_preceding + 2**bit
        is_after_cut = F.get("_cuts", probe - 1) < sort_key
        result = result.withColumn(
            "_passed", F.when(is_after_cut, probe).otherwise(n_preceding)
        )
    return result


def _target_slice_rows(spark: SparkSession, n_rows: int) -> int:
    n_slices = min(get_shuffle_partitions(spark) * SLICES_PER_PARTITION, MAX_CUTS)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(n_rows // n_slices + 1, min_rows)
