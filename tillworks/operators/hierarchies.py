"""Traverse hierarchies of any depth, including ones with cycles, using pointer jumping.

``edges`` has one row per ``node`` with its ``parent``. A node whose parent is null or missing from
the table is a root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.workspace import materialize_with_metrics

# All jumps in a pass join against the same table, so that table is shuffled only once.
JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``, both null if it leads to a cycle."""
    pointers = _null_missing_parents(edges).select(
        "node",
        F.coalesce("parent", "node").alias("reached"),
        F.col("parent").isNotNull().cast("bigint").alias("depth"),
        F.col("parent").isNull().alias("arrived"),
    )
    resolved = pointers.limit(0)
    while True:
        pointers, counts = materialize_with_metrics(
            pointers,
            arrived=F.count_if("arrived"),
            walking=F.count_if(~F.col("arrived")),
        )
        resolved = resolved.union(pointers.filter("arrived"))
        pending = pointers.filter(~F.col("arrived"))
        # Depths are contiguous, so if a pass resolves no nodes, the rest all lead to cycles.
        if not counts["walking"] or not counts["arrived"]:
            break
        pointers = pending
        jump_table = resolved.union(pending)
        for _ in range(JUMPS_PER_PASS):
            pointers = _jump_pointers(pointers, jump_table)
    return resolved.select("node", F.col("reached").alias("root"), "depth").unionByName(
        pending.select("node"), allowMissingColumns=True
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``ancestor`` with its ``distance`` (0 for the node itself)."""
    parents = _null_missing_parents(edges)
    self_pairs = parents.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    )
    pairs = self_pairs.union(parents.dropna().withColumn("distance", F.lit(1)))
    stride = 1
    while True:
        is_frontier = F.col("distance") == stride
        pairs, counts = materialize_with_metrics(
            pairs, farthest=F.count_if(is_frontier)
        )
        if not counts["farthest"]:
            return pairs
        extended = (
            pairs.filter(is_frontier)
            .join(pairs.toDF("ancestor", "onward", "further"), "ancestor")
            .select("node", "onward", F.col("further") + stride)
        )
        pairs = (
            pairs.union(extended)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        stride *= 2


def _jump_pointers(pointers: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Replace each node's pointer with its target's pointer in ``jump_table``, summing depths."""
    return (
        pointers.drop("arrived")
        .join(jump_table.toDF("reached", "onward", "further", "arrived"), "reached")
        .select(
            "node",
            F.col("onward").alias("reached"),
            (F.col("depth") + F.col("further")).alias("depth"),
            "arrived",
        )
    )


def _null_missing_parents(edges: DataFrame) -> DataFrame:
    nodes = edges.select(F.col("node").alias("known"))
    return edges.join(nodes, F.col("parent") == F.col("known"), "left").select(
        "node", F.col("known").alias("parent")
    )
