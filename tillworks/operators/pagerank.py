"""Weighted PageRank with a guaranteed relative error bound for every node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.slicing import Slicer
from tillworks.sources.workspace import (
    materialize_with_count,
    materialize_with_metrics,
    delete_scratch_tables,
)

# Number of iterations between materializing the scores and checking for convergence.
STEPS_PER_CHECK = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return the ``out_weight`` and ``score`` of every ``node``. Scores sum to 1.

    ``edges`` has the columns ``source``, ``target`` and a positive ``weight``. A dangling node (one
    with no outgoing edges) distributes its score uniformly over all nodes.

    Teleportation and dangling nodes contribute the same ``base`` to every node, so the scores are
    proportional to the solution of ``score = base + damping * inflow`` for any ``base``. Once no
    score changes by more than ``e * base`` in an iteration, each is within a relative error ``e``
    of that solution.
    """
    edges, n_edges = materialize_with_count(edges)
    nodes, n_nodes = materialize_with_count(
        edges.select(F.col("source").alias("node"), "weight")
        .union(edges.select("target", F.lit(0)))
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"))
    )
    scores = nodes.withColumn("score", F.lit(1.0))
    if not n_nodes:
        return scores

    edges = edges.withColumnRenamed("source", "node")
    slicer = Slicer(edges, ["node"], ["target"], n_edges)
    # Partition once, splitting high-degree nodes into slices, so iterations shuffle only scores.
    transitions = slicer.assign(_build_transitions(edges, nodes, damping)).repartition(
        *slicer.slice_key
    )
    transitions = transitions.sortWithinPartitions(*slicer.slice_key).persist()
    base, checkpoints = 1 - damping, []
    try:
        # Spark uses a cached table's partitioning only after the cache has been populated.
        transitions.count()
        while True:
            for _ in range(STEPS_PER_CHECK):
                scores = _update_scores(scores, transitions, slicer, base)
            scores, metrics = materialize_with_metrics(
                scores,
                total=F.sum("score"),
                passed_on=F.sum(
                    F.when(F.col("out_weight") > 0, F.col("score") * damping)
                ),
                moved=F.max("moved"),
            )
            delete_scratch_tables(*checkpoints)
            checkpoints = [scores]
            # Normalizing the scores to sum to 1 can double their error.
            if metrics["moved"] <= base * tolerance / (2 + tolerance):
                normalized_score = F.col("score") / metrics["total"]
                return scores.select(
                    "node", "out_weight", normalized_score.alias("score")
                )
            # A base that keeps the total constant removes the slowest-decaying error component.
            base = (metrics["total"] - metrics["passed_on"]) / n_nodes
    finally:
        transitions.unpersist()


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability of each edge.

    Every node also gets a zero-weight self-loop, which keeps nodes without incoming edges in the
    result and carries each node's previous score into the next iteration.
    """
    probability = damping * F.col("weight") / F.col("out_weight")
    transitions = edges.join(nodes, "node").select(
        "node", "target", probability.alias("share")
    )
    self_loops = nodes.withColumns({"target": F.col("node"), "share": F.lit(0.0)})
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _update_scores(
    scores: DataFrame, transitions: DataFrame, slicer: Slicer, base: float
) -> DataFrame:
    new_score = F.sum(F.col("score") * F.col("share")) + base
    previous_score = F.max(F.when(F.col("out_weight").isNotNull(), F.col("score")))
    return (
        transitions.join(
            slicer.replicate(scores.select("node", "score")), slicer.slice_key
        )
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.max("out_weight").alias("out_weight"),
            new_score.alias("score"),
            F.abs(new_score - previous_score).alias("moved"),
        )
    )
