"""Community detection by modularity optimization, using a parallel Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks", 2008, and Lu, Halappanavar
and Kalyanaraman, "Parallel heuristics for scalable community detection", 2015.

In each round a random fraction of the nodes move to the neighbouring community with the highest
modularity gain. Concurrent moves can conflict, so a round that lowers modularity is rolled back and
retried with a smaller fraction. Once the remaining gain is small, each community is contracted to
one node. High-degree nodes are only aggregated over or looked up; their edges are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.components import connected_components
from tillworks.operators.lookup import lookup
from tillworks.sources.workspace import (
    materialize,
    materialize_with_metrics,
    delete_scratch_tables,
)

MOVE_FRACTION = 0.7
# The graph is contracted when the total modularity gain of all candidate moves falls below
# MIN_GAIN, or after ROUNDS_PER_LEVEL rounds at the latest.
MIN_GAIN = 0.005
ROUNDS_PER_LEVEL = 8


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` an opaque ``community`` label. The result is deterministic.

    ``edges`` has distinct integer endpoints ``a`` and ``b`` and a positive integer ``weight``;
    weights of duplicate edges are summed. Each community is connected, and modularity is at least 0.
    """
    edges, metrics = materialize_with_metrics(edges, volume=2 * F.sum("weight"))
    arcs = to_bidirectional_edges(edges)
    levels = []
    modularity = 0
    while metrics["volume"]:
        members, modularity, has_improved = _local_moves(
            arcs, metrics["volume"], len(levels)
        )
        if not has_improved:
            break
        levels.append(members)
        contracted = (
            _join_communities(arcs, members)
            .groupBy("of_a", "of_b")
            .agg(F.sum("weight"))
        )
        arcs = materialize(contracted.toDF("a", "b", "weight"))
    if modularity <= 0:
        single_community = (
            to_bidirectional_edges(edges)
            .selectExpr("a AS node", "0 AS community")
            .distinct()
        )
        return _split_disconnected_communities(edges, single_community)

    members = levels.pop()
    for finer_level in reversed(levels):
        members = finer_level.toDF("node", "part").join(
            members.toDF("part", "community"), "part"
        )
        members = members.drop("part")
    return _split_disconnected_communities(edges, materialize(members))


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with its ``weight``."""
    return edges.select("a", "b", "weight").union(edges.select("b", "a", "weight"))


def _local_moves(
    arcs: DataFrame, volume: int, level: int
) -> tuple[DataFrame, float, bool]:
    """Return the best assignment found, its modularity, and whether it improves on singletons."""
    degrees = arcs.groupBy(F.col("a").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    best, best_metrics = _evaluate_communities(
        arcs, degrees.withColumn("community", F.col("node")), volume
    )
    fraction, has_improved = MOVE_FRACTION, False
    for attempt in range(ROUNDS_PER_LEVEL):
        if best_metrics["on_offer"] < MIN_GAIN:
            break
        should_move = (
            F.pmod(F.xxhash64("node", F.lit(level), F.lit(attempt)), 1000)
            < 1000 * fraction
        )
        community = F.when(should_move, F.col("preferred")).otherwise(
            F.col("community")
        )
        moved = best.select("node", "degree", community.alias("community"))
        candidate, metrics = _evaluate_communities(arcs, moved, volume)
        if metrics["modularity"] > best_metrics["modularity"]:
            best, candidate, best_metrics, has_improved = candidate, best, metrics, True
        elif metrics["modularity"] < best_metrics["modularity"]:
            fraction /= 2
        delete_scratch_tables(candidate)
    return best.select("node", "community"), best_metrics["modularity"], has_improved


def _evaluate_communities(
    arcs: DataFrame, members: DataFrame, volume: int
) -> tuple[DataFrame, dict]:
    """Find each node's ``preferred`` community, the ``modularity`` and the gain (``on_offer``).

    A node's affinity to a community is the edge weight between them minus the expected weight.
    """
    totals = members.groupBy("community").agg(F.sum("degree").alias("total"))
    members = lookup(members, totals, ["community"]).select(
        "node", "degree", "community", "total"
    )
    links = (
        arcs.join(members.drop("degree").toDF("b", "option", "option_total"), "b")
        .groupBy(F.col("a").alias("node"), "option", "option_total")
        .agg(
            F.sum("weight").alias("weight"), F.expr("sum(if(a = b, weight, 0)) AS loop")
        )
        .join(members, "node")
    )
    is_current = F.col("option") == F.col("community")
    degree_share = F.col("degree") / volume
    affinity = F.col("weight") - degree_share * F.col("option_total")
    candidate = F.struct(affinity.alias("pull"), F.xxhash64("option"), "option")
    nodes = links.groupBy(members.columns).agg(
        F.max(F.when(~is_current, candidate)).alias("offer"),
        F.sum(F.when(is_current, F.col("weight")).otherwise(0)).alias("inner"),
        F.sum("loop").alias("loop"),
    )
    current_affinity = (
        F.col("inner")
        - F.col("loop")
        - degree_share * (F.col("total") - F.col("degree"))
    )
    gain = F.greatest(F.col("offer.pull") - current_affinity, F.lit(0))
    preferred = F.when(gain > 0, F.col("offer.option")).otherwise(F.col("community"))
    terms = {
        "modularity": F.col("inner") - degree_share * F.col("total"),
        "on_offer": 2 * gain,
    }
    # Sum as decimals so that the result does not depend on row order.
    sums = {
        name: F.sum((term / volume).cast("decimal(18,16)"))
        for name, term in terms.items()
    }
    return materialize_with_metrics(nodes.withColumn("preferred", preferred), **sums)


def _join_communities(arcs: DataFrame, members: DataFrame) -> DataFrame:
    return arcs.join(members.toDF("a", "of_a"), "a").join(
        members.toDF("b", "of_b"), "b"
    )


def _split_disconnected_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Split communities that became disconnected when a node left. This only raises modularity."""
    components = connected_components(
        _join_communities(edges, members).filter("of_a = of_b")
    )
    singleton_id = F.when(F.col("part").isNull(), F.col("node")).alias("alone")
    nodes = members.join(components.toDF("node", "part"), "node", "left")
    return nodes.select("node", F.struct("part", singleton_id).alias("community"))
