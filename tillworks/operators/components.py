"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.chunks import map_chunks
from tillworks.operators.lookup import lookup
from tillworks.sources.workspace import (
    materialize,
    materialize_with_count,
    delete_scratch_tables,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``vertex`` an opaque ``component`` label shared by all connected vertices.

    ``edges`` has the integer columns ``a`` and ``b``. Vertices without an edge to another vertex
    are omitted.

    Each pass relabels every vertex with the lowest hash reachable over the edges within one task,
    then merges vertices with the same id. The graph never grows and is expected to lose a constant
    fraction of its vertices per pass, so even a long chain takes only O(log n) passes. High-degree
    vertices are only aggregated over or looked up, never expanded.
    """
    edges = materialize(_normalize_edges(edges))
    id_mappings = []
    while True:
        id_mappings.append(materialize(_assign_new_ids(edges)))
        contracted, n_edges = materialize_with_count(_contract(edges, id_mappings[-1]))
        delete_scratch_tables(edges)
        edges = contracted
        if not n_edges:
            break

    # A component's label is the pass in which it contracted to one vertex, plus that vertex's id.
    labels = None
    for pass_idx, mapping in reversed(list(enumerate(id_mappings))):
        label = F.struct(F.lit(pass_idx).alias("pass"), "new_id")
        if labels is not None:
            mapping = mapping.join(labels.toDF("new_id", "component"), "new_id", "left")
            label = F.coalesce("component", label)
        labels = mapping.select("vertex", label.alias("component"))
    return labels


def group_by_shared_values(
    links: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Group members that are transitively connected through shared values.

    ``links`` pairs an integer ``member_col`` with a nullable ``value_col``. Returns one row per
    member with its group's ``group_id`` (the smallest member), ``n_members`` and ``n_shared``.

    Each value is represented by its smallest member, which halves path lengths and keeps values
    that have only one member out of the graph.
    """
    links = materialize(links.select(member_col, value_col).distinct())
    non_null_links = links.dropna()
    anchors = non_null_links.groupBy(value_col).agg(F.min(member_col).alias("anchor"))
    components = connected_components(
        lookup(non_null_links, anchors, [value_col])
        .select(member_col, "anchor")
        .toDF("a", "b")
    )
    # A member that is not in the graph forms a singleton group.
    singleton_id = F.when(F.col("component").isNull(), F.col(member_col)).alias("alone")
    members = materialize(
        links.select(member_col, F.lit(0).alias("n_anchored"))
        .union(anchors.select("anchor", F.lit(1)))
        .groupBy(member_col)
        .agg(F.sum("n_anchored").alias("n_anchored"))
        .join(components.toDF(member_col, "component"), member_col, "left")
        .select(
            member_col, "n_anchored", F.struct("component", singleton_id).alias("group")
        )
    )
    groups = members.groupBy("group").agg(
        F.min(member_col).alias("group_id"),
        F.count("*").alias("n_members"),
        F.sum("n_anchored").alias("n_shared"),
    )
    return lookup(members, groups, ["group"]).drop("group", "n_anchored")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    a, b = (F.col(endpoint).cast("bigint") for endpoint in ("a", "b"))
    return (
        edges.filter(a != b)
        .select(F.least(a, b), F.greatest(a, b))
        .toDF("a", "b")
        .distinct()
    )


def _assign_new_ids(edges: DataFrame) -> DataFrame:
    # On a single 64-bit integer xxhash64 is a permutation, so different ids never collide.
    hashed = edges.select(
        "a", "b", F.xxhash64("a").alias("x"), F.xxhash64("b").alias("y")
    )
    candidate_ids = map_chunks(hashed, _lowest_reachable_hashes, ["vertex", "new_id"])
    return candidate_ids.groupBy("vertex").agg(F.min("new_id").alias("new_id"))


def _lowest_reachable_hashes(edges: np.ndarray) -> np.ndarray:
    """Run union-find over rows of two vertices and their hashes; the lowest hash is the root."""
    hashes, first_idx, pairs = np.unique(
        edges[:, 2:].ravel(), return_index=True, return_inverse=True
    )
    pairs = pairs.reshape(-1, 2)
    root = np.arange(len(hashes))
    while len(pairs):
        np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return np.column_stack([edges[:, :2].ravel()[first_idx], hashes[root]])


def _contract(edges: DataFrame, new_ids: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(new_ids.toDF(endpoint, "new_id"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("new_id", endpoint)
    return _normalize_edges(edges)
