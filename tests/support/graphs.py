"""Reference implementations of graph algorithms for small inputs."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[vertex] for vertex in frontier)) - component
            )
        unvisited -= component
        components.append(component)
    return components


def solve_pagerank(
    weights: Mapping[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system."""
    nodes = {
        node: index
        for index, node in enumerate({node for edge in weights for node in edge})
    }
    size = len(nodes)
    transition = np.zeros((size, size))
    for (source, target), weight in weights.items():
        transition[nodes[source], nodes[target]] = weight
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - damping * transition.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(nodes, scores))
