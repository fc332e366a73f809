import random
from itertools import pairwise

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import find_connected_components, solve_pagerank
from tests.support.tables import create_df
from tillworks.operators import chunks
from tillworks.operators.components import connected_components
from tillworks.operators.hierarchies import find_ancestors, find_roots
from tillworks.operators.pagerank import pagerank
from tillworks.session import settings_applied

LINKS_SCHEMA = "node BIGINT, parent BIGINT"


@pytest.fixture(params=[1, 500, chunks.CHUNK_ROWS])
def any_chunk_size(request, spark, monkeypatch):
    """Vary the chunk size from a single edge to the whole graph.

    Single-edge chunks simulate a huge graph whose edges are spread across many tasks.
    """
    monkeypatch.setattr(chunks, "CHUNK_ROWS", request.param)
    arrow_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(min(request.param, 100))
    }
    with settings_applied(spark, arrow_conf):
        yield


def test_connected_components_with_long_chain_hub_and_random_edges(
    spark, any_chunk_size
):
    rng = random.Random(2)
    chain = list(pairwise(rng.sample(range(-1000, 1000), 2000)))
    hub = [(5000, leaf) for leaf in range(4000, 6000)]
    random_edges = [
        (rng.randrange(10_000, 11_000), rng.randrange(11_000, 12_000))
        for _ in range(900)
    ]
    edges = chain + hub + random_edges + random_edges[:50]

    labels = collect_rows(
        connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    )
    groups = {}
    for vertex, component in labels:
        groups.setdefault(repr(component), []).append(vertex)
    assert sorted(map(sorted, groups.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_find_roots_with_deep_chain_and_cycles(spark):
    chain = [(0, 999_999), *((node, node - 1) for node in range(1, 300))]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2)]
    rootless = cycles + [(node, node + 1) for node in range(-80, -4)]
    result = find_roots(
        create_df(spark, LINKS_SCHEMA, [*chain, *rootless, (500, None)])
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in rootless
    ]
    assert_same_rows(result, [*expected, (500, 500, 0)])


def test_find_ancestors_returns_each_ancestor_once_in_a_cycle(spark):
    parents = {node: (node + 1) % 7 for node in range(7)} | {
        7: 0,
        8: 7,
        9: 9,
        10: 99,
        11: None,
    }
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    assert_same_rows(
        find_ancestors(create_df(spark, LINKS_SCHEMA, list(parents.items()))), expected
    )


def test_pagerank_with_hub_dangling_nodes_and_closed_cycle(spark, tiny_slices):
    weights = {(0, node): node for node in range(1, 60)} | {
        (node, 0): 1 for node in range(1, 30)
    }
    weights |= {(1, 100): 5, (100, 101): 1, (101, 100): 1, (200, 0): 1}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    result = pagerank(
        create_df(spark, "source BIGINT, target BIGINT, weight BIGINT", edges)
    )
    scores = dict(collect_rows(result.select("node", "score")))
    assert scores == pytest.approx(solve_pagerank(weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
