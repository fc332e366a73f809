from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

from tests.support.compare import collect_rows
from tests.support.tables import create_df, deduplicate_rows, read_table_rows
from tillworks.operators.communities import find_communities
from tillworks.plans.traffic.interest import product_communities


def reference_links(data_dir):
    events = deduplicate_rows(read_table_rows(data_dir, "shop_events"), "event_id")
    views = sorted(
        (row["device_id"], row["event_time"], row["event_id"], row["product_id"])
        for row in events
        if row["event_type"] == "product_view" and row["product_id"] is not None
    )
    adjacency = defaultdict(Counter)
    for (device, time, _, a), (next_device, next_time, _, b) in pairwise(views):
        if (
            device == next_device
            and a != b
            and next_time - time <= timedelta(minutes=30)
        ):
            adjacency[a][b] += 1
            adjacency[b][a] += 1
    return adjacency


def compute_communities(spark, edges):
    groups = defaultdict(set)
    edges_df = create_df(spark, "a INT, b INT, weight INT", edges)
    for node, community in collect_rows(find_communities(edges_df)):
        groups[str(community)].add(node)
    return sorted(map(sorted, groups.values()))


def test_communities_are_connected_and_have_high_modularity(spark, any_dir):
    adjacency = reference_links(any_dir)
    rows = collect_rows(product_communities(spark, any_dir))
    assert rows and sorted(row[0] for row in rows) == sorted(adjacency)
    communities = defaultdict(set)
    inner = Counter()
    total = Counter()
    for product, community, *_ in rows:
        communities[community].add(product)
    for product, community, size, total_weight, inner_weight in rows:
        members = communities[community]
        assert (community, size) == (min(members), len(members))
        assert total_weight == adjacency[product].total()
        assert inner_weight == sum(adjacency[product][member] for member in members)
        inner[community] += inner_weight
        total[community] += total_weight

    for community, members in communities.items():
        visited = {community}
        while (
            frontier := {neighbour for node in visited for neighbour in adjacency[node]}
            & members - visited
        ):
            visited |= frontier
        assert visited == members
    modularity = sum(
        inner[c] / total.total() - (total[c] / total.total()) ** 2 for c in communities
    )
    assert modularity >= (0.35 if len(rows) >= 300 else 0)


def test_splits_ring_of_cliques_and_keeps_star_as_one_community(spark):
    cliques = [list(range(start, start + 6)) for start in range(0, 30, 6)]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques]
    assert compute_communities(spark, edges) == cliques
    assert compute_communities(spark, [(0, leaf, 1) for leaf in range(1, 9)]) == [
        list(range(9))
    ]
