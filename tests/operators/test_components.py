"""Test connected components against a depth-first search reference."""

import random
from collections import defaultdict

from bouncebook.operators.components import connected_components
from tests.comparison import values
from tests.made_up import make_df


def find_components_by_search(edges: list[tuple]) -> list[tuple]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    component_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return sorted(component_by_node.items())


def test_finds_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(2999, node) for node in range(2000, 2500)]
    random_edges = [
        (rng.randint(3000, 3400), rng.randint(3000, 3400)) for _ in range(200)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + random_edges
        + [(9000, 9000), (9001, None)]
    )
    assert values(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == find_components_by_search(edges)


def test_empty_graph_has_no_components(spark):
    components_df = connected_components(make_df(spark, "a int, b int", []))
    assert components_df.columns == ["node", "component"]
    assert components_df.isEmpty()
