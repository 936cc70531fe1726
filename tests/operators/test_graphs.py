import random

from tallyhouse.operators.graphs import connected_components, resolve_chains
from tests.support import to_multiset, make_df


def test_resolve_chains_finds_roots_and_detects_cycles(spark):
    links = {node: node - 1 for node in range(1, 301)}
    links |= {400: 400, 401: 402, 402: 403, 403: 401, 404: 401, 410: 411, 411: 410}
    links |= dict.fromkeys(range(500, 600), 150)

    def find_root_and_depth(node):
        visited = set()
        while node in links:
            if node in visited:
                return None, None
            visited.add(node)
            node = links[node]
        return node, len(visited)

    resolved_df = resolve_chains(make_df(spark, "node int, target int", links.items()))
    assert to_multiset(resolved_df) == to_multiset(
        (node, *find_root_and_depth(node)) for node in links
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    random_edges = [
        (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)
    ]
    star_edges = [(900, leaf) for leaf in range(600, 800)]
    edges = [*zip(path, path[1:]), *random_edges, *star_edges, *star_edges, (950, 950)]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == to_multiset(expected)


def test_empty_graph_has_no_chains_or_components(spark):
    empty_df = make_df(spark, "node int, target int", [])
    assert resolve_chains(empty_df).isEmpty()
    assert connected_components(empty_df).isEmpty()
