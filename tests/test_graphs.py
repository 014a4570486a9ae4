"""Tests for the graph operators, checked against in-memory reference traversals."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from careatlas.operators.graphs import (
    connected_components,
    resolve_chains,
    find_nearest_sources,
)
from tests.support import make_df, sorted_rows


def distances_from(start, adjacency) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_on_long_path_star_and_random_graphs(spark, huge):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(400)]
    edges += [(1000, leaf) for leaf in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(300)
    ] * 2
    edges += [(3000, 3000)]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)

    actual = sorted_rows(connected_components(make_df(spark, "a b", edges)))
    assert [node for node, _ in actual] == sorted(adjacency)
    members = defaultdict(set)
    for node, component in actual:
        members[component].add(node)
    assert all(
        nodes == distances_from(component, adjacency).keys()
        for component, nodes in members.items()
    )


def test_resolves_long_converging_and_cyclic_chains(spark, huge):
    edges = {i: i + 1 for i in range(300)}
    edges |= dict.fromkeys(range(1000, 1200), 150)
    edges |= {
        2000: 2000,
        2001: 2002,
        2002: 2003,
        2003: 2001,
        **{i: i - 1 for i in range(2004, 2050)},
    }

    def traverse(start: int) -> tuple:
        node, visited = start, set()
        while node in edges and node not in visited:
            visited.add(node)
            node = edges[node]
        return (start, None, None) if node in visited else (start, node, len(visited))

    assert sorted_rows(
        resolve_chains(make_df(spark, "node target", edges.items()))
    ) == [*map(traverse, sorted(edges))]


def test_nearest_sources_match_bfs_across_partition_boundaries(spark, huge):
    rng = random.Random(1)
    links = [rng.sample(range(60), rng.choice([1, 2, 2, 2, 4])) for _ in range(45)]
    sources = [
        (node, kind)
        for kind, count in (("common", 9), ("rare", 1))
        for node in rng.sample(range(70), count)
    ]
    adjacency = defaultdict(set)
    for nodes in links:
        for node in nodes:
            adjacency[node].update(nodes)
    reachable_sources = defaultdict(list)
    for source, kind in sources:
        for node, hops in distances_from(source, adjacency).items():
            reachable_sources[node, kind].append((hops, source))

    memberships_df = make_df(
        spark,
        "link node",
        [(link, node) for link, nodes in enumerate(links) for node in nodes],
    )
    nearest_df = find_nearest_sources(
        memberships_df, make_df(spark, "node kind", sources), lambda col: F.col(col) % 3
    )
    assert sorted_rows(nearest_df) == sorted(
        (*key, *min(candidates)) for key, candidates in reachable_sources.items()
    )
