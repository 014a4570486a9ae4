"""Iterative graph algorithms: connected components, pointer chain resolution and multi-source shortest paths.

Each algorithm runs until convergence, with no iteration limit. Every iteration is materialized to shared
scratch storage, so query plans stay short and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators import graph_kernels
from careatlas.operators.joins import fits_broadcast, lookup_join
from careatlas.operators.rows import repartition_if_small
from careatlas.storage.scratch import materialize, materialize_and_release

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_kernels)

# Number of edges a task buffers in memory at a time.
EDGES_AT_ONCE = 2_000_000

# Pointer jumps over broadcast links need no shuffle, so each iteration performs several.
MAX_BROADCAST_JUMPS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the edges ``(a, b)``. A component's id is one of its nodes.

    Each task contracts its local edges, and only nodes assigned different roots by different tasks produce
    edges for the next iteration. Roots are ranked by a reseeded hash in each iteration, so the graph shrinks
    by a constant factor regardless of its shape. The edges of a high-degree node are split across tasks.
    """
    iterations = [_contract_edges(edges, seed=0)]
    while not (conflicts := iterations[-1].filter("root != component")).isEmpty():
        iterations.append(
            _contract_edges(
                conflicts.selectExpr("root AS a", "component AS b").distinct(),
                seed=len(iterations),
            )
        )

    components, *earlier_iterations = (
        contracted.filter("root = component").select("node", "component").distinct()
        for contracted in reversed(iterations)
    )
    for members in earlier_iterations:
        component_mapping = components.selectExpr(
            "node AS component", "component AS joined"
        )
        members = lookup_join(
            members, component_mapping, ["component"], "left", spread_by=["node"]
        )
        components = materialize_and_release(
            components,
            members.selectExpr("node", "coalesce(joined, component) AS component"),
        )
    return components


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Compute each node's local ``root`` in every task that sees it, and take the minimum as its ``component``."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .hint("rebalance", "a")
        .sortWithinPartitions("a", "b")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
        )
    )
    merge_partition = partial(graph_kernels.merge_edges, edges_at_once=EDGES_AT_ONCE)
    roots = ranked_edges.mapInArrow(
        merge_partition, f"node {node_type}, root {node_type}"
    )
    # Even a high-degree node has only one row per task here, so the window is not skewed.
    return materialize(
        roots.withColumn("component", F.min("root").over(Window.partitionBy("node")))
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``(node, target)`` link to its terminal node, assuming at most one outgoing link per node.

    Returns ``node``, the terminal node as ``target``, and the ``hops`` to it. The last two are null for a
    chain that enters a cycle. Pointer jumping keeps the number of iterations logarithmic in the length of
    the longest chain. Once an iteration resolves no more chains, only cyclic ones remain.
    """
    chains = materialize(
        links.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    previous_count = None
    unresolved_count = chains.count()
    while unresolved_count and unresolved_count != previous_count:
        next_links = chains.toDF("target", "next_target", "next_hops", "next_ended")
        unresolved = chains.filter("NOT ended")
        for _ in range(MAX_BROADCAST_JUMPS if fits_broadcast(next_links) else 1):
            unresolved = lookup_join(
                unresolved, next_links, ["target"], "left", spread_by=["node"]
            ).selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        chains = materialize_and_release(
            chains, chains.filter("ended").unionByName(unresolved)
        )
        previous_count = unresolved_count
        unresolved_count = chains.filter("NOT ended").count()
    return chains.selectExpr(
        "node", "if(ended, target, NULL) AS target", "if(ended, hops, NULL) AS hops"
    )


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, region_of: Callable[[str], Column]
) -> DataFrame:
    """Find the ``source`` with the fewest ``hops`` for each ``node`` and ``kind``. Ties go to the lowest source.

    ``links`` has ``(link, node)`` rows, where nodes sharing a link are one hop apart. ``sources`` has
    ``(node, kind)`` rows. ``region_of`` partitions the nodes into regions that each fit in one task. Each
    iteration searches every region fully, so another is needed only if a route improves by crossing a region
    boundary. Unreachable nodes are omitted.
    """
    link_window = Window.partitionBy("link")
    link_stats = {
        "nodes": F.count("*").over(link_window),
        "regions": F.collect_set(region_of("node")).over(link_window),
    }
    links = links.withColumns(link_stats).filter("nodes > 1")
    links = materialize(
        links.select(F.explode("regions").alias("region"), "link", "node")
    )
    routes = sources.selectExpr("0 AS hops", "node AS source", "node", "kind")
    while True:
        known_routes = routes.select(
            "hops", "source", "node", "kind", region_of("node").alias("region")
        )
        by_region = [
            repartition_if_small(df, "region").groupBy("region")
            for df in (known_routes, links)
        ]
        extended_routes = (
            by_region[0]
            .cogroup(by_region[1])
            .applyInArrow(graph_kernels.extend_routes, known_routes.schema)
        )
        crosses_region = (F.col("region") != region_of("node")).alias("crossed")
        best_routes = extended_routes.groupBy("node", "kind").agg(
            F.min(F.struct("hops", "source", crosses_region)).alias("best")
        )
        routes = materialize_and_release(
            routes, best_routes.select("node", "kind", "best.*")
        )
        if routes.filter("crossed").isEmpty():
            return routes.drop("crossed")
