"""The steps of the graph operators that run inside one task, on that task's share of the edges."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def merge_edges(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Turn edges into ``(node, root)`` rows, holding only about ``edges_at_once`` of them in memory."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= edges_at_once:
            yield _find_roots(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield _find_roots(pa.Table.from_batches(held))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """For each node, the lowest-ranked node that these edges connect it to."""
    ends = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks).dictionary_encode()
    codes = ends.indices.to_numpy()
    rank = np.empty(len(ends.dictionary), dtype=np.int64)
    rank[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    by_rank = np.argsort(rank, kind="stable")
    a, b = np.split(np.argsort(by_rank)[codes], 2)
    nodes = ends.dictionary.take(by_rank)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(find_min_connected_nodes(a, b, len(rank)))}
    )


def find_min_connected_nodes(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0 to ``nodes - 1``, the lowest node that the edges ``(a, b)`` connect it to."""
    root = np.arange(nodes)
    while (apart := root[a] != root[b]).any():
        a, b = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := root[root], root):
            root = above
    return root


def extend_routes(routes: pa.Table, links: pa.Table) -> pa.Table:
    """Follow one region's links from its known routes; the best ``(hops, source)`` per ``node`` and ``kind``."""
    links_of = defaultdict(set)
    nodes_of = defaultdict(list)
    for link, node in zip(links["link"].to_pylist(), links["node"].to_pylist()):
        links_of[node].add(link)
        nodes_of[link].append(node)
    names = ["hops", "source", "node", "kind", "region"]
    queue = sorted(zip(*(routes[name].to_pylist() for name in names)))
    best, followed = {}, defaultdict(set)
    while queue:
        route = hops, source, node, kind, region = heapq.heappop(queue)
        if (node, kind) in best:
            continue
        best[node, kind] = route
        for neighbour in {
            other
            for link in links_of[node] - followed[kind]
            for other in nodes_of[link]
        }:
            heapq.heappush(queue, (hops + 1, source, neighbour, kind, region))
        followed[kind] |= links_of[node]
    schema = routes.select(names).schema
    return (
        pa.table(list(zip(*best.values())), schema=schema)
        if best
        else schema.empty_table()
    )
