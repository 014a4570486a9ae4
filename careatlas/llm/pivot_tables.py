"""Find all fingerprints within a small Hamming distance of each other, using their distances to fixed pivots.

By the triangle inequality, two fingerprints within ``d`` bits differ by at most ``d`` in their distance to every
pivot. Pairs that exceed this bound for any pivot are pruned, and the remaining candidates are verified.

To avoid an all-pairs comparison, fingerprints are also bucketed into cells. The pivots lie along walks that flip
one four-bit segment per step, so the distance delta of a step depends on that segment alone. ``d`` differing
bits affect at most ``d`` segments. If the segments are split into ``d + 1`` groups, a matching pair therefore has
equal deltas throughout at least one group, and shares that group's cell. Oversized cells are split recursively on
their remaining segments, so cells stay small and no pair is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.graph_kernels import find_min_connected_nodes
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import union_all
from careatlas.storage.scratch import materialize

NUM_SEGMENTS = 16
PIVOTS_PER_WALK = NUM_SEGMENTS + 1

# Each start value repeats one row of a 4 x 4 Hadamard matrix. The walks therefore stay 32 bits apart, and together
# their four distance deltas uniquely identify each of a segment's sixteen values.
WALK_STARTS = (
    0x0000000000000000,
    0x5555555555555555,
    0x3333333333333333,
    0x6666666666666666,
)
PIVOTS = np.array(
    [
        start ^ ((1 << 4 * step) - 1)
        for start in WALK_STARTS
        for step in range(PIVOTS_PER_WALK)
    ],
    np.uint64,
)

# Cells with more fingerprints than this are split. A cell with only ``d`` segments left holds at most 16 ** d.
CELL_LIMIT = 2_048
MAX_HAMMING_DISTANCE = 4


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Each task reduces its verified pairs to a spanning forest, which preserves the connected components. Even a
    dense cluster of near-duplicates therefore produces no more edges than it has cell entries.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_HAMMING_DISTANCE} bits")
    distances_sql = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in PIVOTS.view(np.int64)
    )
    to_split = materialize(
        fingerprints.selectExpr("fingerprint", f"array({distances_sql}) AS distances")
    )
    to_split = to_split.selectExpr(
        "*", "0L AS cell", f"sequence(0, {NUM_SEGMENTS - 1}) AS segments"
    )

    leaf_entries = []
    while True:
        entries = _split_cells(to_split, groups=max_distance + 1)
        cell_sizes = (
            entries.filter(F.size("segments") > max_distance).groupBy("cell").count()
        )
        oversized = materialize(
            cell_sizes.filter(F.col("count") > CELL_LIMIT).select("cell")
        )
        if oversized.isEmpty():
            break
        leaf_entries.append(
            lookup_join(
                entries, oversized, ["cell"], "left_anti", spread_by=["fingerprint"]
            )
        )
        to_split = materialize(
            lookup_join(
                entries, oversized, ["cell"], "left_semi", spread_by=["fingerprint"]
            )
        )

    cells = (
        union_all([*leaf_entries, entries])
        .select("cell", "fingerprint", "distances")
        .repartition("cell")
    )
    sorted_cells = cells.sortWithinPartitions("cell", F.col("distances")[0])
    return sorted_cells.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "a bigint, b bigint"
    )


def _split_cells(entries: DataFrame, groups: int) -> DataFrame:
    """Split each entry's remaining segments into groups round-robin, and assign it to one new cell per group."""
    walk_offsets = range(0, len(PIVOTS), PIVOTS_PER_WALK)
    deltas_sql = ", ".join(
        f"distances[segment + {offset + 1}] - distances[segment + {offset}]"
        for offset in walk_offsets
    )
    group_segments_sql = (
        f"filter(segments, (segment, place) -> place % {groups} = part)"
    )
    return entries.selectExpr(
        "*", f"explode(sequence(0, {groups - 1})) AS part"
    ).selectExpr(
        "fingerprint",
        "distances",
        f"xxhash64(cell, part, transform({group_segments_sql}, segment -> xxhash64({deltas_sql}))) AS cell",
        f"filter(segments, (segment, place) -> place % {groups} != part) AS segments",
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link sorted entries within each cell. A batch's last cell is buffered, as it may continue in the next batch."""
    buffered = []
    for batch in batches:
        entries = pa.concat_batches([*buffered, batch])
        cells = entries["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield _spanning_edges(entries[:last_cell_start], max_distance)
        buffered = [entries[last_cell_start:]]
    yield from (_spanning_edges(entries, max_distance) for entries in buffered)


def _spanning_edges(entries: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    cells = entries["cell"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    distances = entries["distances"].flatten().to_numpy().reshape(-1, len(PIVOTS))
    values, node_ids = np.unique(fingerprints, return_inverse=True)
    left, edges = np.arange(len(cells)), []
    # Entries are sorted by first pivot distance, so scan successors only until that differs by more than max_distance.
    for gap in itertools.count(1):
        left = left[left + gap < len(cells)]
        left = left[
            (cells[left + gap] == cells[left])
            & (distances[left + gap, 0] - distances[left, 0] <= max_distance)
        ]
        candidates = left[
            np.abs(distances[left + gap] - distances[left]).max(axis=1) <= max_distance
        ]
        hamming = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + gap]).view(np.uint64)
        )
        edges.append(
            node_ids[candidates[hamming <= max_distance] + np.array([[0], [gap]])]
        )
        if not len(left):
            break
    roots = values[
        find_min_connected_nodes(*np.concatenate(edges, axis=1), len(values))
    ]
    return pa.record_batch({"a": values[roots != values], "b": roots[roots != values]})
