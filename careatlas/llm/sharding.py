"""Sharding by a consistent-hash ring with virtual nodes and bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

A key maps to the next virtual node clockwise. If that node's shard is full, the following nodes are probed until
one has capacity. All keys in an arc share a probe sequence, so overflow is resolved on per-arc row counts, whose
number does not grow with the data. Each row's shard is then determined by its rank within its arc.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.columns import pack_rows, unpack_rows

# An arc with more rows than this is split into several window partitions (lanes) for ranking. The lane size grows
# as needed so that there are at most MAX_LANES more lanes than arcs.
ROWS_PER_LANE = 100_000
MAX_LANES = 200_000

RUN_COLUMNS = ("run_lane", "first_rank", "run_rows", "shard", "first_slot", "hops")


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions of all virtual nodes and the shard of each. Adding shards never moves a node."""
    node_names = (
        f"{shard}#{node}".encode()
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    positions = np.frombuffer(
        b"".join(hashlib.blake2b(name, digest_size=8).digest() for name in node_names),
        "<i8",
    )
    order = np.argsort(positions)
    return positions[order], order // virtual_nodes


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, the capacities sum to ``num_rows`` and differ by at most one."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in that shard (consecutive from 0), and its ``hops`` past full shards.

    No shard holds more than ``1 + slack`` times the mean, rounded up; without slack, row counts differ by at most
    one. With more slack, fewer rows are reassigned when rows or shards are added. The result does not depend on the
    order or the partitioning of the input.

    Every row gets a unique slot, even with a null or duplicate key. Rows with the same key are ordered, and
    distributed across tasks, by the tie-breaker columns ``ties``; rows that are still tied are interchangeable.
    Input columns with the name of an output column are overwritten. Empty input gives empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and one virtual node, and the slack cannot be negative"
        )
    positions, node_shards = build_hash_ring(num_shards, virtual_nodes)
    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit("turn"), key, *ties), 1)
    hashed_df = pack_rows(df, position=F.xxhash64(key), turn=sort_hash)

    lanes = np.ones(len(positions), dtype=np.int64)
    row_counts = _count_rows_per_lane(hashed_df, positions, lanes)
    total_rows = int(row_counts.sum())
    if row_counts.max() > (
        lane_size := max(ROWS_PER_LANE, math.ceil(total_rows / MAX_LANES))
    ):
        lanes = np.maximum(1, -(-row_counts // lane_size))
        row_counts = _count_rows_per_lane(hashed_df, positions, lanes)

    lane_arcs = np.repeat(np.arange(len(positions)), lanes)
    rank_ranges = df.sparkSession.createDataFrame(
        _allocate_rank_ranges(
            row_counts,
            lane_arcs,
            node_shards,
            compute_shard_capacities(total_rows, num_shards, slack),
        )
    )
    rank = (
        F.row_number().over(Window.partitionBy("lane").orderBy("turn", "position")) - 1
    )
    ranked_df = _with_lane(hashed_df, positions, lanes).withColumn("rank", rank)
    join_condition = F.expr(
        "lane = run_lane AND rank >= first_rank AND rank < first_rank + run_rows"
    )
    assigned_df = ranked_df.join(F.broadcast(rank_ranges), join_condition).selectExpr(
        "row",
        "int(shard) AS shard",
        "first_slot + rank - first_rank AS slot",
        "int(hops) AS hops",
    )
    return unpack_rows(assigned_df, "shard", "slot", "hops")


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write assigned rows to the new directory ``path`` as ``shard=S/block=B`` Parquet files, each sorted by slot.

    All columns are preserved. If ``block`` is already a column, underscores are appended to the partition column name.
    """
    block_col = "block"
    while block_col in map(str.lower, assigned_df.columns):
        block_col += "_"
    partitioned_df = assigned_df.withColumn(
        block_col, F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", block_col)
    partitioned_df.sortWithinPartitions("shard", block_col, "slot").write.partitionBy(
        "shard", block_col
    ).parquet(path)


def _with_lane(
    hashed_df: DataFrame, positions: np.ndarray, lanes: np.ndarray
) -> DataFrame:
    """Assign each row a ``lane`` within its arc, based on its ``turn`` hash. Lanes are numbered around the ring.

    The ring is also binned into equal sectors, so the arc lookup is an equi-join with about two candidates per row.
    """
    sector_bits = len(positions).bit_length()
    shift = 64 - sector_bits
    sector_ends = (
        np.arange(-(1 << sector_bits - 1), 1 << sector_bits - 1) << shift
    ) | ((1 << shift) - 1)
    high = np.union1d(positions, sector_ends)
    low = np.concatenate([[np.iinfo(np.int64).min], high[:-1] + 1])
    arc = np.searchsorted(positions, high) % len(positions)
    first_lane = np.cumsum(lanes) - lanes
    hash_ranges = hashed_df.sparkSession.createDataFrame(
        pa.table(
            {
                "sector": high >> shift,
                "low": low,
                "high": high,
                "first": first_lane[arc],
                "lanes": lanes[arc],
            }
        )
    )
    join_condition = F.expr(
        f"shiftright(position, {shift}) = sector AND position >= low AND position <= high"
    )
    lane_sql = "first + shiftright(shiftright(turn, 32) * lanes, 31) AS lane"
    return hashed_df.join(F.broadcast(hash_ranges), join_condition).selectExpr(
        "row", "position", "turn", lane_sql
    )


def _count_rows_per_lane(
    hashed_df: DataFrame, positions: np.ndarray, lanes: np.ndarray
) -> np.ndarray:
    """Return the number of rows in each lane."""
    counts_table = (
        _with_lane(hashed_df, positions, lanes).groupBy("lane").count().toArrow()
    )
    row_counts = np.zeros(lanes.sum(), dtype=np.int64)
    row_counts[counts_table["lane"].to_numpy()] = counts_table["count"].to_numpy()
    return row_counts


def _allocate_rank_ranges(
    row_counts: np.ndarray,
    lane_arcs: np.ndarray,
    node_shards: np.ndarray,
    capacities: list[int],
) -> pa.Table:
    """Allocate the rows of each lane to shards as contiguous rank ranges.

    All rows probe their home node first, then the overflow probes the next node, and so on. Overflow therefore
    never displaces a row from its home shard, which would cause cascading overflow.
    """
    loads, rank_ranges = [0] * len(capacities), []
    pending = [(lane, 0) for lane in np.flatnonzero(row_counts)]
    for hops in itertools.count():
        if not pending:
            return pa.table(
                list(
                    np.array(rank_ranges, dtype=np.int64)
                    .reshape(-1, len(RUN_COLUMNS))
                    .T
                ),
                RUN_COLUMNS,
            )
        overflow = []
        for lane, first_rank in pending:
            shard = node_shards[(lane_arcs[lane] + hops) % len(node_shards)]
            if range_size := min(
                row_counts[lane] - first_rank, capacities[shard] - loads[shard]
            ):
                rank_ranges.append(
                    (lane, first_rank, range_size, shard, loads[shard], hops)
                )
                loads[shard] += range_size
            if first_rank + range_size < row_counts[lane]:
                overflow.append((lane, first_rank + range_size))
        pending = overflow
