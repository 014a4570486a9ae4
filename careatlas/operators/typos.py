"""Fuzzy name matching by edit distance, using blocking to avoid an all-pairs comparison.

If a name is split into k + 1 segments, any name within k edits contains one of them unchanged, at nearly the same
position (Li et al., "Pass-Join", VLDB 2012). Only names that share such a segment, forming a *block*, are compared.

Real names share long substrings like "FAMILY MEDICINE LLC", which skews block sizes. Removing the shared
segment from two matching names leaves remainders that are still within k edits, so oversized blocks are split
recursively on the remainders until every block is small. No matches are lost in the process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.joins import lookup_join, salted_join
from careatlas.operators.rows import repartition_if_small, union_all
from careatlas.storage.scratch import materialize

# A block is split again if it would produce more than this many comparisons per name.
BLOCK_SIZE = 64


def find_similar_names(
    names: DataFrame, group_cols: Sequence[str], max_edits: int, carry: str
) -> DataFrame:
    """Find all pairs of names in each group with a Levenshtein distance between 1 and ``max_edits``.

    ``names`` must be unique on ``group_cols`` and ``name``, and is read several times. The result has the group
    columns, ``name_a`` < ``name_b``, their ``distance``, and each name's ``carry`` column, suffixed ``_a`` and ``_b``.
    """
    base_df = names.selectExpr(
        *group_cols, "name", carry, "name AS rest", "0 AS head", "0 AS tail"
    )
    base_df = repartition_if_small(base_df, "name").withColumn(
        "block", F.xxhash64(*group_cols)
    )
    # Each name is indexed as the shorter of a pair, and also probes for segments of names ``gap`` characters shorter.
    index_df = base_df.withColumn("gap", F.lit(0))
    probe_df = base_df.withColumn("gap", F.explode(F.lit(list(range(max_edits + 1)))))
    matches = []
    while True:
        index_df, probe_df = _split_into_segments(
            index_df, max_edits, searching=False
        ), _split_into_segments(probe_df, max_edits, searching=True)
        oversized_blocks = _find_oversized_blocks(index_df, max_edits)
        if oversized_blocks is None:
            matches.append(
                _match_within_blocks(
                    index_df, probe_df, group_cols, max_edits, carry, skewed=False
                )
            )
            return union_all(matches).distinct()
        sides = [
            lookup_join(side, oversized_blocks, ["block"], "left", spread_by=["name"])
            for side in (index_df, probe_df)
        ]
        sides = [materialize(side) for side in sides]
        ready_to_match = (side.filter("head IS NULL") for side in sides)
        matches.append(
            materialize(
                _match_within_blocks(
                    *ready_to_match, group_cols, max_edits, carry, skewed=True
                )
            )
        )
        index_df, probe_df = (side.filter("head IS NOT NULL") for side in sides)


def _split_into_segments(df: DataFrame, max_edits: int, searching: bool) -> DataFrame:
    """Emit one row per segment of ``rest``, hashing the segment into the ``block`` key and removing it from ``rest``.

    Split points fall between the block's common prefix (``head``) and suffix (``tail``), so every segment is selective.
    """
    num_segments = max_edits + 1
    length_sql = "(length(rest) - gap)"

    def boundary_sql(segment: str) -> str:
        offset_sql = (
            f"head + ({segment}) * ({length_sql} - head - tail) div {num_segments}"
        )
        return f"int(CASE {segment} WHEN 0 THEN 0 WHEN {num_segments} THEN {length_sql} ELSE {offset_sql} END)"

    # Every match has an unchanged segment i with at most i edits before it and max_edits - i after it.
    shifts = range(-max_edits, max_edits + 1) if searching else [0]
    positions_sql = ", ".join(
        f"({segment}, {shift})"
        for segment in range(num_segments)
        for shift in shifts
        if abs(shift) <= segment
    )
    segments = (
        df.selectExpr("*", f"inline(array({positions_sql})) AS (piece, shift)")
        .filter(
            f"abs(gap - shift) <= {max_edits} - piece AND {length_sql} >= head + tail"
        )
        .selectExpr(
            "*",
            f"{boundary_sql('piece')} + shift AS start",
            f"{boundary_sql('piece + 1')} + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
    )
    updated_cols = {
        "block": F.expr(
            f"xxhash64(block, {length_sql}, piece, substring(rest, start + 1, stop - start))"
        ),
        "rest": F.expr("concat(substring(rest, 1, start), substring(rest, stop + 1))"),
    }
    return segments.withColumns(updated_cols).drop(
        "piece", "shift", "start", "stop", "head", "tail"
    )


def _find_oversized_blocks(index_df: DataFrame, max_edits: int) -> DataFrame | None:
    """Return the blocks that need another split, or ``None`` if there are none.

    ``head`` and ``tail`` are the common prefix and suffix lengths of each block's ``rest`` values. Blocks whose
    names vary in at most ``max_edits`` positions are excluded: all their names match, so splitting cannot prune pairs.
    """
    large_blocks = materialize(
        index_df.groupBy("block").count().filter(F.col("count") > BLOCK_SIZE)
    )
    if large_blocks.isEmpty():
        return None
    block_rows = lookup_join(
        index_df, large_blocks, ["block"], "left_semi", spread_by=["name"]
    )
    block_stats = block_rows.groupBy("block").agg(
        F.expr("min(length(rest)) AS size"),
        F.expr(f"{_common_prefix_length_sql('min(rest)', 'max(rest)')} AS head"),
        F.expr(
            f"{_common_prefix_length_sql('min(reverse(rest))', 'max(reverse(rest))')} AS tail"
        ),
    )
    oversized_blocks = materialize(
        block_stats.filter(f"size - head - tail > {max_edits}").drop("size")
    )
    return None if oversized_blocks.isEmpty() else oversized_blocks


def _common_prefix_length_sql(low: str, high: str) -> str:
    """Build SQL for the common prefix length of two strings. Any string that sorts between them shares that prefix."""
    char_matches_sql = (
        f"zip_with(split({low}, ''), split({high}, ''), (a, b) -> a <=> b)"
    )
    return f"int(array_position(array_append({char_matches_sql}, false), false) - 1)"


def _match_within_blocks(
    index_df: DataFrame,
    probe_df: DataFrame,
    group_cols: Sequence[str],
    max_edits: int,
    carry: str,
    skewed: bool,
) -> DataFrame:
    """Return pairs of names that share a block and are 1 to ``max_edits`` edits apart.

    Set ``skewed`` to salt the join when some blocks were oversized, since many names then probe the same small blocks.
    """
    join_keys = ["block", *group_cols]
    probe_side = probe_df.select(*join_keys, "gap", "name", carry)
    index_side = index_df.selectExpr(*join_keys, "name AS other", f"{carry} AS carried")
    pairs = (
        salted_join(probe_side, index_side, join_keys, spread_by=["name"])
        if skewed
        else probe_side.join(index_side, join_keys)
    )
    # Equal-length names are paired in both directions, so keep only one.
    scored_pairs = pairs.filter("gap > 0 OR other < name").selectExpr(
        *group_cols,
        "least(name, other) AS name_a",
        "greatest(name, other) AS name_b",
        f"if(name < other, {carry}, carried) AS {carry}_a",
        f"if(name < other, carried, {carry}) AS {carry}_b",
        f"levenshtein(name, other, {max_edits}) AS distance",
    )
    return scored_pairs.filter("distance > 0")
