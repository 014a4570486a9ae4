"""Count the ZIP changes in each provider's history, using two-stage aggregation to handle skew.

Each segment of a history is summarized by its first and last ZIP, its move count and its last move.
Adjacent segments can be merged into a longer one. Segments of bounded length are aggregated first, so even a
provider with a third of all updates is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators.rows import sum_columns, union_all

# Update ids are assigned on arrival. A segment covers this many consecutive ids within one file.
IDS_PER_STRETCH = 50_000


def zip_moves(initial_zips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``updates``, ``moves``, ``current_zip``, ``previous_zip`` and ``last_move_date`` per updated npi.

    ``initial_zips`` holds each ``npi`` of the extract with its ``zip_code``. ``updates`` must be deduplicated and
    also have ``file_date`` and ``update_id``, which define the order. Null ZIPs are ignored when detecting moves.
    """
    segment_exprs = (
        "npi",
        "zip_code AS first_zip",
        "zip_code AS last_zip",
        "0 AS moves",
        "NULL AS last_move",
    )
    update_segments = updates.selectExpr(
        *segment_exprs,
        "1 AS updates",
        "file_date",
        "update_id",
        f"update_id div {IDS_PER_STRETCH} AS stretch",
    )
    segments = _merge_segments(
        update_segments, ["npi", "file_date", "stretch"], order=["update_id"]
    )
    initial_segments = initial_zips.join(
        updates.select("npi").distinct(), "npi", "left_semi"
    ).selectExpr(*segment_exprs)
    return _merge_segments(
        union_all([segments, initial_segments]), ["npi"], order=["file_date", "stretch"]
    ).selectExpr(
        "npi",
        "updates",
        "moves",
        "last_zip AS current_zip",
        "last_move.from_zip AS previous_zip",
        "last_move.file_date AS last_move_date",
    )


def _merge_segments(
    segments: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge the segments of each ``key`` in order, counting a move at each boundary where the ZIP changes."""
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_zip = segments.withColumn(
        "from_zip", F.last("last_zip", ignorenulls=True).over(preceding_window)
    )
    zip_changed = F.col("from_zip") != F.col("first_zip")
    with_moves = with_previous_zip.withColumns(
        {
            "moves": F.col("moves") + F.when(zip_changed, 1).otherwise(0),
            "last_move": F.coalesce(
                "last_move", F.when(zip_changed, F.struct("from_zip", "file_date"))
            ),
        }
    )
    agg_funcs = {"first_zip": F.min_by, "last_zip": F.max_by, "last_move": F.max_by}
    return with_moves.groupBy(*key).agg(
        *sum_columns("updates", "moves"),
        *(
            agg_func(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(
                name
            )
            for name, agg_func in agg_funcs.items()
        ),
    )
