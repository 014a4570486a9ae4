"""Exact column statistics for wide tables, computed in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions.text import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and distinct counts, maximum length and most frequent value.

    Values are cast to strings. Partial aggregation before the shuffle keeps mostly constant or null columns cheap.
    """
    casts_sql = ", ".join(f"string({quoted(name)})" for name in df.columns)
    values = df.selectExpr(f"posexplode(array({casts_sql})) AS (place, value)").filter(
        "value IS NOT NULL"
    )
    frequencies = values.groupBy("place", "value").agg(F.count("*").alias("rows"))
    statistics = frequencies.groupBy("place").agg(
        F.expr("sum(rows) AS filled"),
        F.expr("sum(if(trim(value) = '', rows, 0)) AS blank"),
        F.expr("count(*) AS different"),
        F.expr("max(length(value)) AS max_length"),
        F.expr("min(struct(-rows AS rarity, value)) AS top"),
    )
    columns = df.agg(F.count("*").alias("total_rows")).select(
        "total_rows", F.posexplode(F.lit(df.columns)).alias("place", "column_name")
    )
    return columns.join(statistics, "place", "left").selectExpr(
        "column_name",
        "total_rows",
        "total_rows - coalesce(filled, 0) AS null_values",
        "coalesce(blank, 0) AS blank_values",
        "coalesce(different, 0) AS distinct_values",
        "max_length",
        "top.value AS top_value",
        "coalesce(-top.rarity, 0) AS top_count",
    )
