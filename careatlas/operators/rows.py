"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark does not create file splits smaller than this, regardless of how many cores are idle.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``df``. A source of unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input by ``key`` before expensive per-row work. Large inputs already have enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key)
        if estimate_input_bytes(df) < parallelism * SMALLEST_SPLIT_BYTES
        else df
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in the given order.

    Spark plans this as a window group limit that also runs before the shuffle, so each input task emits one
    row per key and a skewed key does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so that later filters do not recompute it.

    The optimizer copies a projected expression into every filter that it pushes past the projection,
    including the null check of a join key. That repeats the work and can make the generated method too long
    for the JVM to compile. Filters are not pushed past the generator that produces their input.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def within_bounds_of(name: str, bounds_df: DataFrame, low: str, high: str) -> Column:
    """Build a range predicate on a numeric or date column from the min ``low`` and max ``high`` of ``bounds_df``.

    The bounds are SQL expressions, evaluated eagerly and inlined as literals. The predicate can therefore be
    pushed down to the Parquet scan, which skips files outside the range.
    """
    start, end = bounds_df.selectExpr(f"min({low})", f"max({high})").first()
    return F.col(name).between(start, end)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and defaulting to 0 when there are no values."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]
