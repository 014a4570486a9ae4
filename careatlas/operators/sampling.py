"""Reproducible stratified sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.storage.scratch import materialize

# Oversampling margin added to twice each stratum's quota before trimming, making a shortfall extremely unlikely.
SPARE_ROWS = 64


def allocate_stratum_quotas(
    df: DataFrame, stratum_col: str, size: int, total_rows: int
) -> DataFrame:
    """Allocate each stratum a proportional ``quota`` of ``size`` rows using the largest remainder method.

    At most ``size`` strata get a nonzero quota, so the result stays small regardless of the number of strata.
    """
    shares = df.groupBy(F.col(stratum_col).alias("_stratum")).agg(
        F.expr("count(*) AS stratum_rows"),
        F.expr(f"count(*) * {size} div {total_rows} AS whole"),
        F.expr(f"count(*) * {size} % {total_rows} AS remainder"),
    )
    remainder_order = [F.desc("remainder"), F.asc("_stratum")]
    candidates = shares.orderBy(F.desc("whole"), *remainder_order).limit(size)
    unallocated = size - F.sum("whole").over(Window.partitionBy())
    should_round_up = (
        F.row_number().over(Window.orderBy(*remainder_order)) <= unallocated
    )
    quotas = candidates.select(
        "_stratum",
        "stratum_rows",
        (F.col("whole") + should_round_up.cast("int")).alias("quota"),
    )
    return quotas.filter("quota > 0")


def stratified_sample(
    df: DataFrame, key: str, stratum_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` rows (or all, if there are fewer), adding each stratum's row count as ``stratum_rows``.

    Rows are ranked within each stratum by a hash of their unique ``key``, and the lowest hashes are selected.
    A hash threshold filters candidates before the shuffle, so a dominant stratum is never sorted in full.
    """
    total_rows = df.count()
    size = min(size, total_rows)
    quotas = F.broadcast(
        allocate_stratum_quotas(df, stratum_col, size, max(total_rows, 1))
    )
    with_quotas = df.join(quotas, F.col(stratum_col).eqNullSafe(F.col("_stratum")))
    normalized_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    rank = F.row_number().over(
        Window.partitionBy(stratum_col).orderBy(normalized_hash, key)
    )
    margin = SPARE_ROWS
    while True:
        candidates = with_quotas.filter(
            normalized_hash * F.col("stratum_rows") <= 2 * F.col("quota") + margin
        )
        selected = candidates.withColumn("_place", rank).filter("_place <= quota")
        sample = materialize(selected.drop("_stratum", "quota", "_place"))
        if sample.count() == size:
            return sample
        margin = 4 * margin + 1
