"""Skew-resistant joins for data with hot keys, such as a campus ZIP or a switchboard number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.rows import estimate_input_bytes
from careatlas.storage.scratch import materialize

# A join side is broadcast only if the total size of its input files is within this limit.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# A key with more rows than this is salted into buckets of about this size, up to MAX_SLICES buckets.
ROWS_PER_SLICE = 50_000
MAX_SLICES = 20_000

# A stream cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 32

# Target number of output rows per pair of salt buckets when a key is hot on both sides.
PAIRS_PER_CELL = 100_000

# Only the most frequent keys are salted, which bounds the hot key list. Any other has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Maximum Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1%.
FILTER_WORDS = 2**21


def fits_broadcast(side: DataFrame) -> bool:
    """Return whether the input files of ``side`` are small enough to broadcast it.

    Input size is an upper bound for any side that only filters, groups or looks up its inputs. Spark's own
    estimate multiplies the sizes of joined inputs, so it would shuffle the registry to join a tiny lookup.
    """
    return estimate_input_bytes(side) <= BROADCAST_LIMIT_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, using a broadcast join if it fits, else a salted join."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, spread_by, skewed_like)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling either part.

    The keys are broadcast as a Bloom filter of bounded size. The first part contains every match and a few
    false positives, so an exact join on it gives the same result as a join on all rows.
    """
    if rows.select(*on).dtypes != keys.select(*on).dtypes:
        raise ValueError(
            f"The columns {list(on)} must have the same types on both sides"
        )
    key_hash = F.xxhash64(*on)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in (40, 46, 52, 58)
    )
    bloom_columns = {
        "_word": F.pmod("_hash", F.lit(FILTER_WORDS)),
        "_bits": F.expr(bitmask),
    }
    rows, keys = (
        side.withColumn("_hash", key_hash).withColumns(bloom_columns)
        for side in (rows, keys)
    )
    bloom_filter = keys.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    probed = rows.join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.expr("(_set & _bits) <=> _bits")
    temp_columns = ("_hash", *bloom_columns, "_set")
    return probed.filter(might_match).drop(*temp_columns), probed.filter(
        ~might_match
    ).drop(*temp_columns)


def bloom_prefilter(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the possible matches from :func:`split_by_bloom_filter`, so a later join to ``keys`` shuffles less."""
    return split_by_bloom_filter(rows, keys, on)[0]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows`` and replicates only their lookup rows.

    The salt is a hash of the ``spread_by`` columns (all columns by default) rather than a random number, so
    task retries are deterministic. Finding the hot keys requires a scan of the key columns; if ``rows`` is
    expensive to compute, pass a cheaper DataFrame with the same keys as ``skewed_like``. A stream cannot be
    scanned in advance, so all its keys are salted uniformly and the whole lookup is replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    key_source = rows if skewed_like is None else skewed_like
    spread_by = spread_by or rows.columns
    if key_source.isStreaming:
        rows = rows.withColumn(
            "_slice", F.pmod(F.xxhash64(*spread_by), F.lit(STREAM_SALT_BUCKETS))
        )
        lookup = lookup.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALT_BUCKETS - 1)))
        )
    else:
        rows, lookup = _slice(
            rows, lookup, _find_hot_keys(key_source, on), on, spread_by, "_slice"
        )
    return rows.join(lookup, [*on, "_slice"], how).drop("_slice")


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be hot on both sides, pairing every left salt bucket with every right one.

    A few hundred rows on each side can produce millions of pairs, so each key's grid is sized by its output.
    """
    left = materialize(left)
    right = materialize(right)
    grids = materialize(_compute_salt_grids(left, right, on))
    if grids.isEmpty():
        return left.join(right, list(on))
    left_columns = left.columns
    right_columns = right.columns
    left, right = _slice(
        left,
        right,
        grids.selectExpr("_key", "across AS _slices"),
        on,
        left_columns,
        "_across",
    )
    right, left = _slice(
        right,
        left,
        grids.selectExpr("_key", "down AS _slices"),
        on,
        right_columns,
        "_down",
    )
    # Repartition explicitly: AQE coalesces partitions by input size, which would merge the grid cells again.
    salted_keys = [*on, "_across", "_down"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(num_partitions, *salted_keys)
        .join(right.repartition(num_partitions, *salted_keys), salted_keys)
        .drop("_across", "_down")
    )


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each hot key's hash and salt bucket counts for the left (``across``) and right (``down``) sides."""
    key_hash = F.xxhash64(*on).alias("_key")
    tagged_keys = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    key_counts = tagged_keys.groupBy("_key").agg(
        F.expr("double(greatest(count_if(is_left), 1)) AS wide"),
        F.expr("double(greatest(count_if(NOT is_left), 1)) AS high"),
    )
    num_cells = f"ceil(wide * high / {PAIRS_PER_CELL})"
    left_buckets = f"ceil(greatest(least(sqrt({num_cells} * wide / high), {num_cells}, wide), wide / {ROWS_PER_SLICE}))"
    right_buckets = (
        f"ceil(greatest({num_cells} / {left_buckets}, high / {ROWS_PER_SLICE}))"
    )
    hot_keys = (
        key_counts.filter(f"{left_buckets} * {right_buckets} > 1")
        .orderBy(F.desc(F.expr("wide * high")), "_key")
        .limit(MAX_HOT_KEYS)
    )
    bucket_exprs = (
        f"least({count}, {MAX_SLICES}) AS {name}"
        for name, count in (("across", left_buckets), ("down", right_buckets))
    )
    return hot_keys.selectExpr("_key", *bucket_exprs)


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each hot key, limited to MAX_HOT_KEYS rows."""
    key_counts = (
        rows.groupBy(F.xxhash64(*on).alias("_key"))
        .count()
        .filter(F.col("count") > ROWS_PER_SLICE)
    )
    hot_keys = key_counts.orderBy(F.desc("count"), "_key").limit(MAX_HOT_KEYS)
    return hot_keys.selectExpr(
        "_key", f"least(ceil(count / {ROWS_PER_SLICE}), {MAX_SLICES}) AS _slices"
    )


def _slice(
    salted: DataFrame,
    replicated: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``salted`` to one salt bucket, and copy each row of ``replicated`` to all its key's buckets."""
    num_buckets = F.coalesce("_slices", F.lit(1))
    row_salt = F.when(
        num_buckets > 1, F.pmod(F.xxhash64(*spread_by), num_buckets)
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted, replicated = (
        side.withColumn("_key", F.xxhash64(*on))
        .join(F.broadcast(hot_keys), "_key", "left")
        .withColumn(name, salt)
        .drop("_key", "_slices")
        for side, salt in ((salted, row_salt), (replicated, all_salts))
    )
    return salted, replicated
