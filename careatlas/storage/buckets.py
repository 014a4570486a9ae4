"""Parquet folders bucketed by NPI.

Nearly every registry join uses ``npi`` as the join key. With bucketing, the registry is shuffled once on write,
and later joins shuffle only the other, much smaller side. Spark gets bucketing metadata only from its catalog,
so the folder is temporarily registered as an external table while it is written or opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careatlas.columns import NPI
from careatlas.functions.text import quoted
from careatlas.operators.rows import estimate_input_bytes
from careatlas.storage.paths import qualify_path

# The writer buffers all rows of a task, so a bucket whose on-disk input exceeds this size is split across tasks.
WHOLE_BUCKET_BYTES = 16 * 1024 * 1024


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"careatlas_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def bucket_count(spark: SparkSession) -> int:
    """Return the bucket count: one per shuffle partition, so that both sides of a join are co-partitioned."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder with one file per bucket, or several for a large bucket.

    The files are not sorted, since Spark does not use their sort order on read.
    """
    buckets = bucket_count(df.sparkSession)
    is_large = estimate_input_bytes(df) > buckets * WHOLE_BUCKET_BYTES
    repartitioned = (
        df.hint("rebalance", NPI) if is_large else df.repartition(buckets, NPI)
    )
    writer = repartitioned.write.bucketBy(buckets, NPI)
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=qualify_path(df.sparkSession, folder)
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed`, exposing its bucketing to the query planner."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    layout_ddl = f"USING parquet CLUSTERED BY ({NPI}) INTO {buckets} BUCKETS"
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) {layout_ddl} LOCATION ?",
            args=[qualify_path(spark, folder)],
        )
        return spark.table(table_name)
