"""Scratch space on shared storage, for intermediate results that must survive the loss of an executor."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from careatlas.storage.paths import join_path, make_temporary_folder, remove

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to the system temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write."
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is removed on application exit."""
    root = shared_root(spark)
    app_key = (spark.sparkContext.applicationId, root)
    if app_key not in _application_folders:
        _application_folders[app_key] = make_temporary_folder(
            spark, join_path(root, f"careatlas-{uuid.uuid4().hex}")
        )
    return join_path(_application_folders[app_key], uuid.uuid4().hex)


def output_folder(spark: SparkSession, out_dir: str | None, *parts: str) -> str:
    """Return a job's output path under ``out_dir``, defaulting to a scratch directory for trial runs."""
    return join_path(out_dir or scratch_path(spark), *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage in loops and before reuse, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def materialize_and_release(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """:func:`materialize` the next iteration of a loop and delete the scratch table of ``previous_df``, if any."""
    materialized_df = materialize(df)
    if path := _materialized.pop(previous_df, None):
        remove(df.sparkSession, path)
    return materialized_df
