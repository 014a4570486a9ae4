"""Helpers for reading a table as a stream and processing all available data."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from careatlas.sources.dataset import DataFolder, declared_schema
from careatlas.storage.paths import join_path, has_data, is_file, list_names

CHECKPOINT_DIR = "checkpoint"

# Backlogs are processed in micro-batches of this size, which limits the work lost to an interruption.
BATCH_BYTES = 256 * 1024**3

# By default Spark skips files a week older than the newest it has seen, which can drop moved or copied files.
UNLIMITED_FILE_AGE = "365000d"

# PySpark initializes its callback server on first use, which is not thread-safe.
_callback_setup_lock = threading.Lock()


def read_table_stream(data: DataFolder, table: str) -> DataFrame:
    """Read a plain Parquet table as a file stream, with the declared columns plus any extra ones in the files.

    A single-file table is ingested once.
    """
    path = data.landing_path(table)
    schema = (
        data.read_as_stored(table).schema
        if has_data(data.spark, path)
        else declared_schema(table)
    )
    if is_file(data.spark, path):
        # The file stream source accepts only directories and glob patterns.
        path = join_path(data.folder, f"{{{table}.parquet}}")
    reader = data.spark.readStream.schema(schema)
    return reader.options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)


def for_each_batch(
    stream_df: DataFrame, folder: str, handle: Callable[[DataFrame, str], object]
) -> None:
    """Call ``handle`` with each new micro-batch and a load name that is stable across replays."""
    with _callback_setup_lock:
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: handle(batch_df, f"batch_{batch_id}")
        )
    _run_until_caught_up(writer, folder)
    if list_names(stream_df.sparkSession, folder) == [CHECKPOINT_DIR]:
        # No data has arrived yet. Process an empty batch to create the job's tables so that they can be read.
        handle(stream_df.sparkSession.createDataFrame([], stream_df.schema), "opening")


def append_to_folder(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append each new row exactly once to ``folder/rows`` and return all rows written so far."""
    path = join_path(folder, "rows")
    _run_until_caught_up(
        stream_df.writeStream.format("parquet").option("path", path), folder
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def _run_until_caught_up(writer: DataStreamWriter, folder: str) -> None:
    query = (
        writer.option("checkpointLocation", join_path(folder, CHECKPOINT_DIR))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
