"""Land incoming registry files in the data folder for the batch and streaming jobs to consume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions.text import quoted
from careatlas.operators.schema import (
    InvalidInput,
    require_columns,
    add_missing_columns,
)
from careatlas.sources.dataset import DataFolder
from careatlas.sources.extracts import ParsedExtracts, read_lines
from careatlas.sources.files import Source
from careatlas.storage.paths import join_path, has_data, is_file
from careatlas.storage.results import store

# update_id = file date ordinal * IDS_PER_FILE + line number.
IDS_PER_FILE = 10**12


def land_extracts(data: DataFolder, source_dir: str) -> None:
    """Load a directory of registry CSV files as the ``extract_lines`` table."""
    store(read_lines(data.spark, source_dir), data.landing_path("extract_lines"))


def ingest_weekly_file(data: DataFolder, path: str, file_date: date) -> DataFrame:
    """Append one weekly CSV file, with all its columns, to ``provider_updates``, and return the rejected lines.

    The load is idempotent: a retry appends only the missing rows. A file that conflicts with rows already landed
    for its date is rejected, because streams and stored registries may have consumed those rows.
    """
    if not is_file(data.spark, path):
        raise InvalidInput(f"A weekly delivery is a single file, which {path} is not")
    records, rejects = ParsedExtracts.with_all_columns(
        read_lines(data.spark, path), key="npi"
    ).records_and_rejects()
    version_cols = {
        "file_date": F.lit(file_date),
        "update_id": file_date.toordinal() * IDS_PER_FILE + F.col("line_no"),
    }
    incoming = records.withColumns(version_cols).drop("file_name", "line_no")
    if (existing := _read_existing_table(data, "provider_updates")) is not None:
        prior_load = existing.filter(F.col("file_date") == file_date).drop(
            "received_at"
        )
        if not prior_load.subtract(
            add_missing_columns(incoming, prior_load.schema, path).select(
                *map(quoted, prior_load.columns)
            )
        ).isEmpty():
            raise InvalidInput(
                f"{path} differs from the file landed for {file_date}; give a correction a later date"
            )
    _append_new_rows(data, "provider_updates", incoming, ["file_date", "update_id"])
    return store(
        rejects, join_path(data.folder, "rejected_updates", file_date.isoformat())
    )


def land_deactivations(data: DataFolder, source: Source) -> None:
    """Append new deactivation notices, skipping duplicates. The source may be cumulative."""
    notices = source.read(data.spark)
    fields = ["npi", "deactivation_date"]
    require_columns(notices, fields, source.name)
    normalized = notices.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in fields)
    )
    _append_new_rows(
        data, "deactivations", normalized.filter("npi != ''").distinct(), fields
    )


def _read_existing_table(data: DataFolder, table: str) -> DataFrame | None:
    """Read a landing table, or return None if it has no data. Raise if it is a single file, which prevents appends."""
    path = data.landing_path(table)
    if is_file(data.spark, path):
        raise InvalidInput(
            f"{path} is a single file; it has to be a folder to take more rows"
        )
    return data.read_as_stored(table) if has_data(data.spark, path) else None


def _append_new_rows(
    data: DataFolder, table: str, df: DataFrame, key_cols: Sequence[str]
) -> None:
    if (existing := _read_existing_table(data, table)) is not None:
        df = df.join(existing, list(key_cols), "left_anti")
    df.withColumn("received_at", F.localtimestamp()).write.mode("append").parquet(
        data.path(table)
    )
