"""System-of-record Parquet tables that are loaded incrementally, with each load committed atomically."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careatlas.functions.text import quoted
from careatlas.operators.rows import first_per_key, within_bounds_of
from careatlas.operators.schema import (
    InvalidInput,
    require_same_columns,
    add_missing_columns,
)
from careatlas.storage.buckets import bucket_count, read_bucketed, write_bucketed
from careatlas.storage.paths import join_path, count_names, list_names, touch

MARKERS_DIR = "_published"
_LOAD_FOLDER = re.compile(
    r"(?P<sequence>[0-9]{8})-(?P<name>[A-Za-z0-9_-]+)(\.(?P<buckets>[0-9]+)-buckets)?"
)


@dataclass(frozen=True)
class StagedLoad:
    """A load that has been fully written but not yet committed to its table."""

    folder: str
    marker: str
    rows: DataFrame

    def publish(self) -> DataFrame:
        """Commit the load atomically and return its stored rows."""
        touch(self.rows.sparkSession, self.marker)
        return self.rows


class Table:
    """A table of named loads, each stored in a numbered Parquet directory such as ``00000003-week_17``.

    A load is committed once its marker file exists, so interrupted writes are never visible. Reusing a name
    supersedes the previous load with that name, which makes reruns and replayed batches idempotent. Nothing
    is overwritten or deleted, so concurrent readers are unaffected. Only one writer at a time is supported.

    Loads must match the table's schema. ``widening`` enables schema evolution, filling missing columns with null.
    """

    def __init__(self, spark: SparkSession, path: str, widening: bool = False) -> None:
        self.spark = spark
        self.path = path
        self._widening = widening
        self._schemas: dict[str, StructType] = {}

    def _numbered(self, directory: str) -> list[re.Match[str]]:
        return [
            match
            for name in list_names(self.spark, directory)
            if (match := _LOAD_FOLDER.fullmatch(name))
        ]

    def _open(self, *load_dirs: str) -> DataFrame:
        latest_dir = load_dirs[-1]
        if latest_dir not in self._schemas:
            self._schemas[latest_dir] = self.spark.read.parquet(latest_dir).schema
        num_buckets = _LOAD_FOLDER.fullmatch(posixpath.basename(latest_dir))["buckets"]
        if num_buckets and len(load_dirs) == 1:
            return read_bucketed(
                self.spark, latest_dir, self._schemas[latest_dir], int(num_buckets)
            )
        return self.spark.read.schema(self._schemas[latest_dir]).parquet(*load_dirs)

    def loads(self) -> dict[str, str]:
        """Map the name of each current load to its directory, oldest first."""
        current_loads: dict[str, str] = {}
        for match in self._numbered(join_path(self.path, MARKERS_DIR)):
            current_loads.pop(match["name"], None)
            current_loads[match["name"]] = join_path(self.path, match.group())
        return current_loads

    def read(self, load_names: Iterable[str] | None = None) -> DataFrame:
        """Read the named loads, or all current loads by default."""
        loads = self.loads()
        if not loads:
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
        return self._open(
            *(loads[name] for name in (loads if load_names is None else load_names))
        )

    def read_latest(self) -> DataFrame:
        """Read only the latest load, for tables in which each load is a full snapshot."""
        return self.read(list(self.loads())[-1:])

    def others(self, load_name: str) -> list[str]:
        """List the current loads except ``load_name``, so that a retried load does not see its previous attempt."""
        return [name for name in self.loads() if name != load_name]

    def stage(
        self, df: DataFrame, load_name: str | None = None, bucketed: bool = False
    ) -> StagedLoad:
        """Write a load without publishing it. An unnamed load gets a generated name and is appended as a new load.

        A ``bucketed`` load can be joined on npi without a shuffle when it is read on its own.
        """
        sequence = 1 + max(
            (int(match["sequence"]) for match in self._numbered(self.path)), default=0
        )
        load_name = load_name or f"load_{sequence}"
        dir_name = f"{sequence:08d}-{load_name}" + (
            f".{bucket_count(self.spark)}-buckets" if bucketed else ""
        )
        if "." in load_name or not _LOAD_FOLDER.fullmatch(dir_name):
            raise InvalidInput(
                f"A load name may hold only letters, digits, '_' and '-': {load_name!r}"
            )
        if other_loads := self.others(load_name):
            table_schema = self.read(other_loads[-1:]).schema
            if self._widening:
                df = add_missing_columns(df, table_schema, self.path)
            else:
                require_same_columns(df.schema, table_schema, self.path)
        load_dir = join_path(self.path, dir_name)
        if bucketed:
            write_bucketed(df, load_dir)
            if not count_names(self.spark, load_dir, "part-*"):
                # Empty buckets produce no files, so stage an empty unbucketed load to preserve the schema.
                return self.stage(df.limit(0), load_name)
        else:
            df.write.parquet(load_dir)
        self._schemas[load_dir] = df.schema
        return StagedLoad(
            load_dir, join_path(self.path, MARKERS_DIR, dir_name), self._open(load_dir)
        )

    def write(
        self, df: DataFrame, load_name: str | None = None, bucketed: bool = False
    ) -> DataFrame:
        """Write and publish a load, creating the table if needed, and return the load's stored rows."""
        return self.stage(df, load_name, bucketed).publish()

    def unseen(
        self, df: DataFrame, key_columns: Sequence[str], load_name: str
    ) -> DataFrame:
        """Deduplicate ``df`` on ``key_columns`` and drop keys that exist in any load other than ``load_name``.

        If the last key column tends to increase, like a sequence number or date, old loads are pruned from the scan.
        """
        if other_loads := self.others(load_name):
            # Filter existing keys to the incoming ones first, so a small load does not shuffle the full history.
            range_column = key_columns[-1]
            existing_keys = (
                self.read(other_loads)
                .select(*key_columns)
                .filter(within_bounds_of(range_column, df, range_column, range_column))
            )
            duplicate_keys = existing_keys.join(
                df.select(*key_columns).distinct(), list(key_columns), "left_semi"
            )
            df = df.join(duplicate_keys, list(key_columns), "left_anti").select(
                *map(quoted, df.columns)
            )
        return first_per_key(df, key_columns, key_columns)

    def write_unseen(
        self, df: DataFrame, key_columns: Sequence[str], load_name: str
    ) -> DataFrame:
        """Write and return only the deduplicated rows with new keys (see :meth:`unseen`)."""
        return self.write(self.unseen(df, key_columns, load_name), load_name)
