"""The raw table of weekly files, stored as delivered with one Parquet partition per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators.schema import require_same_columns
from careatlas.storage.paths import join_path, list_names
from careatlas.storage.results import publish_folder, staging_folder

PARTITION_COLUMN = "file_date"


class WeeklyTable:
    """Weekly files partitioned by ``file_date``. Reloading a file overwrites only its own partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any file has been loaded."""
        return bool(self._partitions(self.path))

    def load(self, df: DataFrame) -> None:
        """Load complete weekly files, creating the table if needed. The columns must match the table's schema."""
        if self.exists():
            require_same_columns(df.schema, self.read().schema, self.path)
        staging_dir = staging_folder(self.spark, self.path)
        df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(staging_dir)
        for partition in self._partitions(staging_dir):
            publish_folder(
                self.spark,
                join_path(staging_dir, partition),
                join_path(self.path, partition),
            )

    def read(self) -> DataFrame:
        """Read the rows of all loaded files."""
        return self.spark.read.parquet(self.path)

    def _partitions(self, directory: str) -> list[str]:
        return [
            name
            for name in list_names(self.spark, directory)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
