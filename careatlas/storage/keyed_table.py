"""State tables with one row per NPI, where only a small fraction of rows changes each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.rows import first_per_key, union_all
from careatlas.operators.schema import InvalidInput
from careatlas.storage.table import Table

BASE = "base"


class KeyedTable:
    """A merge-on-read table: a base bucketed by NPI plus delta loads, resolved to the latest row per NPI.

    An upsert writes only the incoming rows, and reads never shuffle the base. Every ``compact_after`` loads are
    compacted into a new base to keep reads cheap. Upserts may add columns, which are null for earlier rows.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16) -> None:
        self._table = Table(spark, path, widening=True)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has been written to, even with an empty DataFrame."""
        return bool(self._table.loads())

    def put(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per NPI. Readers see the previous state until this returns."""
        if not self.exists():
            self._table.write(df, BASE, bucketed=True)
            return
        self._table.write(df)
        if len(self._after_base()) >= self._compact_after:
            self._table.write(self.read(), BASE, bucketed=True)

    def parts(self) -> list[DataFrame]:
        """Return the current rows as disjoint DataFrames. Join each on ``npi`` separately to benefit from bucketing."""
        base, *deltas = (
            self._table.read([name]) for name in (BASE, *self._after_base())
        )
        if not deltas:
            return [base]
        changes = union_all(
            delta.withColumn("_turn", F.lit(index))
            for index, delta in enumerate(deltas)
        )
        latest = first_per_key(changes, ["npi"], [F.desc("_turn")]).drop("_turn")
        return [base.join(changes.select("npi"), "npi", "left_anti"), latest]

    def read(self) -> DataFrame:
        """Return the current row for each NPI."""
        return union_all(self.parts())

    def _after_base(self) -> list[str]:
        load_names = list(self._table.loads())
        return load_names[load_names.index(BASE) + 1 :]


def get_or_create_baseline(df: DataFrame, path: str, edition: str) -> DataFrame:
    """Return an incremental job's baseline from the full extract, writing it as a bucketed table on the first run.

    ``df`` is re-evaluated only when the source fingerprint ``edition`` changes. The job's state depends on the
    stored baseline, so :class:`InvalidInput` is raised if the sources now produce different rows.
    """
    table = Table(df.sparkSession, path)
    stored_editions = table.loads()
    if edition in stored_editions:
        return table.read([edition])
    if stored_editions:
        baseline = table.read_latest()
        if not baseline.exceptAll(df).union(df.exceptAll(baseline)).isEmpty():
            raise InvalidInput(
                f"{path} was started from another extract or geography; use a new output folder"
            )
    return table.write(df, edition, bucketed=True)
