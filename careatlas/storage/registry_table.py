"""The stored registry, kept current by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.changes import (
    VERSION_COLUMNS,
    flag_deactivated,
    get_latest_updates,
    with_null_version,
)
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import union_all, within_bounds_of
from careatlas.storage.keyed_table import KeyedTable
from careatlas.storage.paths import join_path
from careatlas.storage.scratch import materialize
from careatlas.storage.table import Table


class RegistryTable:
    """One current record per NPI, stored as the full extract, the updates that supersede it, and the deactivations.

    Weekly updates affect a small fraction of the registry, so only they are written and the three parts are merged
    on read. The extract is bucketed by NPI and is never shuffled by a read. Each update is versioned by its
    ``file_date`` and ``update_id``, and the highest version takes precedence, so updates may be replayed or arrive
    out of order. The three parts are independent and may be written concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16) -> None:
        self._extracts = Table(spark, join_path(path, "extract"), widening=True)
        self._changes = KeyedTable(spark, join_path(path, "changes"), compact_after)
        self._notices = Table(spark, join_path(path, "notices"))

    def start_from(self, extract: DataFrame, edition: str) -> None:
        """Store the full extract unless this ``edition`` is already current. Updates still override a new extract."""
        if list(self._extracts.loads())[-1:] != [edition]:
            self._extracts.write(extract, edition, bucketed=True)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert whole records. For rows that are not newer than the stored ones, only the key and version are read."""
        if self._changes.exists():
            newer_keys = materialize(self._newer_than_stored(updates))
            if newer_keys.isEmpty():
                return
            candidates = updates.filter(
                within_bounds_of("update_id", newer_keys, "update_id", "update_id")
            )
            updates = lookup_join(
                candidates,
                newer_keys,
                ["npi", *VERSION_COLUMNS],
                "left_semi",
                spread_by=["update_id"],
            )
        self._changes.put(get_latest_updates(updates.drop("received_at")))

    def deactivate(self, notices: DataFrame) -> None:
        """Append the deactivation notices that are not already stored."""
        new_notices = notices.select("npi", "deactivation_date")
        if (
            self._notices.loads()
            and (new_notices := new_notices.subtract(self._notices.read())).isEmpty()
        ):
            return
        self._notices.write(new_notices)

    def read(self) -> DataFrame:
        """Return the current records with all source columns, ``file_date`` and ``update_id``.

        Once deactivation notices have been added, each record also has ``is_active`` and ``deactivation_date``.
        """
        parts = [with_null_version(self._extracts.read_latest())]
        if self._changes.exists():
            for changes in self._changes.parts():
                # Changed NPIs are a small fraction of each bucket, so use a shuffle hash join to avoid sorting the extract.
                changed_keys = changes.select("npi").hint("shuffle_hash")
                parts = [
                    parts[0].join(changed_keys, "npi", "left_anti"),
                    *parts[1:],
                    changes,
                ]
        if self._notices.loads():
            parts = [flag_deactivated(part, self._notices.read()) for part in parts]
        return union_all(parts)

    def _newer_than_stored(self, updates: DataFrame) -> DataFrame:
        incoming_versions = get_latest_updates(updates.select("npi", *VERSION_COLUMNS))
        stored_versions = self._changes.read().select(
            "npi", F.struct(*VERSION_COLUMNS).alias("stored")
        )
        joined = incoming_versions.join(stored_versions, "npi", "left")
        return joined.filter(
            F.col("stored").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("stored"))
        ).drop("stored")
