"""Provider counts per county, maintained incrementally from the weekly files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.columns import POSTAL_CODE
from careatlas.operators.changes import (
    VERSION_COLUMNS,
    build_record_transitions,
    filter_updates_for_providers,
)
from careatlas.operators.geography import Geography
from careatlas.operators.rows import sum_columns, union_all
from careatlas.storage.keyed_table import get_or_create_baseline
from careatlas.storage.paths import join_path
from careatlas.storage.scratch import materialize
from careatlas.storage.table import Table


class CountyLedger:
    """Tracks how many providers ``entered`` and ``departed`` each county in each weekly file.

    The extract is read and counted once, as ledger entries with a null date. Later runs process only providers
    with new updates: their earlier entries are reversed and recomputed with the new rows included. Replaying a
    file is therefore idempotent, and a late-arriving file also corrects the weeks after it.
    """

    def __init__(
        self, path: str, extract: DataFrame, geography: Geography, edition: str
    ) -> None:
        self._placements = Table(extract.sparkSession, join_path(path, "placements"))
        self._bookings = Table(extract.sparkSession, join_path(path, "bookings"))
        self._geography = geography
        provider_counties = geography.locate(extract).select("npi", "county_fips")
        self._origins = get_or_create_baseline(
            provider_counties, join_path(path, "origins"), edition
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply unprocessed updates to the ledger."""
        # A batch is committed once its ledger entries are published. Until then a restart retries it under the same name.
        batch_name = f"step_{len(self._bookings.loads()) + 1}"
        new_updates = self._placements.unseen(
            updates.select("npi", *VERSION_COLUMNS, POSTAL_CODE),
            ["update_id"],
            batch_name,
        )
        previous_batches = self._placements.others(batch_name)
        if previous_batches and (new_updates := materialize(new_updates)).isEmpty():
            return
        with_county = self._geography.locate(new_updates, "left").select(
            "npi", *VERSION_COLUMNS, "county_fips"
        )
        new_assignments = self._placements.write(with_county, batch_name)
        if previous_batches:
            history = filter_updates_for_providers(
                self._placements.read(previous_batches), new_assignments
            )
            parts = [
                self._bookings.read_latest(),
                self._moves(history, -1),
                self._moves(history.unionByName(new_assignments)),
            ]
        else:
            parts = [
                self._origins.selectExpr("county_fips", "1 AS entered"),
                self._moves(new_assignments),
            ]
        entries = (
            union_all(parts)
            .groupBy("county_fips", "file_date")
            .agg(*sum_columns("entered", "departed"))
        )
        self._bookings.write(entries.filter("entered > 0 OR departed > 0"), batch_name)

    def _moves(self, assignments: DataFrame, sign: int = 1) -> DataFrame:
        transitions = build_record_transitions(
            self._origins, assignments, F.col("county_fips")
        ).filter("NOT before <=> after")
        unpivot_sql = f"stack(2, after, {sign}, 0, before, 0, {sign}) AS (county_fips, entered, departed)"
        return transitions.selectExpr("file_date", unpivot_sql).filter(
            "county_fips IS NOT NULL"
        )

    def weekly(self) -> DataFrame:
        """Return the ledger entries per county and weekly file, with the running total as ``providers_after``."""
        running_total_sql = "sum(entered - departed) OVER (PARTITION BY county_fips ORDER BY file_date NULLS FIRST)"
        entries = self._bookings.read_latest().withColumn(
            "providers_after", F.expr(running_total_sql)
        )
        return entries.filter("file_date IS NOT NULL")

    def current(self) -> DataFrame:
        """Return the current ``providers`` count for each county that has ever had a provider."""
        return (
            self._bookings.read_latest()
            .groupBy("county_fips")
            .agg(F.expr("sum(entered - departed) AS providers"))
        )
