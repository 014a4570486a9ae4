"""Jobs that apply weekly updates and deactivation notices to the stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.columns import aliased_columns
from careatlas.concurrency import run_together
from careatlas.operators.changes import (
    flag_deactivated,
    filter_latest_files,
    merge_with_actions,
)
from careatlas.sources.dataset import GEOGRAPHY_TABLES, DataFolder
from careatlas.storage.county_ledger import CountyLedger
from careatlas.storage.registry_table import RegistryTable
from careatlas.storage.results import store
from careatlas.storage.scratch import output_folder
from careatlas.storage.table import Table

RECORD_FIELDS = (
    "entity_type_code",
    "organization_name",
    "last_name",
    "address_line_1",
    "postal_code",
    "last_update_date",
)


def refresh_registry(
    data: DataFolder, path: str, with_notices: bool = False
) -> DataFrame:
    """Incrementally refresh the registry at ``path`` from the data folder and return its current records."""
    registry = RegistryTable(data.spark, path)
    steps = [
        lambda: registry.start_from(
            data.read_as_stored("providers"), data.edition("providers")
        ),
        lambda: registry.upsert(data.read_as_stored("provider_updates")),
    ]
    if with_notices:
        steps.append(lambda: registry.deactivate(data.read("deactivations")))
    run_together(data.spark, *steps)
    return registry.read()


def weekly_update_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the stored registry from the full extract if needed, and upsert every weekly file into it."""
    registry = refresh_registry(
        DataFolder(spark, data_dir), output_folder(spark, out_dir, "registry")
    )
    return registry.select(
        *aliased_columns("npi", "file_date", "update_id", *RECORD_FIELDS)
    )


def latest_two_updates_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int = 2
) -> DataFrame:
    """Merge only the latest weekly files into the extract and store the result with each record's merge action."""
    data = DataFolder(spark, data_dir)
    recent_updates = filter_latest_files(data.read_as_stored("provider_updates"), files)
    merged = merge_with_actions(data.read_as_stored("providers"), recent_updates)
    stored = store(merged, output_folder(spark, out_dir, "recently_merged_registry"))
    return stored.select(*aliased_columns("npi", "action", "file_date", *RECORD_FIELDS))


def deactivation_flag_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the registry with deactivated providers soft-deleted, so that their records are retained."""
    data = DataFolder(spark, data_dir)
    flagged = flag_deactivated(
        data.read_as_stored("providers"), data.read("deactivations")
    )
    stored = Table(spark, output_folder(spark, out_dir, "flagged_registry")).write(
        flagged, "flagged", bucketed=True
    )
    return stored.select(
        *aliased_columns(
            "npi",
            "is_active",
            "deactivation_date",
            "entity_type_code",
            "organization_name",
            "last_name",
        )
    )


def incremental_county_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed updates to the stored county counts and return the weekly ledger."""
    data = DataFolder(spark, data_dir)
    fingerprint = data.edition("providers", "provider_updates", *GEOGRAPHY_TABLES)
    folder = output_folder(spark, out_dir, "county_ledger")
    ledger = CountyLedger(
        folder,
        data.read("providers"),
        data.geography(),
        data.edition("providers", *GEOGRAPHY_TABLES),
    )
    ledger.apply(data.read("provider_updates"))
    store(ledger.current(), output_folder(spark, out_dir, "county_counts"), fingerprint)
    return ledger.weekly()
