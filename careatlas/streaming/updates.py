"""Streaming jobs for weekly provider updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import practice_zip, primary_code
from careatlas.functions.text import empty_to_null, folded
from careatlas.operators.changes import (
    DAYS_BETWEEN_FILES,
    VERSION_COLUMNS,
    filter_updates_for_providers,
    with_arrival_delay,
)
from careatlas.operators.moves import zip_moves
from careatlas.operators.rows import sum_columns
from careatlas.operators.summary import join_taxonomy_descriptions
from careatlas.sources.dataset import DataFolder
from careatlas.storage.keyed_table import KeyedTable, get_or_create_baseline
from careatlas.storage.paths import join_path
from careatlas.storage.registry_table import RegistryTable
from careatlas.storage.scratch import output_folder
from careatlas.storage.table import Table
from careatlas.streaming.runner import (
    append_to_folder,
    read_table_stream,
    for_each_batch,
)


def stream_update_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each update exactly once into a raw table, however late its duplicates arrive, and flag late records."""
    job_dir = output_folder(spark, out_dir, "update_landing")
    raw_table = Table(spark, join_path(job_dir, "records"), widening=True)
    updates = with_arrival_delay(
        read_table_stream(DataFolder(spark, data_dir), "provider_updates")
    )
    for_each_batch(
        updates,
        job_dir,
        lambda batch_df, load_name: raw_table.write_unseen(
            batch_df, ["update_id"], load_name
        ),
    )
    return raw_table.read().select(
        "update_id", "npi", "file_date", "received_at", "delay_days", "is_late"
    )


def stream_registry_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming updates into the stored registry. A late row never overwrites a newer one."""
    data = DataFolder(spark, data_dir)
    job_dir = output_folder(spark, out_dir, "live_registry")
    registry = RegistryTable(spark, join_path(job_dir, "records"))
    registry.start_from(data.read_as_stored("providers"), data.edition("providers"))
    for_each_batch(
        read_table_stream(data, "provider_updates"),
        job_dir,
        lambda batch_df, _: registry.upsert(batch_df),
    )
    fields = C.aliased_columns(
        "entity_type_code", "organization_name", "last_name", "postal_code"
    )
    return registry.read().select("npi", *VERSION_COLUMNS, *fields)


def stream_county_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming update with its primary specialty and county, keeping unmatched rows."""
    data = DataFolder(spark, data_dir)
    updates = read_table_stream(data, "provider_updates").select(
        "update_id", "npi", C.POSTAL_CODE, *C.SLOT_COLUMNS
    )
    with_taxonomy_code = updates.withColumn(
        "taxonomy_code", empty_to_null(primary_code())
    )
    with_county = data.geography().locate(
        join_taxonomy_descriptions(
            with_taxonomy_code, data.read("taxonomy_codes"), "left"
        ),
        "left",
    )
    enriched = with_county.select(
        "update_id",
        "npi",
        "taxonomy_code",
        "grouping",
        "classification",
        "zip_code",
        "county_fips",
        "county_name",
    )
    return append_to_folder(enriched, output_folder(spark, out_dir, "enriched_updates"))


def stream_update_volume_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count updates per state in seven-day sliding windows starting each midnight, to detect missing or late files."""
    job_dir = output_folder(spark, out_dir, "update_volume")
    counted_table, windows_table = (
        Table(spark, join_path(job_dir, name)) for name in ("counted", "windows")
    )

    def update_window_counts(batch_df: DataFrame, load_name: str) -> None:
        aggregations = [
            *sum_columns("updates", "late_updates"),
            F.max("latest_file_date").alias("latest_file_date"),
        ]
        new_updates = counted_table.write_unseen(
            batch_df, ["update_id"], load_name
        ).selectExpr(
            "day",
            "state",
            "1 AS updates",
            "int(is_late) AS late_updates",
            "file_date AS latest_file_date",
        )
        # Pre-aggregate by day so that daily totals, not individual records, are exploded into seven windows each.
        window_starts = F.explode(
            F.sequence(F.date_sub("day", DAYS_BETWEEN_FILES - 1), "day")
        )
        windows = (
            new_updates.groupBy("day", "state")
            .agg(*aggregations)
            .withColumn("day", window_starts)
        )
        windows = windows.withColumn(
            "window_start", F.col("day").cast("timestamp_ntz")
        ).drop("day")
        if previous_loads := windows_table.others(load_name):
            windows = windows.unionByName(windows_table.read(previous_loads[-1:]))
        windows_table.write(
            windows.groupBy("window_start", "state").agg(*aggregations), load_name
        )

    updates = with_arrival_delay(
        read_table_stream(DataFolder(spark, data_dir), "provider_updates")
    )
    group_columns = [
        F.col("received_at").cast("date").alias("day"),
        folded(C.STATE).alias("state"),
    ]
    for_each_batch(
        updates.select("update_id", "file_date", "is_late", *group_columns),
        job_dir,
        update_window_counts,
    )
    return windows_table.read_latest()


def stream_provider_zip_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track how often each updated provider has changed ZIP code.

    A late row can fall between two existing ones, so each batch recomputes its providers from their full history.
    """
    data = DataFolder(spark, data_dir)
    job_dir = output_folder(spark, out_dir, "zip_moves")
    history_table = Table(spark, join_path(job_dir, "entries"))
    moves_table = KeyedTable(spark, join_path(job_dir, "tracks"))
    initial_zips = data.read("providers").select(
        "npi", practice_zip().alias("zip_code")
    )
    baseline = get_or_create_baseline(
        initial_zips, f"{job_dir}_origins", data.edition("providers")
    )

    def recompute_zip_moves(batch_df: DataFrame, load_name: str) -> None:
        history = history_table.write_unseen(batch_df, ["update_id"], load_name)
        if history_table.others(load_name):
            history = filter_updates_for_providers(history_table.read(), history)
        moves_table.put(zip_moves(baseline, history))

    updates = read_table_stream(data, "provider_updates").select(
        "npi", *VERSION_COLUMNS, practice_zip().alias("zip_code")
    )
    for_each_batch(updates, job_dir, recompute_zip_moves)
    return moves_table.read()
