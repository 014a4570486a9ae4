"""Data quality audits for input problems that would distort the county reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.npi import npi_defect
from careatlas.functions.provider import (
    practice_zip,
    primary_code,
    primary_slot,
    slot_array,
    specialty_codes,
)
from careatlas.functions.text import empty_to_null, folded
from careatlas.operators.changes import DAYS_BETWEEN_FILES, with_arrival_delay
from careatlas.operators.joins import grid_join, lookup_join
from careatlas.operators.profiling import profile_columns
from careatlas.operators.rows import union_all
from careatlas.sources.dataset import DataFolder


def registry_column_profile(
    spark: SparkSession, data_dir: str, table: str = "providers"
) -> DataFrame:
    """Profile each registry column's missing values, cardinality and most frequent value."""
    return profile_columns(DataFolder(spark, data_dir).read_as_stored(table))


def npi_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NPIs in the registry, updates and deactivations that are malformed or have an invalid check digit."""
    data = DataFolder(spark, data_dir)
    npis = union_all(
        data.read(table).select(F.lit(table).alias("source_table"), "npi")
        for table in ("providers", "provider_updates", "deactivations")
    )
    reason = npi_defect()
    invalid_npis = (
        npis.filter(reason.isNotNull())
        .groupBy("source_table", "npi")
        .agg(F.count("*").alias("occurrences"))
    )
    return invalid_npis.select(
        "source_table", "npi", reason.alias("reason"), "occurrences"
    )


def primary_switch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's primary taxonomy slot, flagging missing or conflicting primary specialties."""
    providers = DataFolder(spark, data_dir).read("providers")
    primary_codes = F.array_compact(
        slot_array("if({switch} = 'Y', coalesce({code}, ''), NULL)")
    )
    slot_summary = providers.select(
        "npi",
        F.size(specialty_codes()).alias("filled_slots"),
        primary_slot().alias("primary_slot"),
        primary_codes.alias("marked"),
    )
    status = """
        CASE WHEN primary_slot IS NULL THEN 'none'
             WHEN marked[0] = '' THEN 'code_missing'
             WHEN size(array_except(marked, array(''))) > 1 THEN 'conflict'
             ELSE 'ok' END AS status"""
    return slot_summary.selectExpr(
        "npi",
        "filled_slots",
        "size(marked) AS primary_switches",
        "primary_slot",
        "nullif(get(marked, 0), '') AS taxonomy_code",
        status,
    )


def geography_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each county code's coverage in the crosswalk, county name and census tables."""
    return DataFolder(spark, data_dir).geography().coverage()


def provider_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers dropped from the county summary, with the first check that each one failed."""
    data = DataFolder(spark, data_dir)
    providers = data.read("providers").select(
        "npi",
        primary_slot().alias("slot"),
        empty_to_null(primary_code()).alias("taxonomy_code"),
        practice_zip().alias("zip_code"),
    )
    codes = data.read("taxonomy_codes").selectExpr(
        "code AS taxonomy_code", "true AS is_known"
    )
    enriched = lookup_join(
        providers, codes, ["taxonomy_code"], "left", spread_by=["npi"]
    )
    enriched = lookup_join(
        enriched,
        data.geography().zip_coverage(),
        ["zip_code"],
        "left",
        spread_by=["npi"],
    )
    reason = """
        CASE WHEN slot IS NULL THEN 'no_primary_switch'
             WHEN taxonomy_code IS NULL THEN 'no_primary_code'
             WHEN is_known IS NULL THEN 'unknown_taxonomy'
             WHEN zip_code IS NULL THEN 'no_postal_code'
             WHEN in_census IS NULL THEN 'zip_not_in_crosswalk'
             WHEN NOT in_census THEN 'county_not_in_census'
             WHEN NOT assignable THEN 'county_not_named' END AS reason"""
    return enriched.selectExpr("npi", reason, "taxonomy_code", "zip_code").filter(
        "reason IS NOT NULL"
    )


def zip_state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose reported state matches none of their ZIP's states. Their county may be incorrect."""
    data = DataFolder(spark, data_dir)
    states = F.sort_array(F.collect_set(folded("usps_zip_pref_state"))).alias("states")
    zip_states = (
        data.read("zip_county").groupBy(F.col("zip").alias("zip_code")).agg(states)
    )
    provider_states = data.read("providers").select(
        "npi", practice_zip().alias("zip_code"), folded(C.STATE).alias("provider_state")
    )
    return (
        lookup_join(
            provider_states, zip_states.filter("size(states) > 0"), ["zip_code"]
        )
        .filter("NOT array_contains(states, provider_state)")
        .selectExpr(
            "npi", "zip_code", "provider_state", "array_join(states, ',') AS zip_states"
        )
    )


def weekly_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly file's records, duplicates and late arrivals, and the missing weeks before it."""
    updates = with_arrival_delay(DataFolder(spark, data_dir).read("provider_updates"))
    record_counts = updates.groupBy(
        "file_date", "update_id", "received_at", "is_late"
    ).count()
    file_stats = record_counts.groupBy("file_date").agg(
        F.expr("count(*) AS records"),
        F.expr("sum(count - 1) AS repeats"),
        F.expr("count_if(is_late) AS late_records"),
        F.expr("min(received_at) AS first_received_at"),
        F.expr("max(received_at) AS last_received_at"),
    )
    # An unpartitioned window is safe here because there is only one row per weekly file.
    days_since_last = "datediff(file_date, lag(file_date) OVER (ORDER BY file_date))"
    return file_stats.selectExpr(
        "*",
        f"coalesce(({days_since_last} - 1) div {DAYS_BETWEEN_FILES}, 0) AS weeks_missing_before",
        "CASE late_records WHEN 0 THEN 'on_time' WHEN records THEN 'late' ELSE 'partly_late' END AS status",
    )


def repeated_key_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of type, name, address and specialty that a self-join on a non-unique NPI produces.

    An NPI with k rows fans out to k^4 rows. Pre-aggregating each field's values and multiplying the
    counts avoids generating those rows. ``copies`` is exact to 38 digits; on overflow, which takes
    about three billion rows for one NPI, the job fails with an error identifying that NPI.
    """
    updates = DataFolder(spark, data_dir).read("provider_updates")
    records = updates.select(
        *C.aliased_columns("npi", "entity_type_code", "last_name", "postal_code"),
        primary_code().alias("taxonomy_code"),
    )
    fields = records.columns[1:]
    value_counts = (
        records.groupBy("npi", field).agg(F.count("*").alias(f"{field}_rows"))
        for field in fields
    )
    combinations = reduce(
        lambda left, right: grid_join(left, right, ["npi"]), value_counts
    )
    row_count = reduce(
        F.try_multiply,
        (F.col(f"{field}_rows").cast("decimal(38, 0)") for field in fields),
    )
    overflow_error = F.raise_error(
        F.concat(F.lit("Too many copies to count for npi "), "npi")
    )
    return combinations.select(
        "npi", *fields, F.coalesce(row_count, overflow_error).alias("copies")
    )
