"""Provider change history: record versions, county moves and deactivations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import primary_code
from careatlas.functions.text import as_date, empty_to_null
from careatlas.operators.changes import (
    VERSION_COLUMNS,
    detect_county_moves,
    detect_field_changes,
    get_earliest_deactivations,
    flag_deactivated,
    build_scd2_history,
    get_latest_updates,
    with_null_version,
)
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import sum_columns, union_all
from careatlas.operators.summary import with_specialty
from careatlas.sources.dataset import DataFolder
from careatlas.storage.results import store
from careatlas.storage.scratch import output_folder

TRACKED_FIELDS = ("organization_name", "last_name", "address_line_1", "postal_code")


def provider_history_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store an SCD Type 2 history of each provider's name, address and primary specialty."""
    data = DataFolder(spark, data_dir)
    tracked_cols = [
        empty_to_null(C.COLUMN_ALIASES[name]).alias(name) for name in TRACKED_FIELDS
    ]
    tracked_cols.append(empty_to_null(primary_code()).alias("taxonomy_code"))
    history = build_scd2_history(
        data.read("providers"), data.read("provider_updates"), tracked_cols
    )
    return store(history, output_folder(spark, out_dir, "provider_history"))


def weekly_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes per provider and weekly file, with the old and new values."""
    data = DataFolder(spark, data_dir)
    return detect_field_changes(
        data.read_as_stored("providers"), data.read_as_stored("provider_updates")
    )


def county_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider moves by origin and destination county, with the first and last weekly file dates."""
    data = DataFolder(spark, data_dir)
    moves = detect_county_moves(
        data.read("providers"), data.read("provider_updates"), data.geography()
    )
    return moves.groupBy("from_county", "to_county").agg(
        F.count("*").alias("moves"),
        F.count_distinct("npi").alias("providers"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
    )


def record_at_deactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deactivated provider's record as of its deactivation date, with the number of later updates."""
    data = DataFolder(spark, data_dir)
    fields = ("entity_type_code", "organization_name", "last_name", "postal_code")
    deactivations = get_earliest_deactivations(data.read("deactivations")).filter(
        "deactivation_date IS NOT NULL"
    )
    base_records = with_null_version(data.read("providers")).join(deactivations, "npi")
    updates = lookup_join(
        data.read("provider_updates"), deactivations, ["npi"], spread_by=["update_id"]
    )
    candidates = union_all(
        [base_records, updates.filter("file_date <= deactivation_date")]
    )
    source = F.expr("if(file_date IS NULL, 'registry', 'update') AS record_source")
    as_of_records = get_latest_updates(
        candidates.select(*C.aliased_columns("npi", *VERSION_COLUMNS, *fields), source)
    )
    later_updates = updates.filter("file_date > deactivation_date").groupBy("npi")
    return (
        deactivations.join(as_of_records, "npi", "left")
        .join(
            later_updates.agg(F.count_distinct("update_id").alias("later_updates")),
            "npi",
            "left",
        )
        .fillna({"record_source": "none", "later_updates": 0})
        .select(
            "npi",
            "deactivation_date",
            "record_source",
            "file_date",
            *fields,
            "later_updates",
        )
    )


def deactivation_rates_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider deactivation rate by specialty grouping and registration year."""
    data = DataFolder(spark, data_dir)
    providers = with_specialty(
        data.read("providers"), data.read("taxonomy_codes"), "left"
    )
    cohorts = providers.select(
        "npi", "grouping", F.year(as_date(C.ENUMERATION_DATE)).alias("enumeration_year")
    )
    return (
        flag_deactivated(cohorts, data.read("deactivations"))
        .groupBy("grouping", "enumeration_year")
        .agg(
            F.count("*").alias("providers"),
            F.expr("count_if(NOT is_active) AS deactivated"),
        )
        .withColumn("deactivation_rate", F.expr("deactivated / providers"))
    )


def county_yearly_active_providers(
    spark: SparkSession, data_dir: str, first_year: int = 2005, last_year: int = 2025
) -> DataFrame:
    """Count providers added, deactivated and active at year end, by year and current county."""
    data = DataFolder(spark, data_dir)
    with_county = data.geography().locate(data.read("providers"))
    registrations = with_county.select(
        "npi", "county_fips", F.year(as_date(C.ENUMERATION_DATE)).alias("start")
    )
    active_periods = flag_deactivated(
        registrations.filter("start IS NOT NULL"), data.read("deactivations")
    )
    end_year = (
        "if(deactivation_date IS NULL, NULL, greatest(start, year(deactivation_date)))"
    )
    events = (
        active_periods.selectExpr(
            "county_fips",
            f"stack(2, start, 1, 0, {end_year}, 0, 1) AS (year, added, deactivated)",
        )
        .filter("year IS NOT NULL")
        .groupBy("county_fips", "year")
        .agg(*sum_columns("added", "deactivated"))
    )
    # Forward-fill the active count over years without events, and zero-fill the years before the first event.
    county_window = "OVER (PARTITION BY county_fips ORDER BY year)"
    year_ranges = events.selectExpr(
        "*",
        f"sum(added - deactivated) {county_window} AS active",
        f"greatest({first_year}, if(row_number() {county_window} = 1, {first_year}, year)) AS since",
        f"least({last_year}, lead(year) {county_window} - 1) AS until",
    )
    county_years = year_ranges.filter("since <= until").withColumn(
        "shown", F.expr("explode(sequence(since, until))")
    )
    return county_years.selectExpr(
        "county_fips",
        "shown AS year",
        "if(shown = year, added, 0) AS added",
        "if(shown = year, deactivated, 0) AS deactivated",
        "if(shown >= year, active, 0) AS active",
    )
