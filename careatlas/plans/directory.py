"""Jobs that build and export the provider directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.concurrency import run_together
from careatlas.functions.provider import (
    entity_name,
    name_source,
    primary_slot,
    explode_specialty_slots,
)
from careatlas.operators.geography import CountyRule, state_of
from careatlas.operators.sampling import stratified_sample
from careatlas.operators.schema import clean_column_names, require_unique
from careatlas.operators.summary import (
    join_taxonomy_descriptions,
    summarize,
    select_summary_fields,
    summary_with_county,
    with_specialty,
    nullify_empty_strings,
)
from careatlas.plans.updates import refresh_registry
from careatlas.sources.dataset import GEOGRAPHY_TABLES, DataFolder
from careatlas.storage.results import export_csv, stage_csv
from careatlas.storage.scratch import output_folder


def provider_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type label, name, address, primary code and ZIP of all providers, even those not in the summary."""
    return select_summary_fields(DataFolder(spark, data_dir).read("providers"))


def registry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, name, address and specialty of each provider with a known primary specialty."""
    data = DataFolder(spark, data_dir)
    return summarize(data.read("providers"), data.read("taxonomy_codes"))


def registry_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider summary with the name of the most populous county in each provider's ZIP."""
    return summary_with_county(
        registry_summary(spark, data_dir), DataFolder(spark, data_dir).geography()
    )


def registry_with_county_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county summary with populations compared as strings, to reconcile with exports built that way."""
    geography = DataFolder(spark, data_dir).geography()
    return summary_with_county(
        registry_summary(spark, data_dir), geography, CountyRule.POPULATION_AS_TEXT
    )


def provider_summary_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "providers",
) -> DataFrame:
    """Export the summary of a registry table as CSV, then read it back and return it.

    ``table`` may be any table in ``data_dir`` that has the registry's columns; the export is named
    ``<table>_summary``. Missing columns or duplicate NPIs fail the job before an existing export is modified.
    """
    data = DataFolder(spark, data_dir)
    registry = clean_column_names(data.read_as_stored(table))
    summary = summarize(registry, data.read("taxonomy_codes"))
    path = output_folder(spark, out_dir, f"{table}_summary")
    _, staged_export = run_together(
        spark,
        lambda: require_unique(registry, C.NPI, table),
        lambda: stage_csv(summary, path),
    )
    return staged_export.publish().read_back()


def current_directory_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the weekly updates, flag deactivations, write the updated registry and export its county directory.

    The registry is written incrementally, and the export is replaced only if an input has changed.
    An interrupted refresh is safe to rerun.
    """
    data = DataFolder(spark, data_dir)
    input_version = data.edition(
        "providers",
        "provider_updates",
        "deactivations",
        "taxonomy_codes",
        *GEOGRAPHY_TABLES,
    )
    registry = refresh_registry(
        data, output_folder(spark, out_dir, "current_registry"), with_notices=True
    )
    records = registry.selectExpr(
        "npi", C.POSTAL_CODE, *C.SLOT_COLUMNS, "is_active", "file_date"
    )
    with_county = data.geography().locate(
        with_specialty(records, data.read("taxonomy_codes"))
    )
    entries = with_county.select(
        "npi",
        "taxonomy_code",
        "classification",
        "zip_code",
        "county_fips",
        "county_name",
        "is_active",
        "file_date",
    )
    return export_csv(
        entries,
        output_folder(spark, out_dir, "county_directory_csv"),
        keep_empty=True,
        edition=input_version,
    )


def state_folder_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export providers and their counties as CSV partitioned by state, and return statistics for each partition."""
    data = DataFolder(spark, data_dir)
    provider_cols = C.aliased_columns(
        "npi",
        "organization_name",
        "last_name",
        "address_line_1",
        "address_line_2",
        "postal_code",
    )
    with_county = data.geography().locate(data.read("providers"))
    output_df = with_county.select(
        *provider_cols, "county_fips", state_of("county_fips").alias("state_fips")
    )
    exported = export_csv(
        output_df,
        output_folder(spark, out_dir, "providers_by_state"),
        folder_per="state_fips",
    )
    return exported.groupBy("state_fips").agg(
        F.count("*").alias("providers"),
        F.count_distinct("county_fips").alias("counties"),
        F.min("npi").alias("first_npi"),
        F.max("npi").alias("last_npi"),
    )


def registry_sample_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Export a reproducible sample of full records for test runs, stratified proportionally by state."""
    providers = DataFolder(spark, data_dir).read_as_stored("providers")
    sample = stratified_sample(providers, C.NPI, C.STATE, size, seed)
    export_csv(
        sample.drop("stratum_rows"), output_folder(spark, out_dir, "registry_sample")
    )
    return sample.select(
        *C.aliased_columns("npi", "state", "entity_type_code", "stratum_rows")
    )


def provider_names_with_alternate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider display names, falling back to the other organization name if the legal name is missing."""
    providers = DataFolder(spark, data_dir).read("providers")
    name = entity_name(use_other_name=True)
    return providers.select(
        "npi", name.alias("entity_name"), name_source().alias("name_source")
    )


def provider_taxonomy_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider and non-empty specialty slot, so that secondary specialties are searchable too."""
    data = DataFolder(spark, data_dir)
    slots = (
        data.read("providers")
        .withColumn("primary_slot", primary_slot())
        .select("npi", "primary_slot", explode_specialty_slots())
        .filter("taxonomy_code != ''")
    )
    return join_taxonomy_descriptions(
        slots, nullify_empty_strings(data.read("taxonomy_codes")), "left"
    ).selectExpr(
        "npi",
        "slot",
        "taxonomy_code",
        "primary_switch",
        "slot <=> primary_slot AS is_primary",
        "grouping",
        "classification",
        "specialization",
    )
