"""Analyst export: the county summary using standardized ZIPs, enriched with all saved census variables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.text import as_number, empty_to_null
from careatlas.operators.geography import Geography
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import first_per_key, repartition_if_small, union_all
from careatlas.operators.summary import (
    SUMMARY_COLUMNS,
    join_taxonomy_descriptions,
    select_summary_fields,
    nullify_empty_strings,
)
from careatlas.plans.census import COUNTY_KEY
from careatlas.plans.full_run import RegistrySources
from careatlas.sources.dataset import DataFolder
from careatlas.sources.files import Source
from careatlas.sources.header_json import cell, data_rows, parse_payloads
from careatlas.storage.paths import join_path
from careatlas.storage.results import stage_csv, store
from careatlas.storage.scratch import output_folder

COUNTY_COLUMN = "county_with_highest_pop"


def census_enriched_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich providers with their county's latest census values and export them with one column per variable."""
    data = DataFolder(spark, data_dir)
    providers, taxonomy, responses = map(
        data.read, ("providers", "taxonomy_codes", "census_responses")
    )
    return enrich_and_export(
        providers, taxonomy, data.geography(), responses, output_folder(spark, out_dir)
    )


def run_census_export(
    spark: SparkSession, sources: RegistrySources, census_source: Source, out_dir: str
) -> DataFrame:
    """Run :func:`enrich_and_export` directly on the raw sources."""
    registry, taxonomy, *geography_dfs = (source.read(spark) for source in sources)
    return enrich_and_export(
        registry,
        taxonomy,
        Geography(*geography_dfs),
        census_source.read(spark),
        out_dir,
    )


def enrich_and_export(
    registry: DataFrame,
    taxonomy: DataFrame,
    geography: Geography,
    responses: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write ``census_figures`` and ``enriched_providers``, export ``enriched_summary``, and return long-format rows.

    Variables are inferred from the valid responses, so new ones need no code change. The result has one row per
    provider and variable, with a null ``value`` and ``survey_year`` where the county has no valid value.
    """
    census_values = store(
        census_figures(responses), join_path(out_dir, "census_figures")
    )
    variables = sorted(
        row.variable for row in census_values.select("variable").distinct().collect()
    )
    with_county = geography.standardized().join_on_zip(
        select_summary_fields(registry, repair_zips=True), "left"
    )
    with_census = lookup_join(
        with_county,
        get_latest_figures(census_values),
        ["county_fips"],
        "left",
        spread_by=["npi"],
    )
    enriched = store(with_census, join_path(out_dir, "enriched_providers"))

    summary = join_taxonomy_descriptions(
        enriched.filter("county_fips IS NOT NULL"), nullify_empty_strings(taxonomy)
    )
    county = empty_to_null("county_name").alias(COUNTY_COLUMN)
    wide_df = summary.select(
        *SUMMARY_COLUMNS, county, *map(_variable_column, variables)
    )
    stage_csv(wide_df, join_path(out_dir, "enriched_summary"), crlf=True).publish()

    long_df = enriched.withColumn(
        "variable", F.explode(F.lit(variables).cast("array<string>"))
    )
    census_exprs = (
        f"figures[variable].{name} AS {name}" for name in ("survey_year", "value")
    )
    return long_df.selectExpr(
        "npi", "variable", "zip_code", "county_fips", *census_exprs
    )


def census_figures(responses: DataFrame) -> DataFrame:
    """Unpivot valid responses to one numeric or null value per cell.

    Row 0 of each response is its header and only supplies variable names. Negative values become null because
    the census uses them as a sentinel for "no estimate".
    """
    parsed = parse_payloads(repartition_if_small(responses, "response_id"), COUNTY_KEY)
    valid_rows = (
        data_rows(parsed)
        .filter("fits")
        .withColumn("county_fips", F.concat(*map(cell, COUNTY_KEY)))
    )
    headers = parsed.filter("problem IS NULL").withColumn("row_no", F.lit(0))
    cells = union_all([valid_rows, headers.drop("rows")]).selectExpr(
        "*", "posexplode(header) AS (place, name)"
    )
    numeric_value = as_number(F.get("cells", "place"))
    return cells.select(
        F.lower("name").alias("variable"),
        *("county_fips", "survey_year", "fetched_at", "response_id", "row_no"),
        F.when(numeric_value >= 0, numeric_value).alias("value"),
    ).filter(~F.col("variable").isin("name", *COUNTY_KEY))


def get_latest_figures(census_values: DataFrame) -> DataFrame:
    """Return a map per ``county_fips`` from each variable to its latest non-null ``value`` and its ``survey_year``."""
    latest_first = [
        F.desc(name) for name in ("survey_year", "fetched_at", "response_id", "row_no")
    ]
    latest = first_per_key(
        census_values.dropna(subset=["county_fips", "value"]),
        ["county_fips", "variable"],
        latest_first,
    )
    map_sql = (
        "map_from_entries(collect_list((variable, (survey_year, value)))) AS figures"
    )
    return latest.groupBy("county_fips").agg(F.expr(map_sql))


def _variable_column(variable: str) -> Column:
    """Format a variable's value as a string, without decimals for integers.

    The column name is prefixed if it is empty or collides with a summary column.
    """
    value = F.col("figures")[variable]["value"]
    int_value = value.try_cast("bigint")
    formatted = F.when(int_value == value, int_value.cast("string")).otherwise(
        value.cast("string")
    )
    return formatted.alias(
        f"census-{variable}"
        if variable in (*SUMMARY_COLUMNS, COUNTY_COLUMN, "")
        else variable
    )
