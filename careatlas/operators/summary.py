"""The provider summary: one readable row for each wide registry record."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.postal import standard_zip
from careatlas.functions.provider import (
    entity_name,
    entity_type,
    practice_address,
    practice_zip,
    primary_code,
)
from careatlas.functions.text import empty_to_null
from careatlas.operators.geography import CountyRule, Geography
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import with_column_no_pushdown
from careatlas.operators.schema import require_columns

SUMMARY_INPUT_COLUMNS = (
    C.NPI,
    C.ENTITY_TYPE_CODE,
    C.LEGAL_NAME,
    *C.PERSON_NAME_PARTS,
    *C.ADDRESS_PARTS,
    *C.SLOT_COLUMNS,
)
DESCRIPTION_COLUMNS = ("grouping", "classification", "specialization")
SUMMARY_COLUMNS = (
    "npi",
    "entity_type",
    "entity_name",
    "practice_address",
    "taxonomy_code",
    *DESCRIPTION_COLUMNS,
    "zip_code",
)


def nullify_empty_strings(taxonomy: DataFrame) -> DataFrame:
    """Select taxonomy codes and descriptions, replacing empty strings with null to match exported data."""
    return taxonomy.selectExpr(
        *(f"nullif({name}, '') AS {name}" for name in ("code", *DESCRIPTION_COLUMNS))
    )


def join_taxonomy_descriptions(
    df: DataFrame, taxonomy: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the grouping, classification and specialization of each row's ``taxonomy_code``."""
    descriptions = taxonomy.selectExpr("code AS taxonomy_code", *DESCRIPTION_COLUMNS)
    return lookup_join(df, descriptions, ["taxonomy_code"], how, spread_by=[C.NPI])


def with_specialty(
    registry: DataFrame, taxonomy: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each registry record's primary ``taxonomy_code`` and its description.

    An inner join drops records whose primary code is missing or unknown; a left join keeps them.
    """
    return join_taxonomy_descriptions(
        with_column_no_pushdown(registry, "taxonomy_code", primary_code()),
        taxonomy,
        how,
    )


def select_summary_fields(
    registry: DataFrame, *extra_cols: str, repair_zips: bool = False
) -> DataFrame:
    """Select the summary fields that need no lookup, plus ``extra_cols``."""
    require_columns(registry, SUMMARY_INPUT_COLUMNS, "The registry")
    zip_code = standard_zip(C.POSTAL_CODE) if repair_zips else practice_zip()
    return with_column_no_pushdown(
        registry.filter(F.col(C.NPI).isNotNull()), "taxonomy_code", primary_code()
    ).select(
        C.NPI,
        entity_type().alias("entity_type"),
        entity_name().alias("entity_name"),
        practice_address().alias("practice_address"),
        empty_to_null("taxonomy_code").alias("taxonomy_code"),
        zip_code.alias("zip_code"),
        *extra_cols,
    )


def complete_summary(fields_df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Join taxonomy descriptions to :func:`select_summary_fields` output, keeping rows with a known primary code."""
    return join_taxonomy_descriptions(
        fields_df, nullify_empty_strings(taxonomy)
    ).select(*SUMMARY_COLUMNS)


def summarize(
    registry: DataFrame, taxonomy: DataFrame, repair_zips: bool = False
) -> DataFrame:
    """Return the type, name, address, primary specialty and ZIP of each provider with a known primary code.

    Accepts any table with the registry's columns, scanning it once without a shuffle. The ZIP is a prefix of
    the raw postal code, unless ``repair_zips`` is set to standardize it.
    """
    return complete_summary(
        select_summary_fields(registry, repair_zips=repair_zips), taxonomy
    )


def summary_with_county(
    summary: DataFrame, geography: Geography, rule: CountyRule = CountyRule.POPULATION
) -> DataFrame:
    """Add the county name to each summary row, dropping rows with no matching county."""
    county_names = geography.names.withColumn(
        "countyname_fips", empty_to_null("countyname_fips")
    )
    with_county = replace(geography, names=county_names).join_on_zip(summary, rule=rule)
    return with_county.selectExpr(
        *SUMMARY_COLUMNS, "county_name AS county_with_highest_pop"
    )
