"""Duplicate detection and entity resolution for persons and facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import (
    FACILITY,
    PERSON,
    parse_entity_type,
    practice_zip,
)
from careatlas.functions.text import folded
from careatlas.operators.entities import resolve_entities
from careatlas.operators.graphs import resolve_chains
from careatlas.operators.joins import lookup_join
from careatlas.operators.typos import find_similar_names
from careatlas.sources.dataset import DataFolder
from careatlas.storage.scratch import materialize


def duplicate_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons with the same name and ZIP under multiple NPIs. These duplicates inflate county counts."""
    providers = DataFolder(spark, data_dir).read("providers")
    key_exprs = {
        "first_name": folded(C.FIRST_NAME),
        "last_name": folded(C.LAST_NAME),
        "zip_code": practice_zip(),
    }
    key_cols = list(key_exprs)
    persons = materialize(
        providers.filter(parse_entity_type() == PERSON)
        .withColumns(key_exprs)
        .select("npi", *key_cols)
    )
    groups = persons.groupBy(*key_cols).agg(
        F.min("npi").alias("group_npi"), F.count("*").alias("group_size")
    )
    members = lookup_join(
        persons, groups.filter("group_size > 1"), key_cols, spread_by=["npi"]
    )
    return members.select("npi", "group_npi", "group_size", *key_cols)


def similar_facility_names(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find facility name pairs in the same ZIP within edit distance ``max_edits``, with each name's frequency."""
    facilities = (
        DataFolder(spark, data_dir)
        .read("providers")
        .filter(parse_entity_type() == FACILITY)
    )
    by_name = facilities.groupBy(
        practice_zip().alias("zip_code"), folded(C.LEGAL_NAME).alias("name")
    )
    name_counts = materialize(by_name.agg(F.count("*").alias("facilities")).dropna())
    pairs = find_similar_names(name_counts, ["zip_code"], max_edits, carry="facilities")
    return pairs.select(
        "zip_code", "name_a", "name_b", "distance", "facilities_a", "facilities_b"
    )


def replacement_npi_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced NPI to its final replacement, flagging cycles and targets missing from the registry."""
    providers = DataFolder(spark, data_dir).read("providers")
    edges = (
        providers.filter(F.col(C.REPLACEMENT_NPI) != "")
        .select(C.NPI, C.REPLACEMENT_NPI)
        .toDF("node", "target")
    )
    known_npis = providers.selectExpr("npi AS target", "true AS is_known")
    resolved = lookup_join(
        resolve_chains(edges), known_npis, ["target"], "left", spread_by=["node"]
    )
    status = "CASE WHEN target IS NULL THEN 'cycle' WHEN is_known THEN 'resolved' ELSE 'unknown_target' END"
    return resolved.selectExpr(
        "node AS npi", f"{status} AS status", "target AS final_npi", "int(hops) AS hops"
    )


def provider_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the NPIs of the same person or facility, and attach the entity's golden record to each.

    Filtering on ``npi = best_npi`` yields a deduplicated directory with one row per entity.
    """
    data = DataFolder(spark, data_dir)
    return resolve_entities(data.read("providers"), data.read("provider_updates"))
