"""Entity resolution: group the ids of the same person or facility and build a golden record for each.

Matching uses every version of every record, so a provider who has since moved or changed name still matches on
an earlier address or name. Two ids are linked if

* they have the same entity type and have had the same name at the same street address or phone number, or
* they match in that way with names one edit apart and the same primary specialty; short names must match on both
  address and phone, or
* one replaced the other, and they have had names at most one edit apart.

A name or an address alone is never enough, as different providers often share one. Neither is a replacement,
since the new id may belong to a successor. An id that has never had a name is therefore never linked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.names import identifying_name, normalize_name
from careatlas.functions.provider import (
    entity_name,
    entity_type,
    practice_phone,
    primary_code,
)
from careatlas.functions.text import as_date, empty_to_null
from careatlas.operators.addresses import standardize_addresses
from careatlas.operators.changes import (
    VERSION_COLUMNS,
    with_null_version,
    deduplicate_weekly_updates,
)
from careatlas.operators.graphs import connected_components
from careatlas.operators.joins import (
    lookup_join,
    bloom_prefilter,
    split_by_bloom_filter,
)
from careatlas.operators.rows import repartition_if_small, union_all
from careatlas.operators.typos import find_similar_names
from careatlas.storage.scratch import materialize

# Below this length, one edit is as likely to be a different name as a typo, so a match needs more evidence.
MIN_FUZZY_NAME_LENGTH = 8

GOLDEN_RECORD_FIELDS = (
    "entity_type",
    "entity_name",
    "practice_address",
    "phone",
    "taxonomy_code",
)


def build_record_versions(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Combine each npi's extract row and weekly records, normalizing the fields used for matching and merging."""
    fields = {
        "entity_type": entity_type(),
        "entity_name": entity_name(use_other_name=True),
        "name": identifying_name(),
        "phone": practice_phone(),
        "taxonomy_code": empty_to_null(primary_code()),
        "successor": empty_to_null(C.REPLACEMENT_NPI),
        "updated_on": F.col(C.LAST_UPDATE_DATE),
    }
    extract, updates = (
        records.withColumns(fields).select(
            "npi", *VERSION_COLUMNS, *fields, *C.ADDRESS_PARTS
        )
        for records in (with_null_version(extract), updates)
    )
    cleaned_fields = {
        "entity_name": empty_to_null(
            F.trim(F.regexp_replace("entity_name", "  +", " "))
        ),
        "name": normalize_name("name"),
        "updated_on": as_date("updated_on"),
    }
    versions = repartition_if_small(
        union_all([extract, deduplicate_weekly_updates(updates)]), "npi"
    ).withColumns(cleaned_fields)
    address_exprs = (
        "street_line || ', ' || zip_code AS building",
        "standard_address AS practice_address",
    )
    return standardize_addresses(versions, "npi", "file_date", *fields).selectExpr(
        "npi", "file_date", *fields, *address_exprs
    )


def build_identity_edges(versions: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` between npis of the same entity. Exact matches link to their lowest npi, not pairwise."""
    address_or_phone = _explode_contacts(versions, "building", "phone")
    address_and_phone = _explode_contacts(versions, "building || phone")
    name_length = F.length("name")
    fuzzy_candidates = address_or_phone.filter(
        name_length >= MIN_FUZZY_NAME_LENGTH
    ).union(address_and_phone.filter(name_length <= MIN_FUZZY_NAME_LENGTH))
    edges = [
        _link_exact_names(address_or_phone),
        _link_fuzzy_names(fuzzy_candidates),
        _link_replacements(versions),
    ]
    return union_all(edges).filter("a != b").distinct()


def _explode_contacts(versions: DataFrame, *contact_exprs: str) -> DataFrame:
    """Explode each version that has a name into one row per non-null contact, hashed with the entity type."""
    return (
        versions.filter("name IS NOT NULL")
        .withColumn("contact", F.explode(F.array(*map(F.expr, contact_exprs))))
        .filter("contact IS NOT NULL")
        .selectExpr(
            "npi", "name", "taxonomy_code", "xxhash64(entity_type, contact) AS contact"
        )
    )


def _filter_multivalued_groups(
    df: DataFrame, group_columns: Sequence[str], varying: str
) -> DataFrame:
    """Keep the rows of groups with more than one distinct value of ``varying``.

    Most groups have a single value, and only their hashes are shuffled. A few of them pass the Bloom filter as
    false positives, which is harmless because they have nothing to link.
    """
    df = df.withColumn("group", F.xxhash64(*group_columns))
    value_hash = F.xxhash64(varying)
    groups = (
        df.groupBy("group")
        .agg((F.min(value_hash) != F.max(value_hash)).alias("is_mixed"))
        .filter("is_mixed")
    )
    return materialize(bloom_prefilter(df, materialize(groups), ["group"]))


def _link_exact_names(contacts: DataFrame) -> DataFrame:
    match_keys = ["contact", "name"]
    candidates = _filter_multivalued_groups(contacts, match_keys, varying="npi")
    min_npis = candidates.groupBy(*match_keys).agg(F.min("npi").alias("b"))
    return lookup_join(candidates, min_npis, match_keys, spread_by=["npi"]).selectExpr(
        "npi AS a", "b"
    )


def _link_fuzzy_names(contacts: DataFrame) -> DataFrame:
    with_taxonomy = contacts.filter("taxonomy_code IS NOT NULL")
    candidates = _filter_multivalued_groups(
        with_taxonomy, ["contact", "taxonomy_code"], varying="name"
    )
    distinct_names = materialize(
        candidates.groupBy("group", "name").agg(F.min("npi").alias("npi"))
    )
    return find_similar_names(
        distinct_names, ["group"], max_edits=1, carry="npi"
    ).selectExpr("npi_a AS a", "npi_b AS b")


def _link_replacements(versions: DataFrame) -> DataFrame:
    replacements = materialize(
        versions.filter("successor IS NOT NULL")
        .selectExpr("npi", "successor AS b")
        .distinct()
    )
    predecessors = bloom_prefilter(
        versions.select("npi", "name"), replacements, ["npi"]
    )
    # An npi has at most one version per weekly file, which bounds the size of the collected set.
    predecessor_names = (
        replacements.join(predecessors, "npi")
        .groupBy("npi", "b")
        .agg(F.collect_set("name").alias("old_names"))
    )
    successors = bloom_prefilter(
        versions.selectExpr("npi AS b", "name"), replacements, ["b"]
    )
    pairs = lookup_join(
        predecessor_names,
        successors,
        ["b"],
        spread_by=["npi"],
        skewed_like=replacements,
    )
    return pairs.filter(
        "exists(old_names, old -> levenshtein(old, name, 1) >= 0)"
    ).selectExpr("npi AS a", "b")


def build_golden_records(versions: DataFrame, entity_column: str) -> DataFrame:
    """Build one golden record per ``entity_column`` value, taking the latest non-null value of each field.

    Versions with a name take priority, then those with no replacement id. ``best_npi`` is the npi of the
    top-ranked version.
    """
    priority = F.expr(
        "struct(name IS NOT NULL, successor IS NULL, file_date, updated_on, npi)"
    )
    return versions.groupBy(entity_column).agg(
        F.max_by("npi", priority).alias("best_npi"),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), priority)).alias(name)
            for name in GOLDEN_RECORD_FIELDS
        ),
    )


def resolve_entities(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each npi with its ``entity_id`` (the entity's lowest npi), ``linked_npis`` count and golden record."""
    versions = materialize(build_record_versions(extract, updates))
    members = materialize(
        connected_components(build_identity_edges(versions)).withColumnRenamed(
            "node", "npi"
        )
    )

    # Most npis have one version and no links. That version is already the golden record, so it skips the shuffle.
    versions = versions.filter("npi IS NOT NULL")
    multi_version_npis = versions.groupBy("npi").count().filter("count > 1")
    versions, singletons = split_by_bloom_filter(
        versions,
        materialize(multi_version_npis.select("npi").union(members.select("npi"))),
        ["npi"],
    )
    merged_unlinked = build_golden_records(
        versions.join(members, "npi", "left_anti"), "npi"
    )
    unlinked = merged_unlinked.unionByName(
        singletons.selectExpr("npi", "npi AS best_npi", *GOLDEN_RECORD_FIELDS)
    )
    component_stats = members.groupBy("component").agg(
        F.min("npi").alias("entity_id"), F.count("*").alias("linked_npis")
    )
    member_versions = bloom_prefilter(versions, members, ["npi"]).join(members, "npi")
    entities = component_stats.join(
        build_golden_records(member_versions, "component"), "component"
    )
    linked = lookup_join(members, entities, ["component"], spread_by=["npi"]).drop(
        "component"
    )
    return linked.unionByName(
        unlinked.selectExpr("*", "npi AS entity_id", "1 AS linked_npis")
    )
