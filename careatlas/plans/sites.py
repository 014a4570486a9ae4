"""Practice sites, affiliations and provider networks. A site is keyed by address line 1 and ZIP code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import (
    FACILITY,
    PERSON,
    parse_entity_type,
    provider_count_aggs,
    practice_phone,
    practice_zip,
    primary_code,
    site_key,
)
from careatlas.functions.text import empty_to_null, folded
from careatlas.operators.addresses import standardize_addresses
from careatlas.operators.changes import (
    VERSION_COLUMNS,
    flag_deactivated,
    get_latest_updates,
)
from careatlas.operators.graphs import connected_components
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import repartition_if_small, sum_columns
from careatlas.sources.dataset import DataFolder
from careatlas.storage.scratch import materialize


def street_address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and standardise practice addresses so that variants of the same address match."""
    providers = DataFolder(spark, data_dir).read("providers")
    return standardize_addresses(repartition_if_small(providers, "npi"), "npi")


def practice_site_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers and specialties per site to identify large campuses and shared offices."""
    providers = DataFolder(spark, data_dir).read("providers")
    code_counts = providers.groupBy(
        folded(C.ADDRESS_LINE_1).alias("address_line"),
        practice_zip().alias("zip_code"),
        empty_to_null(primary_code()).alias("code"),
    ).agg(*provider_count_aggs())
    by_site = code_counts.filter(
        "address_line IS NOT NULL AND zip_code IS NOT NULL"
    ).groupBy("address_line", "zip_code")
    return by_site.agg(
        *sum_columns("providers", "persons", "facilities"),
        F.count("code").alias("specialties"),
        F.expr(
            "min(if(code IS NULL, NULL, struct(-providers, code))).code AS top_taxonomy_code"
        ),
    )


def practice_site_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sites as opened, continuing, relocated or closed since the full extract, with provider turnover counts.

    A vacated site is relocated if more than half of its providers moved to the same new site. Providers are
    pre-aggregated into site-to-site flows to limit skew: a campus with a third of them reduces to a few rows.
    """
    data = DataFolder(spark, data_dir)
    site_cols = {"address_line": folded(C.ADDRESS_LINE_1), "zip_code": practice_zip()}
    site = F.when(
        F.concat(*site_cols.values()).isNotNull(),
        F.struct(*(col.alias(name) for name, col in site_cols.items())),
    )
    original_sites = data.read("providers").select("npi", site.alias("origin"))
    updated_sites = get_latest_updates(
        data.read("provider_updates").select(
            "npi", *VERSION_COLUMNS, site.alias("updated")
        )
    )
    provider_sites = flag_deactivated(
        original_sites.join(updated_sites, "npi", "full"), data.read("deactivations")
    )
    current_site = F.expr(
        "CASE WHEN is_active THEN if(update_id IS NULL, origin, updated) END AS today"
    )
    flows = provider_sites.groupBy("origin", current_site, "is_active").count()

    flow_endpoints = flows.selectExpr(
        "*", "stack(2, origin, count, 0L, today, 0L, count) AS (site, before, after)"
    )
    by_site = flow_endpoints.filter("site IS NOT NULL").groupBy("site")
    site_stats = by_site.agg(
        F.expr("sum(before) AS providers_before"),
        F.expr("sum(after) AS providers_after"),
        F.expr("sum(if(today = origin, before, 0)) AS stayed"),
        F.expr("sum(if(today != origin, before, 0)) AS moved"),
        F.expr("sum(if(is_active, 0, before)) AS deactivated"),
        F.expr("max(if(today != origin, (before, today), NULL)) AS largest_move"),
    )
    status = """CASE WHEN providers_before = 0 THEN 'opened' WHEN providers_after > 0 THEN 'continuing'
        WHEN 2 * largest_move.before > providers_before THEN 'relocated' ELSE 'closed' END"""
    return site_stats.withColumn("status", F.expr(status)).selectExpr(
        "site.*",
        "status",
        *site_stats.columns[1:-1],
        *(
            f"if(status = 'relocated', largest_move.today.{name}, NULL) AS new_{name}"
            for name in site_cols
        ),
    )


def person_facility_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each person to a facility at the same site, preferring a phone match and then the lowest NPI.

    Facilities are pre-aggregated to one candidate per site and one per site and phone. This avoids a
    many-to-many join, so cost stays linear for campuses with thousands of persons and facilities.
    """
    providers = DataFolder(spark, data_dir).read("providers")
    fields = {
        "kind": parse_entity_type(),
        "site": site_key(),
        "phone": practice_phone(),
        "name": F.col(C.LEGAL_NAME),
    }
    contacts = materialize(providers.withColumns(fields).select("npi", *fields))
    persons = contacts.filter(F.col("kind") == PERSON).select("npi", "site", "phone")
    facilities = contacts.filter(F.col("kind") == FACILITY)
    min_npi_facility = F.min(F.struct("npi", "name"))
    by_site = facilities.groupBy("site").agg(
        min_npi_facility.alias("at_site"), F.count("*").alias("facilities_at_site")
    )
    by_phone = facilities.groupBy("site", "phone").agg(
        min_npi_facility.alias("on_phone")
    )

    site_matches = lookup_join(persons, by_site, ["site"], spread_by=["npi"])
    matches = lookup_join(
        site_matches,
        by_phone,
        ["site", "phone"],
        "left",
        spread_by=["npi"],
        skewed_like=persons,
    )
    return matches.selectExpr(
        "npi",
        "coalesce(on_phone, at_site).npi AS facility_npi",
        "coalesce(on_phone, at_site).name AS facility_name",
        "on_phone IS NOT NULL AS phone_match",
        "facilities_at_site",
    )


def practice_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into networks using connected components over shared sites and phone numbers.

    Graph nodes are locations rather than providers, keyed by site with a fallback to phone and then NPI.
    Only a phone number shared across locations adds edges, linking each of them to the first.
    """
    providers = DataFolder(spark, data_dir).read("providers")
    contacts = providers.select(
        "npi", site_key().alias("site"), practice_phone().alias("phone")
    )
    location_key = (
        "coalesce(site || ' site', phone || ' phone', npi || ' npi') AS place"
    )
    members = materialize(contacts.selectExpr("npi", location_key, "phone"))

    members_with_phone = members.filter("phone IS NOT NULL")
    location_bounds = members_with_phone.groupBy("phone").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    shared_phone_members = lookup_join(
        members_with_phone,
        location_bounds.filter("first != last"),
        ["phone"],
        spread_by=["npi"],
    )
    edges = (
        shared_phone_members.filter("place != first")
        .selectExpr("place AS a", "first AS b")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "place")

    members = lookup_join(members, components, ["place"], "left", spread_by=["npi"])
    members = materialize(
        members.selectExpr("npi", "place", "coalesce(component, place) AS network")
    )
    networks = members.groupBy("network").agg(
        F.min("npi").alias("network_npi"),
        F.count("*").alias("network_size"),
        F.expr(
            "count(DISTINCT if(endswith(place, ' site'), place, NULL)) AS network_sites"
        ),
    )
    return lookup_join(members, networks, ["network"], spread_by=["npi"]).drop(
        "network", "place"
    )
