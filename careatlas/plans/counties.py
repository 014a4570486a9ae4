"""County assignment for ZIP codes and providers, and comparisons of the assignment rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.postal import standard_zip
from careatlas.functions.provider import practice_zip
from careatlas.functions.text import folded
from careatlas.operators.geography import (
    CENSUS_MEASURES,
    CountyRule,
    compute_address_shares,
    count_providers_per_zip,
    cast_census_measures,
)
from careatlas.operators.graphs import connected_components
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import first_per_key, sum_columns, union_all
from careatlas.sources.dataset import DataFolder
from careatlas.storage.results import store
from careatlas.storage.scratch import materialize, output_folder


def zip_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each practice postal code's standardized five-digit ZIP with the result of simple truncation."""
    providers = DataFolder(spark, data_dir).read("providers")
    zips = providers.select(
        *C.aliased_columns("npi", "postal_code"),
        practice_zip().alias("zip_first_five"),
        standard_zip(C.POSTAL_CODE).alias("zip_standard"),
    )
    return zips.withColumn("changed", F.expr("NOT zip_standard <=> zip_first_five"))


def zip_county_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each ZIP's counties by population and write the top-ranked ones as the ZIP-to-county lookup."""
    candidates = DataFolder(spark, data_dir).geography().candidates()
    zip_window = Window.partitionBy("zip")
    ranking = candidates.select(
        "zip",
        "county_fips",
        "county_name",
        "population",
        F.row_number()
        .over(zip_window.orderBy(*CountyRule.POPULATION.order()))
        .alias("population_rank"),
        F.count("*").over(zip_window).cast("int").alias("candidates"),
    )
    top_counties = ranking.filter("population_rank = 1").drop("population_rank")
    store(top_counties, output_folder(spark, out_dir, "county_of_zip"))
    return ranking


def provider_county_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each provider's county, assigned after standardizing ZIPs in both the registry and the crosswalk."""
    data = DataFolder(spark, data_dir)
    zips = data.read("providers").select(
        "npi", standard_zip(C.POSTAL_CODE).alias("zip_code")
    )
    with_county = data.geography().standardized().join_on_zip(zips, "left")
    assignment = with_county.select(
        "npi", "zip_code", "county_fips", "county_name", "population"
    )
    return store(assignment, output_folder(spark, out_dir, "provider_counties"))


def unplaced_provider_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a county for each provider whose raw ZIP has no county match.

    Tries the standardized ZIP first, then falls back to the most common county among matched providers in the same
    city and state. ``method`` records which was used; ``city_share`` is the fallback county's share of those providers.
    """
    data = DataFolder(spark, data_dir)
    geography = data.geography()
    city_keys = {"city": folded(C.CITY), "state": folded(C.STATE)}
    providers = geography.locate(data.read("providers"), "left").withColumns(city_keys)

    county_counts = (
        providers.filter("county_fips IS NOT NULL")
        .groupBy(*city_keys, F.col("county_fips").alias("by_city"))
        .count()
    )
    shares = county_counts.withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy(*city_keys))
    )
    top_counties = first_per_key(shares, list(city_keys), [F.desc("count"), "by_city"])

    unmatched = providers.filter("county_fips IS NULL").withColumn(
        "zip_code", standard_zip(C.POSTAL_CODE)
    )
    repaired = geography.standardized().join_on_zip(
        unmatched.select("npi", *city_keys, "zip_code"), "left"
    )
    return lookup_join(
        repaired, materialize(top_counties), list(city_keys), "left", spread_by=["npi"]
    ).selectExpr(
        "npi",
        "coalesce(county_fips, by_city) AS county_fips",
        "CASE WHEN county_fips IS NOT NULL THEN 'repaired_zip' WHEN by_city IS NOT NULL THEN 'city' END AS method",
        "if(county_fips IS NULL, share, NULL) AS city_share",
    )


def provider_census_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every provider with the population, median income and median home value of its county."""
    data = DataFolder(spark, data_dir)
    with_county = data.geography().locate(data.read("providers"), "left")
    measures = cast_census_measures(data.read("county_measures"))
    enriched = lookup_join(
        with_county, measures, ["county_fips"], "left", spread_by=["npi"]
    )
    provider_measures = enriched.select(
        "npi", "county_fips", "population", *CENSUS_MEASURES
    )
    return store(provider_measures, output_folder(spark, out_dir, "provider_measures"))


def county_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIPs that the population and address ratio rules assign to different counties."""
    geography = DataFolder(spark, data_dir).geography()
    assignments = geography.compare_rules(
        county_by_population=CountyRule.POPULATION,
        county_by_ratio=CountyRule.ADDRESS_RATIO,
    )
    return assignments.filter(
        "NOT county_by_population <=> county_by_ratio"
    ).withColumnRenamed("zip_code", "zip")


def county_rule_provider_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers each county gains and loses when the address ratio rule replaces the population rule."""
    data = DataFolder(spark, data_dir)
    assignments = data.geography().compare_rules(
        old=CountyRule.POPULATION, new=CountyRule.ADDRESS_RATIO
    )
    zip_counts = assignments.join(
        count_providers_per_zip(data.read("providers")), "zip_code"
    )
    unpivot_sql = """
        stack(2, old, providers, 0L, 0L, moved,
                 new, 0L, providers, moved, 0L) AS (county_fips, by_population, by_ratio, gained, lost)"""
    return (
        zip_counts.withColumn("moved", F.expr("if(old <=> new, 0, providers)"))
        .selectExpr(unpivot_sql)
        .filter("county_fips IS NOT NULL")
        .groupBy("county_fips")
        .agg(*sum_columns("by_population", "by_ratio", "gained", "lost"))
    )


def text_order_county_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers whose county changes when populations are sorted lexicographically instead of numerically."""
    data = DataFolder(spark, data_dir)
    assignments = data.geography().compare_rules(
        county_by_number=CountyRule.POPULATION,
        county_by_text=CountyRule.POPULATION_AS_TEXT,
    )
    zips = data.read("providers").select("npi", practice_zip().alias("zip_code"))
    affected = lookup_join(
        zips, assignments.filter("county_by_number != county_by_text"), ["zip_code"]
    )
    return affected.select("npi", "zip_code", "county_by_number", "county_by_text")


def ratio_allocated_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per county, allocating each provider across its ZIP's counties by address share.

    ``certain_providers`` and ``possible_providers`` are lower and upper bounds on the true count.
    """
    data = DataFolder(spark, data_dir)
    shares = compute_address_shares(data.read("zip_county")).filter("share > 0")
    weights = shares.selectExpr(
        "zip_code",
        "county_fips",
        "share / sum(share) OVER (PARTITION BY zip_code) AS weight",
        "count(*) OVER (PARTITION BY zip_code) = 1 AS is_only",
    )
    allocated = weights.join(
        count_providers_per_zip(data.read("providers")), "zip_code"
    )
    return allocated.groupBy("county_fips").agg(
        F.expr("sum(weight * providers) AS allocated_providers"),
        F.expr("sum(providers) AS possible_providers"),
        F.expr("sum(if(is_only, providers, 0)) AS certain_providers"),
    )


def county_market_areas(
    spark: SparkSession, data_dir: str, min_share: float = 0.25
) -> DataFrame:
    """Group counties that each hold at least ``min_share`` of the same ZIP into market areas and count their providers.

    A provider in such a ZIP may change county with the assignment rule, but stays in the same area.
    """
    data = DataFolder(spark, data_dir)
    shares = compute_address_shares(data.read("zip_county"))
    qualifying_shares = shares.filter(F.col("share") >= min_share)
    edges = qualifying_shares.selectExpr(
        "county_fips AS a", "min(county_fips) OVER (PARTITION BY zip_code) AS b"
    )
    components = connected_components(edges.filter("a != b")).withColumnRenamed(
        "node", "county_fips"
    )

    # A ZIP's qualifying counties are all in the same area, so its providers can be attributed to any one of them.
    representative_counties = qualifying_shares.groupBy("zip_code").agg(
        F.min("county_fips").alias("county_fips")
    )
    provider_counts = representative_counties.join(
        count_providers_per_zip(data.read("providers")), "zip_code"
    )
    counties = (
        union_all([shares.select("county_fips"), components, provider_counts])
        .groupBy("county_fips")
        .agg(
            F.expr("coalesce(max(component), county_fips) AS area"),
            *sum_columns("providers"),
        )
    )
    area_window = Window.partitionBy("area")
    return counties.select(
        "county_fips",
        F.min("county_fips").over(area_window).alias("area_fips"),
        F.count("*").over(area_window).alias("area_counties"),
        F.sum("providers").over(area_window).alias("area_providers"),
    )
