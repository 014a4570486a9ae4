"""Reports on the supply of providers per county.

The registry is joined to the county lookup without a shuffle and partially aggregated in the scan tasks. Window
functions run only on the aggregated counts, whose size is bounded by the number of counties and specialties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.provider import entity_type, provider_count_aggs, primary_code
from careatlas.functions.text import empty_to_null
from careatlas.operators.geography import (
    count_providers_per_zip,
    state_of,
    cast_census_measures,
)
from careatlas.operators.graphs import find_nearest_sources
from careatlas.operators.rows import sum_columns, union_all
from careatlas.operators.summary import with_specialty
from careatlas.sources.dataset import DataFolder
from careatlas.storage.scratch import materialize

PER_100K = "if(population > 0, 100000 * providers / population, NULL)"


def _providers_with_county_and_specialty(data: DataFolder) -> DataFrame:
    """Return the providers that have both a county and a known primary specialty."""
    return data.geography().locate(
        with_specialty(data.read("providers"), data.read("taxonomy_codes"))
    )


def _county_grouping_grid(data: DataFolder) -> DataFrame:
    """Return the cross product of assignable counties and the small set of taxonomy groupings."""
    groupings = data.read("taxonomy_codes").agg(F.collect_set("grouping")).scalar()
    counties = data.geography().counties().withColumn("groupings", groupings)
    return counties.withColumn("grouping", F.explode("groupings")).drop("groupings")


def county_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers with a known primary specialty by county and entity type."""
    providers = _providers_with_county_and_specialty(DataFolder(spark, data_dir))
    by_type = providers.groupBy(
        "county_fips", "county_name", entity_type().alias("entity_type")
    )
    return by_type.agg(F.count("*").alias("providers"))


def current_county_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active providers, persons and facilities per county after applying all updates and deactivations."""
    data = DataFolder(spark, data_dir)
    with_county = data.geography().locate(data.current_registry())
    counts = with_county.groupBy("county_fips", "county_name", "is_active").agg(
        *provider_count_aggs()
    )
    return counts.groupBy("county_fips", "county_name").agg(
        *(
            F.expr(f"sum(if(is_active, {name}, 0)) AS {name}")
            for name in ("providers", "persons", "facilities")
        ),
        F.expr("sum(if(is_active, 0, providers)) AS deactivated"),
    )


def county_classification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers, persons and facilities by county and primary specialty classification."""
    providers = _providers_with_county_and_specialty(DataFolder(spark, data_dir))
    return providers.groupBy(
        "county_fips", "grouping", "classification", "county_name"
    ).agg(*provider_count_aggs())


def top_specialties_per_county(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the most common primary specialties in each county, with their share of the county's providers."""
    providers = _providers_with_county_and_specialty(DataFolder(spark, data_dir))
    counts = providers.groupBy("county_fips", "taxonomy_code", "classification").agg(
        F.count("*").alias("providers")
    )
    county_window = Window.partitionBy("county_fips")
    ranked = counts.select(
        "county_fips",
        F.row_number()
        .over(county_window.orderBy(F.desc("providers"), "taxonomy_code"))
        .alias("position"),
        "taxonomy_code",
        "classification",
        "providers",
        (F.col("providers") / F.sum("providers").over(county_window)).alias("share"),
    )
    return ranked.filter(F.col("position") <= top)


def county_provider_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties within each state by providers per 100,000 residents, including counties with no providers."""
    data = DataFolder(spark, data_dir)
    supply = data.geography().county_supply(data.read("providers"))
    density = supply.selectExpr(
        "county_fips",
        "state_fips",
        "county_name",
        "population",
        "providers",
        f"{PER_100K} AS per_100k",
    )
    rank = F.rank().over(
        Window.partitionBy("state_fips").orderBy(F.desc_nulls_last("per_100k"))
    )
    return density.withColumn("state_rank", F.when(F.col("per_100k").isNotNull(), rank))


def county_zip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the practice ZIP codes of each county's providers as a sorted, newline-delimited string."""
    data = DataFolder(spark, data_dir)
    zips = (
        data.geography()
        .county_of_zip()
        .join(count_providers_per_zip(data.read("providers")), "zip_code")
    )
    return zips.groupBy("county_fips").agg(
        F.expr(r"listagg(zip_code, '\n') WITHIN GROUP (ORDER BY zip_code) AS zips"),
        F.count("*").alias("zip_count"),
        *sum_columns("providers"),
    )


def state_county_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers and distinct specialties at the county, state and national levels."""
    data = DataFolder(spark, data_dir)
    with_county = data.geography().locate(data.read("providers"))
    per_code = (
        with_county.groupBy("county_fips", empty_to_null(primary_code()).alias("code"))
        .agg(*provider_count_aggs())
        .withColumn("state_fips", state_of("county_fips"))
    )
    aggs = [
        *sum_columns("providers", "persons", "facilities"),
        F.count_distinct("code").alias("specialties"),
    ]
    # Unlike a rollup, separate aggregations keep the national row when the input is empty. They share one scan.
    levels = {
        "county": ["state_fips", "county_fips"],
        "state": ["state_fips"],
        "nation": [],
    }
    return union_all(
        per_code.groupBy(*keys).agg(*aggs).select(F.lit(level).alias("level"), "*")
        for level, keys in levels.items()
    )


def supply_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute providers per 100,000 residents by county median income quintile, where 1 is the lowest income."""
    data = DataFolder(spark, data_dir)
    supply = data.geography().county_supply(data.read("providers"))
    counties = supply.join(
        cast_census_measures(data.read("county_measures")), "county_fips"
    )
    # With one row per county, the data is small enough for an unpartitioned window.
    return (
        counties.filter("population > 0 AND median_income IS NOT NULL")
        .withColumn(
            "quintile", F.ntile(5).over(Window.orderBy("median_income", "county_fips"))
        )
        .groupBy("quintile")
        .agg(
            F.count("*").alias("counties"),
            F.min("median_income").alias("min_income"),
            F.max("median_income").alias("max_income"),
            *sum_columns("population", "providers"),
        )
        .withColumn("per_100k", F.expr(PER_100K))
    )


def county_specialty_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specialty groupings with no providers in each county, with their statewide provider counts."""
    data = DataFolder(spark, data_dir)
    supply = (
        _providers_with_county_and_specialty(data)
        .groupBy("county_fips", "grouping")
        .agg(F.count("*").alias("providers"))
    )
    state_total_sql = (
        "coalesce(sum(providers) OVER (PARTITION BY state_fips, grouping), 0)"
    )
    return (
        _county_grouping_grid(data)
        .join(supply, ["county_fips", "grouping"], "left")
        .withColumn("state_providers", F.expr(state_total_sql))
        .filter("providers IS NULL")
        .select("county_fips", "grouping", "population", "state_providers")
    )


def county_specialty_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each county's access to each specialty grouping, accounting for neighbouring supply and demand.

    Uses the two-step floating catchment area (2SFCA) method. A county's catchment is itself and the counties it
    shares a ZIP with. Its provider count is divided by the population of that catchment, and a county's access
    score is the sum of these ratios over its own catchment.
    """
    data = DataFolder(spark, data_dir)
    catchments = materialize(data.geography().catchments())
    demand = catchments.groupBy("county_fips").agg(
        F.expr("sum(greatest(population, 0)) AS catchment_population")
    )
    supply = (
        _providers_with_county_and_specialty(data)
        .groupBy("county_fips", "grouping")
        .agg(F.count("*").alias("offered"))
    )
    ratios = supply.join(demand, "county_fips").selectExpr(
        "county_fips AS neighbour",
        "grouping",
        "offered",
        "try_divide(offered, catchment_population) AS ratio",
    )
    by_catchment = catchments.join(ratios, "neighbour").groupBy(
        "county_fips", "grouping"
    )
    access = by_catchment.agg(
        F.expr("sum(if(neighbour = county_fips, offered, 0)) AS providers"),
        F.expr("sum(offered) AS reachable_providers"),
        F.expr("100000 * sum(ratio) AS access_per_100k"),
    )
    grid = (
        _county_grouping_grid(data)
        .join(demand, "county_fips")
        .join(access, ["county_fips", "grouping"], "left")
    )
    metric_columns = [
        "providers",
        "reachable_providers",
        "catchment_population",
        "access_per_100k",
    ]
    return grid.select("county_fips", "grouping", *metric_columns).fillna(
        0, metric_columns
    )


def sole_provider_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specialties with exactly one active provider in a county, along with that provider's NPI."""
    data = DataFolder(spark, data_dir)
    active = with_specialty(
        data.current_registry().filter("is_active"), data.read("taxonomy_codes")
    )
    by_specialty = (
        data.geography()
        .locate(active)
        .groupBy("county_fips", "grouping", "classification", "population")
    )
    counts = by_specialty.agg(
        F.min("npi").alias("npi"), F.count("*").alias("providers")
    )
    return counts.filter("providers = 1").drop("providers")


def county_hops_to_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each county and specialty grouping, find the nearest county with a provider and its distance in hops.

    Counties are adjacent if they share a ZIP. ``hops`` and ``nearest_county`` are null if no provider is reachable.
    """
    data = DataFolder(spark, data_dir)
    sources = (
        _providers_with_county_and_specialty(data)
        .selectExpr("county_fips AS node", "grouping AS kind")
        .distinct()
    )
    zip_links = (
        data.geography().candidates().selectExpr("zip AS link", "county_fips AS node")
    )
    distances = find_nearest_sources(zip_links, sources, region_of=state_of)
    nearest = distances.selectExpr(
        "node AS county_fips", "kind AS grouping", "hops", "source AS nearest_county"
    )
    grid = _county_grouping_grid(data).select("county_fips", "grouping")
    return grid.join(nearest, ["county_fips", "grouping"], "left")
