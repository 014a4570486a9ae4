"""Map ZIP codes to counties and assign providers to counties by ZIP."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.postal import (
    county_fips,
    restored_code,
    standard_zip,
    zero_padded,
)
from careatlas.functions.provider import practice_zip
from careatlas.functions.text import as_integer, as_number, empty_to_null
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import first_per_key, union_all

# Census variables.
POPULATION = "b01001_001e"
CENSUS_MEASURES = {"median_income": "b19013_001e", "median_home_value": "b25077_001e"}

# A county's share of a ZIP's residential, business, other and total addresses.
RATIO_COLUMNS = ("res_ratio", "bus_ratio", "oth_ratio", "tot_ratio")


class CountyRule(Enum):
    """Rule for assigning a multi-county ZIP to a single county. Ties go to the lowest FIPS code."""

    POPULATION = "population"
    """The most populous county."""

    POPULATION_AS_TEXT = "population-as-text"
    """Populations compared as strings, nulls first. Incorrect, but it reproduces legacy exports."""

    ADDRESS_RATIO = "address-ratio"
    """The county with the largest share of the ZIP's addresses, even if it is missing from the census."""

    def order(self) -> list[Column]:
        """Return the sort order that ranks a ZIP's assigned county first."""
        if self is CountyRule.POPULATION:
            sort_key = F.desc_nulls_last("population")
        elif self is CountyRule.POPULATION_AS_TEXT:
            sort_key = empty_to_null("population_text").desc_nulls_first()
        else:
            sort_key = as_number("tot_ratio").desc_nulls_last()
        return [sort_key, F.asc("county_fips")]


@dataclass(frozen=True)
class Geography:
    """Reference tables: ZIP-to-county crosswalk, county census and county names. None grows with the registry."""

    crosswalk: DataFrame
    census: DataFrame
    names: DataFrame

    def standardized(self) -> Geography:
        """Return a copy with leading zeros restored on the crosswalk's ZIP and county codes."""
        padded_codes = {"zip": standard_zip("zip"), "county": zero_padded("county")}
        return replace(self, crosswalk=self.crosswalk.withColumns(padded_codes))

    def counties(self, need_census: bool = True) -> DataFrame:
        """Return the deduplicated counties found in the names table and, if ``need_census``, also in the census.

        Columns: ``county_fips``, ``state_fips``, ``county_name``, ``population``, ``population_text``.
        """
        census_counties = self.census.select(
            county_fips().alias("county_fips"),
            "state",
            POPULATION,
            F.lit(True).alias("in_census"),
        )
        county_names = self.names.selectExpr(
            "fipscounty AS county_fips", "countyname_fips", "true AS in_names"
        )
        is_listed = F.expr(
            "count(in_names) > 0" + (" AND count(in_census) > 0" if need_census else "")
        )
        counties = (
            union_all([census_counties, county_names])
            .groupBy("county_fips")
            .agg(
                F.min("state").alias("state_fips"),
                F.min("countyname_fips").alias("county_name"),
                F.max(as_integer(POPULATION)).alias("population"),
                F.max(POPULATION).alias("population_text"),
                is_listed.alias("listed"),
            )
        )
        return counties.filter("listed").drop("listed")

    def candidates(self, need_census: bool = True) -> DataFrame:
        """Return the crosswalk rows that have an assignable county, joined to that county's columns."""
        pairs = self.crosswalk.withColumnRenamed("county", "county_fips")
        return lookup_join(
            pairs, self.counties(need_census), ["county_fips"], spread_by=["zip"]
        )

    def catchments(self) -> DataFrame:
        """Pair each ``county_fips`` with each ``neighbour`` (itself or a county sharing a ZIP) and its population."""
        pairs = self.candidates().select("zip", "county_fips")
        neighbour_pairs = pairs.join(pairs.toDF("zip", "neighbour"), "zip").drop("zip")
        counties = self.counties().selectExpr("county_fips AS neighbour", "population")
        self_pairs = counties.selectExpr("neighbour AS county_fips", "neighbour")
        return lookup_join(
            neighbour_pairs.union(self_pairs).distinct(), counties, ["neighbour"]
        )

    def county_of_zip(self, rule: CountyRule = CountyRule.POPULATION) -> DataFrame:
        """Return one row per ``zip_code`` with its assigned ``county_fips``, ``county_name`` and ``population``."""
        candidates = self.candidates(need_census=rule is not CountyRule.ADDRESS_RATIO)
        assignments = first_per_key(candidates, ["zip"], rule.order())
        return assignments.selectExpr(
            "zip AS zip_code", "county_fips", "county_name", "population"
        )

    def compare_rules(self, **rules: CountyRule) -> DataFrame:
        """Return one row per ``zip_code`` assigned by any rule, with a county column named after each keyword."""
        assignments = (
            self.county_of_zip(rule).select(
                "zip_code", F.col("county_fips").alias(name)
            )
            for name, rule in rules.items()
        )
        return (
            union_all(assignments)
            .groupBy("zip_code")
            .agg(*(F.max(name).alias(name) for name in rules))
        )

    def join_on_zip(
        self,
        providers: DataFrame,
        how: str = "inner",
        rule: CountyRule = CountyRule.POPULATION,
    ) -> DataFrame:
        """Join provider rows to their county on ``zip_code``. A left join keeps unmatched rows."""
        return lookup_join(
            providers, self.county_of_zip(rule), ["zip_code"], how, spread_by=[C.NPI]
        )

    def locate(self, records: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``zip_code`` and the county of each registry record's practice address."""
        return self.join_on_zip(records.withColumn("zip_code", practice_zip()), how)

    def county_supply(self, records: DataFrame) -> DataFrame:
        """Return :meth:`counties` with a ``providers`` count, including counties with no providers."""
        provider_counts = (
            self.locate(records)
            .groupBy("county_fips")
            .agg(F.count("*").alias("providers"))
        )
        return (
            self.counties()
            .join(provider_counts, "county_fips", "left")
            .fillna(0, ["providers"])
        )

    def coverage(self) -> DataFrame:
        """Summarize coverage across the three reference tables for every ``county_fips`` found in any of them."""
        sources = [
            self.crosswalk.selectExpr("county AS county_fips", "true AS in_crosswalk"),
            self.names.selectExpr(
                "fipscounty AS county_fips", "countyname_fips", "true AS in_names"
            ),
            self.census.select(
                county_fips().alias("county_fips"),
                as_integer(POPULATION).isNotNull().alias("counted"),
            ),
        ]
        by_county = (
            union_all(sources).filter("county_fips IS NOT NULL").groupBy("county_fips")
        )
        coverage = by_county.agg(
            F.expr("count(in_crosswalk) AS zips"),
            F.expr("count(in_names) AS name_rows"),
            F.expr("count(DISTINCT countyname_fips) AS distinct_names"),
            F.expr("count(counted) > 0 AS in_census"),
            F.expr("count_if(counted) > 0 AS has_population"),
        )
        return coverage.withColumn(
            "assignable", F.expr("zips > 0 AND name_rows > 0 AND in_census")
        )

    def zip_coverage(self) -> DataFrame:
        """Flag whether each crosswalk ``zip_code`` has any county that is ``in_census`` or ``assignable``."""
        pairs = self.crosswalk.selectExpr("zip AS zip_code", "county AS county_fips")
        by_zip = lookup_join(pairs, self.coverage(), ["county_fips"]).groupBy(
            "zip_code"
        )
        return by_zip.agg(
            F.max("in_census").alias("in_census"),
            F.max("assignable").alias("assignable"),
        )


def state_of(county_code: Column | str) -> Column:
    """Extract the two-digit state prefix from a county FIPS code."""
    return F.substring(county_code, 1, 2)


def compute_address_shares(crosswalk: DataFrame) -> DataFrame:
    """Return each county's ``share`` of the addresses in a ``zip_code``; null if missing or non-numeric."""
    return crosswalk.select(
        F.col("zip").alias("zip_code"),
        F.col("county").alias("county_fips"),
        as_number("tot_ratio").alias("share"),
    )


def count_providers_per_zip(records: DataFrame) -> DataFrame:
    """Count providers per ``zip_code``. Reducing each ZIP to one row avoids downstream skew."""
    return records.groupBy(practice_zip().alias("zip_code")).agg(
        F.count("*").alias("providers")
    )


def cast_census_measures(measures: DataFrame) -> DataFrame:
    """Cast the census measures to integers per ``county_fips``, ignoring negative "no estimate" sentinel values."""
    values = {name: as_integer(variable) for name, variable in CENSUS_MEASURES.items()}
    estimates = (
        F.max(F.when(value >= 0, value)).alias(name) for name, value in values.items()
    )
    return measures.groupBy(county_fips().alias("county_fips")).agg(*estimates)


def normalize_crosswalk(raw_crosswalk: DataFrame) -> DataFrame:
    """Normalize the crosswalk worksheet to five-digit codes and numeric ratios, keeping the raw codes too."""
    typed = raw_crosswalk.select(
        F.col("zip").alias("raw_zip"),
        F.col("county").alias("raw_county"),
        restored_code("zip").alias("zip"),
        restored_code("county").alias("county"),
        *(as_number(ratio).alias(ratio) for ratio in RATIO_COLUMNS),
    )
    restored_expr = (
        "coalesce(zip != raw_zip OR county != raw_county, false) AS restored"
    )
    return typed.selectExpr(
        "raw_zip", "raw_county", "zip", "county", restored_expr, *RATIO_COLUMNS
    )
