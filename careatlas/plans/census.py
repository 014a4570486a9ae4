"""County statistics from saved Census API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.concurrency import run_together
from careatlas.functions.postal import county_fips
from careatlas.functions.text import as_integer
from careatlas.operators.geography import POPULATION
from careatlas.operators.rows import repartition_if_small
from careatlas.sources.dataset import DataFolder
from careatlas.sources.header_json import cell, data_rows, parse_payloads, problems
from careatlas.storage.paths import join_path
from careatlas.storage.results import store
from careatlas.storage.scratch import output_folder

COUNTY_KEY = ("state", "county")


def _read_census_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        DataFolder(spark, data_dir).read("census_responses"), "response_id"
    )


def census_json_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest saved responses as one string value per county and variable, and report parse errors.

    The long format supports any variables in any order. Invalid responses and rows that do not match their header
    are written to the ``census_problems`` table.
    """
    parsed = parse_payloads(_read_census_responses(spark, data_dir), COUNTY_KEY)
    valid_rows = (
        data_rows(parsed)
        .filter("fits")
        .withColumn("county_fips", county_fips(*map(cell, COUNTY_KEY)))
    )
    cells = valid_rows.selectExpr("*", "posexplode(header) AS (place, name)").filter(
        ~F.col("name").isin(*COUNTY_KEY)
    )
    values = cells.selectExpr(
        "response_id",
        "row_no",
        "lower(name) AS variable",
        "survey_year",
        "county_fips",
        "cells[place] AS value",
    )
    out_dir = output_folder(spark, out_dir)
    stored_values, _ = run_together(
        spark,
        lambda: store(values, join_path(out_dir, "census_values")),
        lambda: store(
            problems(parsed, "response_id"), join_path(out_dir, "census_problems")
        ),
    )
    return stored_values


def census_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population and year-over-year change by county and survey year, using the latest fetched values."""
    variable = POPULATION.upper()
    parsed = parse_payloads(
        _read_census_responses(spark, data_dir),
        (*COUNTY_KEY, variable),
        strict_names=False,
    )
    derived_cols = {
        "county_fips": F.concat(*map(cell, COUNTY_KEY)),
        "population": as_integer(cell(variable)),
    }
    yearly_population = (
        data_rows(parsed)
        .withColumns(derived_cols)
        .filter("fits AND county_fips IS NOT NULL AND population >= 0")
        .groupBy("county_fips", "survey_year")
        .agg(
            F.max_by(
                "population", F.struct("fetched_at", "response_id", "row_no")
            ).alias("population")
        )
    )
    prior_year_window = (
        Window.partitionBy("county_fips").orderBy("survey_year").rangeBetween(-1, -1)
    )
    return yearly_population.withColumn(
        "earlier", F.max("population").over(prior_year_window)
    ).selectExpr(
        "county_fips",
        "survey_year",
        "population",
        "population - earlier AS population_change",
        "try_divide(population - earlier, earlier) AS growth",
    )
