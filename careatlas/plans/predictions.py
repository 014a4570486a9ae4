"""Predictive models for missing specialties, deactivation risk and provider supply."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import FACILITY, PERSON, parse_entity_type
from careatlas.functions.text import as_date
from careatlas.models import forecast
from careatlas.models.clusters import cluster_mixes
from careatlas.models.grouping import predict_groupings
from careatlas.models.regression import fit_least_squares
from careatlas.models.risk import score_risk
from careatlas.operators.changes import (
    DAYS_BETWEEN_FILES,
    detect_county_moves,
    flag_deactivated,
)
from careatlas.operators.geography import CENSUS_MEASURES, cast_census_measures
from careatlas.operators.summary import with_specialty
from careatlas.sources.dataset import DataFolder
from careatlas.storage.scratch import materialize


def _read_persons_and_facilities(data: DataFolder) -> DataFrame:
    return data.read("providers").filter(parse_entity_type().isin(PERSON, FACILITY))


def primary_grouping_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each provider's specialty grouping so that those without a valid code can still be counted."""
    data = DataFolder(spark, data_dir)
    return predict_groupings(
        _read_persons_and_facilities(data), data.read("taxonomy_codes")
    )


def deactivation_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider's deactivation risk to help prioritise directory checks."""
    data = DataFolder(spark, data_dir)
    providers = flag_deactivated(
        _read_persons_and_facilities(data), data.read("deactivations")
    )
    return score_risk(providers.withColumn("is_deactivated", ~F.col("is_active")))


def county_specialty_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster counties by their distribution of specialty groupings for peer comparison."""
    data = DataFolder(spark, data_dir)
    taxonomy = data.read("taxonomy_codes")
    providers = data.geography().locate(
        with_specialty(data.read("providers"), taxonomy)
    )
    specialty_shares = (
        providers.groupBy("county_fips", "grouping")
        .count()
        .groupBy("county_fips")
        .agg(
            F.expr("sum(count) AS providers"),
            F.expr("map_from_entries(collect_list((grouping, count))) AS counts"),
        )
        .withColumn(
            "groupings", taxonomy.agg(F.sort_array(F.collect_set("grouping"))).scalar()
        )
        .selectExpr(
            "county_fips",
            "providers",
            "transform(groupings, g -> coalesce(counts[g], 0) / providers) AS mix",
        )
    )
    return cluster_mixes(specialty_shares, "county_fips", clusters).drop("mix")


def county_supply_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress county provider supply on population, income and home values. A ratio below 1 indicates a shortfall."""
    data = DataFolder(spark, data_dir)
    supply = data.geography().county_supply(data.read("providers"))
    predictors = ["population", *CENSUS_MEASURES]
    features = supply.join(
        cast_census_measures(data.read("county_measures")), "county_fips"
    )
    features = features.filter(" AND ".join(f"{name} > 0" for name in predictors))
    log_predictors = (f"ln({name}) AS {name}" for name in predictors)
    counties = materialize(
        features.selectExpr(
            "county_fips", "providers", "ln(1 + providers) AS supply", *log_predictors
        )
    )
    expected = F.exp(fit_least_squares(counties, "supply", predictors))
    ratio = (1 + F.col("providers")) / expected
    return counties.select(
        "county_fips",
        "providers",
        expected.alias("expected_supply"),
        ratio.alias("supply_ratio"),
    )


def _load_careers_and_moves(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    """Return the providers' active periods and their moves between counties."""
    geography = data.geography()
    moves = detect_county_moves(
        data.read("providers"), data.read("provider_updates"), geography
    )
    return forecast.build_active_periods(data.current_registry(), geography), moves


def _get_observation_period(data: DataFolder) -> tuple[date, float]:
    """Return the data's as-of date and the number of years of move history in the weekly files."""
    first_date, last_date = (
        data.read("provider_updates")
        .agg(F.min("file_date"), F.max("file_date"))
        .first()
    )
    if last_date:
        return (
            last_date,
            ((last_date - first_date).days + DAYS_BETWEEN_FILES)
            / forecast.DAYS_PER_YEAR,
        )
    return (
        data.read("providers").agg(F.max(as_date(C.ENUMERATION_DATE))).first()[0]
        or date.today(),
        0.0,
    )


def county_supply_forecast(
    spark: SparkSession, data_dir: str, years: int = 5
) -> DataFrame:
    """Forecast year-end active providers per county, with prediction intervals and the underlying rates."""
    data = DataFolder(spark, data_dir)
    as_of, observed_years = _get_observation_period(data)
    rates = forecast.estimate_county_rates(
        *_load_careers_and_moves(data), observed_years, as_of
    )
    return forecast.forecast_active_providers(
        rates, as_of, range(as_of.year + 1, as_of.year + 1 + years)
    )


def county_forecast_backtest(
    spark: SparkSession, data_dir: str, years: int = 3
) -> DataFrame:
    """Backtest the forecast on the most recent complete years against a no-change baseline.

    Counties are assigned by current address, so this evaluates registrations and deactivations, not moves.
    """
    data = DataFolder(spark, data_dir)
    latest_year = _get_observation_period(data)[0].year
    holdout_years = range(latest_year - years, latest_year)
    as_of = date(latest_year - years - 1, 12, 31)
    active_periods, moves = _load_careers_and_moves(data)
    predictions = forecast.forecast_active_providers(
        forecast.estimate_county_rates(active_periods, moves.limit(0), 0.0, as_of),
        as_of,
        holdout_years,
    )
    year_end_counts = F.array(
        *(
            F.count_if(forecast.is_active_on(F.lit(date(year, 12, 31))))
            for year in holdout_years
        )
    )
    with_actuals = predictions.join(
        active_periods.groupBy("county_fips").agg(year_end_counts.alias("year_ends")),
        "county_fips",
    )
    return (
        with_actuals.withColumn(
            "actual", F.col("year_ends")[F.col("year") - holdout_years.start]
        )
        .groupBy("year")
        .agg(
            F.expr("count(*) AS counties"),
            F.expr("sum(actual) AS actual_active"),
            F.expr("sum(forecast_active) AS forecast_active"),
            F.expr("avg(abs(forecast_active - actual)) AS mean_error"),
            F.expr("avg(abs(active_now - actual)) AS no_change_error"),
            F.expr(
                "avg(int(actual BETWEEN forecast_low AND forecast_high)) AS share_in_range"
            ),
        )
    )
