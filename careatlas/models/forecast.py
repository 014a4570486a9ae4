"""A stock-and-flow forecast of each county's active providers.

Providers register in a county at a constant annual rate and leave, by deactivating or moving out, with a constant
annual hazard. Each year's movers are allocated in proportion to each county's historical inflow, so moves do not
change the national total. Rates and hazards are estimated with more weight on recent years, and estimates for
small counties are shrunk towards the national rates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.text import as_date
from careatlas.operators.geography import Geography
from careatlas.operators.rows import sum_columns, union_all

DAYS_PER_YEAR = 365.25

# Exponential decay time constant: an event's weight falls by a factor of e over this many years.
MEMORY_YEARS = 3.0

# Exposure, in provider-years, at which a county's own rate and the national rate get equal weight.
CREDIBLE_PROVIDER_YEARS = 300.0

# Half-width of a 90% interval, in standard deviations.
INTERVAL_Z_SCORE = 1.645


def build_active_periods(registry_df: DataFrame, geography: Geography) -> DataFrame:
    """Return ``county_fips`` and the ``started`` and ``ended`` (null if active) dates of each flagged record."""
    located_df = geography.locate(registry_df).withColumn(
        "started", as_date(C.ENUMERATION_DATE)
    )
    return located_df.filter("started IS NOT NULL").selectExpr(
        "county_fips",
        "started",
        "if(is_active, NULL, greatest(started, deactivation_date)) AS ended",
    )


def is_active_on(day: Column) -> Column:
    """Return whether an active period includes the end of ``day``."""
    return (F.col("started") <= day) & F.coalesce(F.col("ended") > day, F.lit(True))


def estimate_county_rates(
    periods_df: DataFrame, moves_df: DataFrame, lookback_years: float, as_of: date
) -> DataFrame:
    """Compute each county's ``active_now`` count and annual rates and hazards from events up to ``as_of``.

    ``moves_df`` contains the moves observed in the last ``lookback_years``.
    """

    def decay(date_col: str) -> Column:
        return F.exp(
            F.datediff(date_col, F.lit(as_of)) / (DAYS_PER_YEAR * MEMORY_YEARS)
        )

    is_active = is_active_on(F.lit(as_of))
    exposure_df = periods_df.filter(F.col("started") <= as_of).select(
        "county_fips",
        is_active.cast("int").alias("active_now"),
        decay("started").alias("registered"),
        F.when(~is_active, decay("ended")).alias("deactivated"),
        (
            MEMORY_YEARS
            * (F.when(is_active, 1.0).otherwise(decay("ended")) - decay("started"))
        ).alias("lived"),
    )
    flows_df = moves_df.filter(F.col("file_date") <= as_of).selectExpr(
        "stack(2, to_county, 1, 0, from_county, 0, 1) AS (county_fips, moved_in, moved_out)"
    )
    county_totals_df = (
        union_all([exposure_df, flows_df])
        .groupBy("county_fips")
        .agg(
            *sum_columns(
                "active_now",
                "registered",
                "deactivated",
                "lived",
                "moved_in",
                "moved_out",
            )
        )
        .withColumn("watched", F.col("active_now") * lookback_years)
    )

    def smoothed_rate(events_col: str, exposure_col: str) -> Column:
        # The unpartitioned window for the national sums only covers one row per county.
        national_rate = F.expr(
            f"coalesce(try_divide(sum({events_col}) OVER (), sum({exposure_col}) OVER ()), 0)"
        )
        return (F.col(events_col) + CREDIBLE_PROVIDER_YEARS * national_rate) / (
            F.col(exposure_col) + CREDIBLE_PROVIDER_YEARS
        )

    return county_totals_df.select(
        "county_fips",
        "active_now",
        (smoothed_rate("registered", "lived") * F.col("lived") / MEMORY_YEARS).alias(
            "yearly_registrations"
        ),
        (smoothed_rate("moved_in", "watched") * F.col("active_now")).alias(
            "yearly_moves_in"
        ),
        smoothed_rate("deactivated", "lived").alias("deactivation_hazard"),
        smoothed_rate("moved_out", "watched").alias("move_out_hazard"),
    )


def forecast_active_providers(
    rates_df: DataFrame, as_of: date, years: range
) -> DataFrame:
    """Add each ``year``'s year-end ``forecast_active`` and 90% interval to the output of :func:`estimate_county_rates`.

    The prediction interval reflects random variation at the estimated rates, not changes in the rates themselves.
    """
    stock_df = rates_df.withColumn("stock", F.col("active_now").cast("double"))
    stock_date = as_of
    for year in years:
        stock_df = _project_stock(
            stock_df, (date(year, 12, 31) - stock_date).days / DAYS_PER_YEAR
        )
        stock_df = stock_df.withColumn(f"end_of_{year}", F.col("stock"))
        stock_date = date(year, 12, 31)
    stack_args = ", ".join(f"{year}, end_of_{year}" for year in years)
    forecast_df = stock_df.selectExpr(
        "*", f"stack({len(years)}, {stack_args}) AS (year, forecast_active)"
    )

    horizon_years = (
        F.datediff(F.expr("make_date(year, 12, 31)"), F.lit(as_of)) / DAYS_PER_YEAR
    )
    survival = F.exp(-F.expr("deactivation_hazard + move_out_hazard") * horizon_years)
    expected = F.col("forecast_active")
    # Retention of current providers is binomial, and all other providers are Poisson arrivals.
    margin = INTERVAL_Z_SCORE * F.sqrt(
        F.greatest(expected - F.col("active_now") * survival * survival, F.lit(0.0))
    )
    return forecast_df.select(
        "county_fips",
        "year",
        "forecast_active",
        F.greatest(expected - margin, F.lit(0.0)).alias("forecast_low"),
        (expected + margin).alias("forecast_high"),
        F.lit(as_of).alias("as_of"),
        *rates_df.columns[1:],
    )


def _project_stock(counties_df: DataFrame, years: float) -> DataFrame:
    """Project each county's expected ``stock`` forward by ``years``. Moves between counties preserve the total."""
    survival = F.exp(-F.col("deactivation_hazard") * years)
    survivors = F.col("stock") * survival
    effective_years = F.coalesce(
        F.try_divide(1 - survival, "deactivation_hazard"), F.lit(years)
    )
    new_providers = F.col("yearly_registrations") * effective_years
    # New providers are exposed for half of the period on average.
    outflow = (survivors + new_providers / 2) * (
        1 - F.exp(-F.col("move_out_hazard") * years)
    )
    other_counties_inflow = F.expr("sum(yearly_moves_in) OVER () - yearly_moves_in")
    after_outflow_df = counties_df.withColumn(
        "elsewhere", other_counties_inflow
    ).withColumns(
        {
            "stock": survivors
            + new_providers
            - F.when(F.col("elsewhere") > 0, outflow).otherwise(0),
            "offered": F.coalesce(F.try_divide(outflow, "elsewhere"), F.lit(0)),
        }
    )
    return after_outflow_df.withColumn(
        "stock", F.expr("stock + yearly_moves_in * (sum(offered) OVER () - offered)")
    )
