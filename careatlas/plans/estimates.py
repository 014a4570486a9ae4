"""Fast registry statistics that shuffle small partial aggregates instead of full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import site_key
from careatlas.functions.text import as_date
from careatlas.operators.geography import count_providers_per_zip
from careatlas.operators.rows import sum_columns, union_all
from careatlas.operators.summary import with_specialty
from careatlas.sources.dataset import DataFolder

# A HyperLogLog sketch with 2 ** 13 registers estimates distinct counts with a standard error of about 1.2%.
SKETCH_BITS = 13


def approx_county_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct practice addresses per county, with the national total under county ``ALL``."""
    data = DataFolder(spark, data_dir)
    with_county = data.geography().locate(data.read("providers"))
    county_sketches = with_county.groupBy("county_fips").agg(
        F.count("*").alias("providers"),
        F.hll_sketch_agg(site_key(), SKETCH_BITS).alias("sites"),
    )
    national_sketch = county_sketches.agg(
        F.lit("ALL").alias("county_fips"),
        *sum_columns("providers"),
        F.hll_union_agg("sites").alias("sites"),
    )
    estimate = F.hll_sketch_estimate("sites").alias("approx_sites")
    return union_all([county_sketches, national_sketch]).select(
        "county_fips", "providers", estimate
    )


def approx_record_age_quantiles(
    spark: SparkSession, data_dir: str, extract_date: str = "2025-04-13"
) -> DataFrame:
    """Compute quantiles of record age in days as of ``extract_date`` for each specialty grouping.

    A daily histogram is no larger than a quantile sketch would be, and its quantiles are exact.
    """
    data = DataFolder(spark, data_dir)
    providers = with_specialty(
        data.read("providers"), data.read("taxonomy_codes"), "left"
    )
    daily_counts = providers.groupBy("grouping", C.LAST_UPDATE_DATE).agg(
        F.count("*").alias("records")
    )
    age_counts = daily_counts.withColumn(
        "age", F.datediff(F.lit(extract_date).cast("date"), as_date(C.LAST_UPDATE_DATE))
    )
    cumulative_shares = age_counts.filter("age IS NOT NULL").selectExpr(
        "*",
        "sum(records) OVER (PARTITION BY grouping ORDER BY age) / sum(records) OVER (PARTITION BY grouping) AS reached",
    )
    quantiles = (
        F.expr(
            f"min(if(reached >= {percentile / 100}, age, NULL)) AS p{percentile}_days"
        )
        for percentile in (50, 90, 99)
    )
    return cumulative_shares.groupBy("grouping").agg(
        *sum_columns("records"), *quantiles
    )


def approx_busiest_zips(
    spark: SparkSession, data_dir: str, share_denominator: int = 1000
) -> DataFrame:
    """Return the ZIPs that account for at least ``1 / share_denominator`` of the combined registry and update rows.

    ZIP cardinality is low enough for each task to count every ZIP, so the counts are exact.
    """
    data = DataFolder(spark, data_dir)
    postal_codes = union_all(
        data.read(table).select(C.POSTAL_CODE)
        for table in ("providers", "provider_updates")
    )
    zip_counts = count_providers_per_zip(
        postal_codes.filter(F.col(C.POSTAL_CODE) != "")
    ).withColumnRenamed("providers", "approx_rows")
    total_rows = zip_counts.agg(F.sum("approx_rows")).scalar()
    return zip_counts.withColumn("total_rows", total_rows).filter(
        F.col("approx_rows") * share_denominator >= F.col("total_rows")
    )
