"""Specialty co-occurrence analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.provider import specialty_codes
from careatlas.operators.joins import lookup_join
from careatlas.sources.dataset import DataFolder
from careatlas.storage.scratch import materialize


def taxonomy_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per specialty pair. A ``lift`` above 1 means the pair co-occurs more often than by chance."""
    providers = DataFolder(spark, data_dir).read("providers")
    # A provider has at most 15 codes. Prepending an empty-string sentinel yields all counts in one pass:
    # the pair ('', code) counts providers with that code, and ('', '') counts providers with any code.
    provider_codes = providers.select(
        F.array_prepend(F.sort_array(F.array_distinct(specialty_codes())), "").alias(
            "codes"
        )
    )
    exploded = provider_codes.selectExpr(
        "codes", "posexplode(slice(codes, 1, size(codes) - 1)) AS (place, code_a)"
    )
    pairs = exploded.selectExpr(
        "code_a",
        "explode(if(place = 0, codes, slice(codes, place + 2, size(codes)))) AS code_b",
    )
    pair_counts = materialize(
        pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("providers_both"))
    )

    cooccurrences = pair_counts.filter("code_a != ''")
    for side in "ab":
        code_counts = pair_counts.filter("code_a = ''").select(
            "code_b", "providers_both"
        )
        cooccurrences = lookup_join(
            cooccurrences,
            code_counts.toDF(f"code_{side}", f"providers_{side}"),
            [f"code_{side}"],
        )
    total_providers = (
        pair_counts.filter("code_b = ''").select("providers_both").scalar()
    )
    lift = (
        F.expr("double(providers_both)")
        * total_providers
        / F.expr("double(providers_a) * providers_b")
    )
    return cooccurrences.select(
        "code_a",
        "code_b",
        "providers_both",
        "providers_a",
        "providers_b",
        lift.alias("lift"),
    )
