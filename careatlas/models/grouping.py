"""Predict a provider's specialty grouping from the tokens in its names, credential and address.

Uses naive Bayes with one model per entity type. Every token is a feature, however rare. Each feature's class
distribution is shrunk towards the class priors, so a rare surname or house number has little effect, while a
credential shared by thousands of providers dominates the prediction.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import FACILITY, parse_entity_type, practice_zip
from careatlas.functions.text import remove_chars
from careatlas.models.crossfit import NUM_FOLDS, fold
from careatlas.operators.joins import lookup_join, bloom_prefilter
from careatlas.operators.rows import (
    with_column_no_pushdown,
    repartition_if_small,
    union_all,
)
from careatlas.operators.summary import with_specialty
from careatlas.storage.scratch import materialize

# Smoothing strength: the provider count at which a feature's own counts and the class priors get equal weight.
CREDIBLE_PROVIDERS = 50.0

# A constant feature present on every provider, so its counts are the class counts.
BASELINE_FEATURE = 0

# Maximum number of features whose log odds are broadcast. The most frequent features are chosen.
BROADCAST_CLUES = 200_000


def clues() -> Column:
    """Return a record's distinct features: the baseline, plus each token hashed with the name of its field group."""
    field_groups = {
        "title": (C.NAME_PREFIX, C.CREDENTIAL),
        "organization": (C.LEGAL_NAME, C.OTHER_NAME),
        "person": (C.FIRST_NAME, C.MIDDLE_NAME, C.LAST_NAME, C.NAME_SUFFIX),
        "address": (
            C.ADDRESS_LINE_1,
            C.ADDRESS_LINE_2,
            C.CITY,
            C.STATE,
            practice_zip(),
        ),
    }

    def hash_tokens(group: str) -> Column:
        text = F.upper(remove_chars(F.concat_ws(" ", *field_groups[group]), "."))
        tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++"), 0)
        return F.transform(tokens, lambda token: F.xxhash64(F.lit(group), token))

    return F.array_distinct(
        F.concat(
            F.array(F.lit(BASELINE_FEATURE).cast("bigint")),
            *map(hash_tokens, field_groups),
        )
    )


def predict_groupings(providers: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Return each record's ``known_grouping`` (if any), ``predicted_grouping`` and ``confidence``.

    Each record is scored by the ``model`` for its entity type and fold, which is trained on the other folds only.
    """
    labelled_df = with_specialty(
        repartition_if_small(providers, "npi"), taxonomy_df, "left"
    )
    model_id = F.when(parse_entity_type() == FACILITY, NUM_FOLDS).otherwise(0) + fold()
    label = F.col("grouping").alias("known_grouping")
    examples_df = materialize(
        labelled_df.select(
            "npi", label, model_id.cast("int").alias("model"), clues().alias("clues")
        )
    )
    groupings = sorted(
        name
        for (name,) in examples_df.select("known_grouping")
        .dropna()
        .distinct()
        .collect()
    )
    if not groupings:
        return examples_df.selectExpr(
            "npi",
            "known_grouping",
            "string(NULL) AS predicted_grouping",
            "0D AS confidence",
        )

    counts_df = materialize(_count_features_out_of_fold(examples_df, groupings))
    priors = F.lit(_compute_class_priors(counts_df, len(groupings)).tolist())[
        F.col("model")
    ]
    features_df = examples_df.select(
        "npi", "known_grouping", "model", F.explode("clues").alias("clue")
    )
    weighted_df = _weigh(
        features_df, materialize(_compute_feature_log_odds(counts_df, priors))
    )
    class_indices = range(len(groupings))
    sums_sql = ", ".join(f"coalesce(sum(evidence[{i}]), 0)" for i in class_indices)
    summed_df = weighted_df.groupBy("npi", "known_grouping", "model").agg(
        F.expr(f"array({sums_sql}) AS evidence")
    )
    scores = F.array(
        *(F.expr(f"evidence[{i}] + ln(shares[{i}])") for i in class_indices)
    )
    scored_df = with_column_no_pushdown(
        summed_df.withColumn("shares", priors), "scores", scores
    )
    softmax_denominator_sql = " + ".join(
        f"exp(scores[{i}] - best)" for i in class_indices
    )
    return scored_df.withColumn("best", F.array_max("scores")).select(
        "npi",
        "known_grouping",
        F.lit(groupings)[F.expr("int(array_position(scores, best)) - 1")].alias(
            "predicted_grouping"
        ),
        F.expr(f"1 / ({softmax_denominator_sql}) AS confidence"),
    )


def _weigh(features_df: DataFrame, log_odds_df: DataFrame) -> DataFrame:
    """Join features to their log odds. Unmatched rows are dropped, except ``BASELINE_FEATURE``, so no record is lost.

    Frequent features account for most rows. They use a broadcast join, so each record's log odds are partially
    aggregated before any shuffle. Regardless of vocabulary size, only rows with rare features are shuffled for a join.
    """
    join_keys = ["model", "clue"]
    frequent_df, rare_dfs = log_odds_df, []
    if log_odds_df.count() > BROADCAST_CLUES:
        top_counts_df = (
            log_odds_df.select("total")
            .orderBy(F.desc("total"))
            .limit(BROADCAST_CLUES + 1)
        )
        is_frequent = F.col("total") > top_counts_df.agg(F.min("total")).first()[0]
        frequent_df = log_odds_df.filter(is_frequent)
        rare_df = log_odds_df.filter(~is_frequent)
        rare_dfs.append(
            lookup_join(
                materialize(bloom_prefilter(features_df, rare_df, join_keys)),
                rare_df,
                join_keys,
                spread_by=["npi"],
            )
        )
    joined_df = features_df.join(F.broadcast(frequent_df), join_keys, "left").filter(
        f"evidence IS NOT NULL OR clue = {BASELINE_FEATURE}"
    )
    return union_all([joined_df, *rare_dfs])


def _count_features_out_of_fold(
    examples_df: DataFrame, groupings: list[str]
) -> DataFrame:
    """Count ``providers`` per grouping for each ``model`` and feature (``clue``), using only the other folds."""
    label = F.array_position(F.lit(groupings), F.col("known_grouping")) - 1
    labelled_df = examples_df.filter("known_grouping IS NOT NULL").withColumn(
        "label", label
    )
    counts_df = (
        labelled_df.withColumn("clue", F.explode("clues"))
        .groupBy("model", "clue", "label")
        .count()
    )
    other_folds_sql = ", ".join(
        f"model - model % {NUM_FOLDS} + (model + {i}) % {NUM_FOLDS}"
        for i in range(1, NUM_FOLDS)
    )
    class_counts = (
        F.expr(f"sum(if(label = {i}, count, 0))") for i in range(len(groupings))
    )
    train_df = counts_df.withColumn(
        "model", F.expr(f"explode(array({other_folds_sql}))")
    )
    return train_df.groupBy("model", "clue").agg(
        F.array(*class_counts).alias("providers"), F.sum("count").alias("total")
    )


def _compute_feature_log_odds(counts_df: DataFrame, priors: Column) -> DataFrame:
    """Compute each feature's contribution to the log odds of each grouping.

    By chance alone, a feature's deviance from the class priors is about one per grouping. Features are weighted by how
    far they exceed this, so the many uninformative tokens do not accumulate noise. Zero-weight features are dropped.
    """

    def deviance(count: Column, prior: Column) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (F.col("total") * prior))
        ).otherwise(0.0)

    def log_odds(count: Column, prior: Column) -> Column:
        return F.col("trust") * F.log1p(count / (CREDIBLE_PROVIDERS * prior))

    total_deviance = F.aggregate(
        F.zip_with("providers", priors, deviance), F.lit(0.0), lambda acc, x: acc + x
    )
    weight = F.greatest(
        1 - F.try_divide(F.size("providers"), F.abs(total_deviance)), F.lit(0.0)
    )
    informative_df = with_column_no_pushdown(
        counts_df.filter(F.col("clue") != BASELINE_FEATURE), "trust", weight
    ).filter("trust > 0")
    return informative_df.select(
        "model",
        "clue",
        "total",
        F.zip_with("providers", priors, log_odds).alias("evidence"),
    )


def _compute_class_priors(counts_df: DataFrame, num_classes: int) -> np.ndarray:
    """Compute each model's class priors, smoothed across entity types to handle sparse labels and avoid zeros."""
    counts = np.zeros((2 * NUM_FOLDS, num_classes))
    for model_id, providers in (
        counts_df.filter(F.col("clue") == BASELINE_FEATURE)
        .select("model", "providers")
        .collect()
    ):
        counts[model_id] = providers
    pooled_counts = np.tile(
        counts[:NUM_FOLDS] + counts[NUM_FOLDS:] + 1 / num_classes, (2, 1)
    )
    counts += pooled_counts / pooled_counts.sum(axis=1, keepdims=True)
    return counts / counts.sum(axis=1, keepdims=True)
