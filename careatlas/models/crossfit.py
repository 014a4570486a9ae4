"""Out-of-fold prediction: score each row with a model that was not trained on it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.concurrency import run_together
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import union_all
from careatlas.storage.scratch import materialize

NUM_FOLDS = 3


def fold() -> Column:
    """Return a record's fold index, based on a hash of its NPI."""
    return F.pmod(F.xxhash64("npi"), F.lit(NUM_FOLDS))


def predict_out_of_fold(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Split rows into folds by NPI hash and score each fold with a model trained on the others.

    Rows with equal ``feature_cols``, which must be non-null, are aggregated into a cohort.
    ``fit_predict(train_df, test_df)`` trains on cohorts with their ``label_col`` and ``count`` and adds scores to the
    held-out cohorts. Training therefore iterates over the cohorts, never over the full registry.
    """
    df = materialize(df.withColumn("fold", fold()))
    cohorts_df = materialize(df.groupBy("fold", *feature_cols, label_col).count())
    features_df = cohorts_df.select("fold", *feature_cols).distinct()
    fold_filters = [F.col("fold") == fold_id for fold_id in range(NUM_FOLDS)]
    tasks = (
        partial(fit_predict, cohorts_df.filter(~in_fold), features_df.filter(in_fold))
        for in_fold in fold_filters
    )
    scores_df = materialize(union_all(run_together(df.sparkSession, *tasks)))
    return lookup_join(df, scores_df, ["fold", *feature_cols], spread_by=["npi"]).drop(
        "fold", *feature_cols
    )
