"""Estimate the probability that a provider has been deactivated, using only its registry record."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas import columns as C
from careatlas.functions.provider import parse_entity_type, primary_code
from careatlas.functions.text import as_date
from careatlas.models.crossfit import predict_out_of_fold

NUM_HASHED_FEATURES = 2**12

# L2 regularization strength, measured in training examples. Prevents overfitting to rare categories.
PRIOR_STRENGTH = 5.0

# Year features are scaled to decades since this year.
BASE_YEAR = 2015


def risk_features() -> dict[str, Column]:
    """Return the feature expressions by name. The first three characters of a taxonomy code identify its family."""
    registration_year, update_year = (
        F.year(as_date(name)) for name in (C.ENUMERATION_DATE, C.LAST_UPDATE_DATE)
    )
    return {
        "kind": F.concat_ws("", parse_entity_type()),
        "specialty_family": F.concat_ws("", F.substring(primary_code(), 1, 3)),
        "is_replaced": F.concat_ws("", C.REPLACEMENT_NPI) != "",
        "registered": F.coalesce((registration_year - BASE_YEAR) / 10, F.lit(0.0)),
        "last_updated": F.coalesce((update_year - BASE_YEAR) / 10, F.lit(0.0)),
    }


def score_risk(providers_df: DataFrame) -> DataFrame:
    """Score each registry record's ``risk`` with out-of-fold logistic regression on ``is_deactivated``."""
    features = risk_features()
    examples_df = providers_df.withColumns(features).select(
        "npi", "is_deactivated", *features
    )
    return predict_out_of_fold(
        examples_df, list(features), "is_deactivated", _fit_predict
    )


def _fit_predict(training: DataFrame, unseen: DataFrame) -> DataFrame:
    class_counts = dict(training.groupBy("is_deactivated").sum("count").collect())
    num_examples = sum(class_counts.values())
    if len(class_counts) < 2:
        return unseen.withColumn(
            "risk", F.lit((class_counts.get(True, 0) + 1) / (num_examples + 2))
        )

    hasher = FeatureHasher(
        inputCols=unseen.drop("fold").columns,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_examples,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(
        hasher.transform(training).withColumn(
            "label", F.col("is_deactivated").cast("int")
        )
    )
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(hasher.transform(unseen)).select(
        *unseen.columns, risk.alias("risk")
    )
