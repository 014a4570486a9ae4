"""Ordinary least squares regression in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(
    df: DataFrame, target_col: str, feature_cols: Sequence[str]
) -> Column:
    """Regress ``target_col`` on ``feature_cols`` with an intercept and return an expression for the fitted value.

    Only means and covariances are collected to the driver. Constant or collinear features are handled safely.
    """
    all_cols = [*feature_cols, target_col]
    means_expr = F.array(*(F.avg(name) for name in all_cols))
    covariance_expr = F.array(
        *(F.array(*(F.covar_pop(x, y) for y in all_cols)) for x in feature_cols)
    )
    moments = df.agg(means_expr, covariance_expr).first()
    means, covariance = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )
    slopes = np.linalg.lstsq(covariance[:, :-1], covariance[:, -1], rcond=1e-12)[0]
    terms = (
        (F.col(name) - float(mean)) * float(slope)
        for name, mean, slope in zip(feature_cols, means, slopes)
    )
    return sum(terms, F.lit(float(means[-1])))
