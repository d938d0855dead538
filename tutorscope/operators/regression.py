"""Least-squares models from mergeable moment aggregates.

A linear model with p features is fully determined by the means and the
(p+1)×(p+1) covariance matrix of features and response. Spark computes those in
one pass with numerically stable merges; only that small matrix reaches the
driver, where the normal equations are solved. Predictions and error metrics
are then Spark expressions with the coefficients as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trend_line(x: str, y: str) -> list[Column]:
    """Aggregates ``slope``, ``intercept`` and ``n_pairs`` of y = intercept + slope·x.

    Only rows with both values count; slope and intercept are NULL with fewer than
    two pairs or a constant x.
    """
    n = F.regr_count(y, x)
    ok = (n >= 2) & (F.regr_sxx(y, x) > 0)
    return [
        F.when(ok, F.regr_slope(y, x)).alias("slope"),
        F.when(ok, F.regr_intercept(y, x)).alias("intercept"),
        n.alias("n_pairs"),
    ]


def fit_ols(df: DataFrame, features: Sequence[str], y: str) -> tuple[list[float], float, int]:
    """Ordinary least squares with a free intercept on rows complete in all columns.

    Returns ``(coefficients, intercept, n)``. The coefficients solve the centred
    normal equations by pseudo-inverse, so collinear features still give a
    minimiser (the one of least norm). With no rows everything is NaN.
    """
    cols = [*features, y]
    base = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    row = base.agg(*aggs).first()
    n = int(row["n"])
    p = len(features)
    if n == 0:
        return [float("nan")] * p, float("nan"), 0

    def cov(a: str, b: str) -> float:
        key = f"c_{a}__{b}" if cols.index(a) <= cols.index(b) else f"c_{b}__{a}"
        return float(row[key])

    sxx = np.array([[cov(a, b) for b in features] for a in features])
    sxy = np.array([cov(a, y) for a in features])
    beta = np.linalg.pinv(sxx, rcond=1e-12) @ sxy
    intercept = float(row[f"m_{y}"]) - float(sum(beta[i] * row[f"m_{f}"] for i, f in enumerate(features)))
    return [float(b) for b in beta], intercept, n


def linear_prediction(features: Sequence[str], coefficients: Sequence[float], intercept: float) -> Column:
    """``intercept + Σ coefficient·feature`` as a Spark expression."""
    out = F.lit(float(intercept))
    for f, b in zip(features, coefficients):
        out = out + F.lit(float(b)) * F.col(f).cast("double")
    return out


def r_squared(actual: str, predicted: str) -> Column:
    """Aggregate ``1 - SSE/SST`` with SST about the rows' own mean; NULL if SST is 0.

    Can be negative out of sample, unlike Spark's ``regr_r2``.
    """
    a, p = F.col(actual), F.col(predicted)
    sse = F.sum((a - p) * (a - p))
    sst = F.var_pop(a) * F.count(a)
    return F.when(sst > 0, 1 - sse / sst)
