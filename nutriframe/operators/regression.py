"""Ordinary least squares from distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fits whose centred normal matrix is worse conditioned than this are treated as not unique.
MAX_CONDITION = 1e12


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> dict:
    """Fit ``target = intercept + sum(coef_i * feature_i)`` over rows where all columns are present.

    Two aggregations: the means, then the centred cross-products (a
    (p+1) x (p+1) matrix, so the driver only ever sees p^2 numbers). The
    normal equations are solved on the centred data, which keeps the
    arithmetic stable when values are large. Returns ``intercept``, ``coef``
    (list), ``r2`` and ``row_count``; the figures are None when fewer rows
    than parameters remain or the fit is not unique.
    """
    features = list(features)
    cols = features + [target]
    data = df.select(*cols).dropna()
    first = data.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(first["n"])
    empty = {"intercept": None, "coef": [None] * len(features), "r2": None, "row_count": n}
    if n <= len(features):
        return empty
    means = {c: float(first[c]) for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    prods = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            prods.append(F.sum(centred[a] * centred[b]).alias(f"{a}__{b}"))
    second = data.agg(*prods).first()
    k = len(cols)
    m = np.zeros((k, k))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i:], start=i):
            m[i, j] = m[j, i] = float(second[f"{a}__{b}"])
    sxx, sxy, syy = m[:-1, :-1], m[:-1, -1], m[-1, -1]
    if not np.all(np.isfinite(sxx)) or np.linalg.cond(sxx) > MAX_CONDITION:
        return empty
    coef = np.linalg.solve(sxx, sxy)
    intercept = means[target] - float(np.dot(coef, [means[c] for c in features]))
    r2 = float(np.dot(coef, sxy) / syy) if syy > 0 else None
    return {"intercept": intercept, "coef": [float(c) for c in coef], "r2": r2, "row_count": n}
