"""Pearson correlation matrices in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, one row per pair.

    Each pair uses the rows where both values are present. Spark's ``corr``
    raises on a constant column under ANSI mode and ``DataFrame.stat.corr``
    does not skip nulls, so the coefficient is built from the pairwise
    ``regr_sxy`` / ``regr_sxx`` / ``regr_syy`` moments: null with fewer than two
    rows or a constant column, 1 on the diagonal, clamped to [-1, 1]. All
    pairs come from one aggregation and are unpacked with ``inline``, so
    nothing is collected.
    """
    columns = list(columns)
    aggs, cells = [], []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if j < i:
                continue
            name = f"c{i}_{j}"
            sxy = F.regr_sxy(F.col(y), F.col(x))
            sxx = F.regr_sxx(F.col(y), F.col(x))
            syy = F.regr_syy(F.col(y), F.col(x))
            if i == j:
                value = F.when(sxx > 0, F.lit(1.0))
            else:
                r = F.try_divide(sxy, F.sqrt(sxx * syy))
                value = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
            aggs.append(value.alias(name))
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            name = f"c{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(x).alias("column_x"), F.lit(y).alias("column_y"), F.col(name).alias("correlation")))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))
