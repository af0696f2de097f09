"""Exact medians and quantiles.

Spark's percentile counts each distinct value once per task before it merges the
counts, so what a group gathers is its distinct values, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group with the median of each column; the middle pair is averaged, no values give null."""
    return df.groupBy(*group_cols).agg(*[F.median(c).alias(c) for c in columns])


def exact_quantiles(
    df: DataFrame, column: str, probabilities: dict[str, float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """One row per group with the named quantiles, interpolated between the closest ranks."""
    return df.groupBy(*group_cols).agg(*[F.percentile(column, p).alias(name) for name, p in probabilities.items()])
