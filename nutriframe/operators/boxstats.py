"""Box-plot statistics from exact quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.operators.quantiles import exact_quantiles


def box_stats(df: DataFrame, column: str, group_cols: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``column`` per group.

    q1, median and q3 are exact quantiles with linear interpolation. Whiskers
    are the furthest values within ``whisker`` times the IQR of the box;
    values beyond them are outliers. Groups with a null key or without values
    are left out.
    """
    group_cols = list(group_cols)
    present = df.dropna(subset=[column, *group_cols])
    box = exact_quantiles(present, column, {"q1": 0.25, "median": 0.5, "q3": 0.75}, group_cols)
    v, reach = F.col(column), whisker * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    return (
        present.select(*group_cols, column)
        .join(box, group_cols)
        .groupBy(*group_cols, "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= low, v)).alias("whisker_low"),
            F.max(F.when(v <= high, v)).alias("whisker_high"),
            F.count_if((v < low) | (v > high)).alias("outlier_count"),
        )
    )
