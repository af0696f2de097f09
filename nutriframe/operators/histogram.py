"""Equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_SCHEMA = "bin int, lower_edge double, upper_edge double, product_count bigint"


def value_range(df: DataFrame, column: str) -> tuple[float | None, float | None, int]:
    """Minimum, maximum and count of the non-null values of ``column`` (one small aggregation)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n")).first()
    return row["lo"], row["hi"], int(row["n"])


def equal_width_histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins from its minimum to its maximum.

    Bins are closed on the left and the last one is closed on both sides; a
    constant column spans value - 0.5 to value + 0.5. Nulls are skipped, empty
    bins are listed with 0, and no values give no rows. A value whose computed
    bin disagrees with the computed edges is moved to the neighbouring bin, so
    every value satisfies lower_edge <= v < upper_edge of its bin.

    The range is one aggregation; the counts are a second, partially
    aggregated one, then joined to the ``bins`` edge rows.
    """
    spark = df.sparkSession
    lo, hi, n = value_range(df, column)
    if n == 0:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.col(column)
    guess = F.least(F.greatest(F.floor((v - lo) / width), F.lit(0)), F.lit(bins - 1))
    lower = F.lit(lo) + guess * width
    upper = F.lit(lo) + (guess + 1) * width
    exact = (
        F.when((v < lower) & (guess > 0), guess - 1)
        .when((v >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
        .cast("int")
    )
    counts = df.where(v.isNotNull()).groupBy(exact.alias("bin")).agg(F.count(F.lit(1)).alias("product_count"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * width).alias("lower_edge"),
        (F.lit(lo) + (F.col("id") + 1) * width).alias("upper_edge"),
    )
    return (
        F.broadcast(edges)
        .join(counts, "bin", "left")
        .select("bin", "lower_edge", "upper_edge", F.coalesce("product_count", F.lit(0)).alias("product_count"))
    )
