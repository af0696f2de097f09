"""Approximate catalogue figures with bounded memory, for inputs too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.operators.sketches import QUANTILE_ACCURACY, approx_distinct, heavy_hitters


def approx_brand_count(p: DataFrame) -> DataFrame:
    """Estimated number of distinct brands (HyperLogLog sketch, about 0.4% standard error)."""
    return approx_distinct(p, "brand").select(F.col("estimate").alias("brand_count_estimate"))


def approx_top_brands(p: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Brands holding at least ``share`` of products, with approximate counts, from Misra-Gries summaries.

    With ``counters`` counters a count is at most n / (counters + 1) too low,
    so brands are reported down to ``share`` minus that error: every brand at
    or above ``share`` is found, none far below it is, and each count is
    within n / (counters + 1) of the truth.
    """
    total = p.count()
    error = total / (counters + 1)
    hitters = heavy_hitters(p.where(F.col("brand").isNotNull()), "brand", counters)
    return hitters.where(F.col("count") >= share * total - error).select(
        F.col("item").alias("brand"), F.col("count").alias("approx_count")
    )


def approx_nutrient_medians(complete: DataFrame) -> DataFrame:
    """Median estimate of each nutrient before imputation, rank error at most n / 10000."""
    aggs = [F.percentile_approx(c, 0.5, QUANTILE_ACCURACY).alias(c) for c in schema.NUTRIENTS]
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_median")) for c in schema.NUTRIENTS]
    return complete.agg(*aggs).select(F.inline(F.array(*cells)))


def approx_calorie_quartiles(e: DataFrame) -> DataFrame:
    """Energy quartile estimates per non-null calorie band, rank error at most n / 10000."""
    quartiles = (
        e.where(F.col("calorie_category").isNotNull() & F.col("energy_kcal_value").isNotNull())
        .groupBy("calorie_category")
        .agg(F.percentile_approx("energy_kcal_value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    )
    return quartiles.select(
        "calorie_category",
        F.col("q")[0].alias("approx_q1"),
        F.col("q")[1].alias("approx_median"),
        F.col("q")[2].alias("approx_q3"),
    )
