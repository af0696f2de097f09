"""Insight figures of the enriched product set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import percent, round_half_even, rounded_mean, rounded_mean_sql
from nutriframe.plans.exploration import top_brands_by_calories


def high_sugar_share(e: DataFrame) -> DataFrame:
    """Percent of products in the High Sugar band, two decimals; null for no products."""
    pct = percent(F.count_if(F.col("sugar_category") == "High Sugar"), F.count(F.lit(1)))
    return e.agg(round_half_even(pct, 2).alias("high_sugar_pct"))


HIGH_SUGAR_SHARE_SQL = (
    "SELECT round_even(100.0 * count(*) FILTER (WHERE sugar_category = 'High Sugar') / nullif(count(*), 0) * 100, 0) "
    "/ 100 AS high_sugar_pct FROM enriched_products"
)


def calories_by_processing(e: DataFrame) -> DataFrame:
    """Mean energy of ultra-processed and of other products, two decimals; null for an empty side."""
    flag, kcal = F.col("is_ultra_processed"), F.col("energy_kcal_value")
    return e.agg(
        rounded_mean(F.when(flag == schema.FLAG_YES, kcal)).alias("ultra_avg_calories"),
        rounded_mean(F.when(flag == schema.FLAG_NO, kcal)).alias("other_avg_calories"),
    )


CALORIES_BY_PROCESSING_SQL = (
    f"SELECT {rounded_mean_sql('energy_kcal_value', "is_ultra_processed = 'Yes'")} AS ultra_avg_calories, "
    f"{rounded_mean_sql('energy_kcal_value', "is_ultra_processed = 'No'")} AS other_avg_calories FROM enriched_products"
)


def highest_calorie_brands(e: DataFrame, k: int = 5) -> DataFrame:
    """The k brands with the highest mean energy."""
    return top_brands_by_calories(e, k)


HIGHEST_CALORIE_BRANDS_SQL = (
    "SELECT brand, avg(energy_kcal_value) AS avg_calories FROM enriched_products GROUP BY brand "
    "ORDER BY avg_calories DESC NULLS LAST, brand LIMIT 5"
)


def high_ratio_count(e: DataFrame, above: float = 0.7) -> DataFrame:
    """Products whose ratio is strictly above ``above``."""
    return e.where(F.col("sugar_to_carb_ratio") > above).agg(F.count(F.lit(1)).alias("product_count"))


HIGH_RATIO_COUNT_SQL = "SELECT count(*) AS product_count FROM enriched_products WHERE sugar_to_carb_ratio > 0.7"


def calorie_distribution(e: DataFrame) -> DataFrame:
    """Products per calorie band, all three bands listed (0 when empty), largest first."""
    spark = e.sparkSession
    labels = spark.createDataFrame([(label,) for label in schema.CALORIE_LABELS], "calorie_category string")
    counts = e.where(F.col("calorie_category").isNotNull()).groupBy("calorie_category").agg(
        F.count(F.lit(1)).alias("product_count")
    )
    return (
        F.broadcast(labels)
        .join(counts, "calorie_category", "left")
        .select("calorie_category", F.coalesce("product_count", F.lit(0)).alias("product_count"))
        .orderBy(F.desc("product_count"), "calorie_category")
    )


CALORIE_DISTRIBUTION_SQL = (
    "SELECT l.calorie_category, count(e.calorie_category) AS product_count "
    "FROM (VALUES ('Low'), ('Moderate'), ('High')) l(calorie_category) "
    "LEFT JOIN enriched_products e ON e.calorie_category = l.calorie_category GROUP BY l.calorie_category"
)
