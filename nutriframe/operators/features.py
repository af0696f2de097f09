"""The four derived health metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import metrics


def add_sugar_to_carb_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "sugar_to_carb_ratio", metrics.sugar_to_carb_ratio(F.col("sugars_value"), F.col("carbohydrates_value"))
    )


def add_calorie_category(df: DataFrame, edges: Sequence[float] = schema.CALORIE_EDGES) -> DataFrame:
    return df.withColumn("calorie_category", metrics.calorie_category(F.col("energy_kcal_value"), edges))


def add_sugar_category(df: DataFrame, edges: Sequence[float] = schema.SUGAR_EDGES) -> DataFrame:
    return df.withColumn("sugar_category", metrics.sugar_category(F.col("sugars_value"), edges))


def add_ultra_processed_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_ultra_processed", metrics.ultra_processed_flag(F.col("nova_group")))


def add_health_metrics(df: DataFrame) -> DataFrame:
    """Add sugar_to_carb_ratio, calorie_category, sugar_category and is_ultra_processed in one projection."""
    return df.withColumns(
        {
            "sugar_to_carb_ratio": metrics.sugar_to_carb_ratio(F.col("sugars_value"), F.col("carbohydrates_value")),
            "calorie_category": metrics.calorie_category(F.col("energy_kcal_value")),
            "sugar_category": metrics.sugar_category(F.col("sugars_value")),
            "is_ultra_processed": metrics.ultra_processed_flag(F.col("nova_group")),
        }
    )
