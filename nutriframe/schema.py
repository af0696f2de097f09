"""Column names, JSON keys, labels and table layouts of the product catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 nutrient columns, in stored order.
NUTRIENTS: tuple[str, ...] = (
    "energy_kcal_value",
    "energy_kj_value",
    "carbohydrates_value",
    "sugars_value",
    "fat_value",
    "saturated_fat_value",
    "proteins_value",
    "fiber_value",
    "salt_value",
    "sodium_value",
    "nutrition_score_fr",
    "nova_group",
    "fruits_veg_nuts",
)

# Keys of the API's nutrient bag that feed the 13 nutrient columns, in the same order.
NUTRIENT_JSON_KEYS: tuple[str, ...] = (
    "energy-kcal_value",
    "energy-kj_value",
    "carbohydrates_value",
    "sugars_value",
    "fat_value",
    "saturated-fat_value",
    "proteins_value",
    "fiber_value",
    "salt_value",
    "sodium_value",
    "nutrition-score-fr",
    "nova-group",
    "fruits-vegetables-nuts-estimate-from-ingredients_100g",
)

IDENTITY: tuple[str, ...] = ("product_code", "product_name", "brand")

METRICS: tuple[str, ...] = (
    "sugar_to_carb_ratio",
    "calorie_category",
    "sugar_category",
    "is_ultra_processed",
)

CLEAN_COLUMNS: tuple[str, ...] = IDENTITY + NUTRIENTS
ENRICHED_COLUMNS: tuple[str, ...] = CLEAN_COLUMNS + METRICS

# Band labels, lowest band first, and their upper edges (closed on the right).
CALORIE_LABELS: tuple[str, ...] = ("Low", "Moderate", "High")
CALORIE_EDGES: tuple[float, float] = (300.0, 500.0)
SUGAR_LABELS: tuple[str, ...] = ("Low Sugar", "Moderate Sugar", "High Sugar")
SUGAR_EDGES: tuple[float, float] = (20.0, 40.0)
ULTRA_PROCESSED_NOVA_GROUP = 4.0
FLAG_YES, FLAG_NO = "Yes", "No"

# Dashboard facets: the filter value that switches a filter off, and the text a null band becomes.
ALL = "All"
NULL_BAND_TEXT = "None"

# Columns of the dashboard view, in order.
VIEW_COLUMNS: tuple[str, ...] = (
    "product_name",
    "brand",
    "energy_kcal_value",
    "sugars_value",
    "fat_value",
    "calorie_category",
    "sugar_category",
    "is_ultra_processed",
)

TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "product_info": IDENTITY,
    "nutrient_info": ("product_code",) + NUTRIENTS,
    "derived_metrics": ("product_code",) + METRICS,
}

FEED_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brands", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in NUTRIENTS]
)

LABEL_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("brands", T.StringType()),
    ]
)

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FILTER_PICKS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("picked_at", T.TimestampType()),
        T.StructField("brand", T.StringType()),
        T.StructField("calorie_category", T.StringType()),
        T.StructField("sugar_category", T.StringType()),
        T.StructField("query_name", T.StringType()),
    ]
)

ENRICHED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in IDENTITY]
    + [T.StructField(c, T.DoubleType()) for c in NUTRIENTS]
    + [
        T.StructField("sugar_to_carb_ratio", T.DoubleType()),
        T.StructField("calorie_category", T.StringType()),
        T.StructField("sugar_category", T.StringType()),
        T.StructField("is_ultra_processed", T.StringType()),
    ]
)
