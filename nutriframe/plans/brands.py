"""Brand-level views: nutrient profiles, brand families and accent variants."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nutriframe import schema
from nutriframe.functions import normalize_brand, strip_unicode_space
from nutriframe.operators.components import connected_components


def brand_nutrient_profile(e: DataFrame) -> DataFrame:
    """One row per brand: size, mean energy, sugars and fat, ultra-processed and High Sugar counts."""
    return e.groupBy("brand").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("energy_kcal_value").alias("avg_calories"),
        F.avg("sugars_value").alias("avg_sugars"),
        F.avg("fat_value").alias("avg_fat"),
        F.count_if(F.col("is_ultra_processed") == schema.FLAG_YES).alias("ultra_count"),
        F.count_if(F.col("sugar_category") == "High Sugar").alias("high_sugar_count"),
    )


BRAND_NUTRIENT_PROFILE_SQL = (
    "SELECT brand, count(*) AS product_count, avg(energy_kcal_value) AS avg_calories, avg(sugars_value) AS avg_sugars, "
    "avg(fat_value) AS avg_fat, count(*) FILTER (WHERE is_ultra_processed = 'Yes') AS ultra_count, "
    "count(*) FILTER (WHERE sugar_category = 'High Sugar') AS high_sugar_count FROM enriched_products GROUP BY brand"
)


def brand_lists(rows: DataFrame) -> DataFrame:
    """Distinct brand lists of the feed as arrays of normalised brands (empty parts dropped)."""
    parts = F.transform(F.split(F.col("brands"), ","), lambda p: F.lower(strip_unicode_space(p)))
    return (
        rows.where(F.col("brands").isNotNull())
        .select(F.array_distinct(F.filter(parts, lambda p: p != "")).alias("brand_list"))
        .where(F.size("brand_list") > 0)
        .distinct()
    )


def brand_families(rows: DataFrame) -> DataFrame:
    """Group brands listed together into families, following co-listings transitively.

    Each brand list links its brands to the smallest brand of the list (a
    star, not all pairs), and families are the connected components of those
    links. family is the smallest brand of the family in code-point order.
    """
    lists = brand_lists(rows).withColumn("_head", F.array_min("brand_list"))
    members = lists.select(F.explode("brand_list").alias("brand"), "_head")
    nodes = members.select(F.col("brand").alias("node")).distinct()
    edges = members.where(F.col("brand") != F.col("_head")).select(
        F.col("brand").alias("src"), F.col("_head").alias("dst")
    )
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("brand"), F.col("component").alias("family"), "family_size"
    )


def without_accents(text: Column) -> Column:
    """The text without nonspacing marks, composed again; letters that have no decomposition stay."""

    def plain(value: str | None) -> str | None:
        if value is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c) != "Mn")
        return unicodedata.normalize("NFC", "".join(letters))

    return F.udf(plain, StringType(), useArrow=True)(text)


def brand_accent_variants(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Catalogue brands that differ from another one only in accents, with their rows per source.

    The catalogue keeps such brands apart; this list helps to decide whether to
    fold them. Rows are counted per brand first, so accents are removed once
    per distinct brand.
    """
    brand = normalize_brand(F.col("brands")).alias("brand")
    feed = rows.where("brands IS NOT NULL").select(brand, F.lit(1).alias("feed"), F.lit(0).alias("label"))
    typed = labels.where("brands IS NOT NULL").select(brand, F.lit(0).alias("feed"), F.lit(1).alias("label"))
    sizes = feed.unionByName(typed).groupBy("brand").agg(F.sum("feed").alias("feed_rows"), F.sum("label").alias("label_rows"))
    return (
        sizes.withColumn("plain_brand", without_accents(F.col("brand")))
        .withColumn("variants", F.count("*").over(Window.partitionBy("plain_brand")))
        .where("variants > 1")
        .select("brand", "plain_brand", "variants", "feed_rows", "label_rows")
    )
