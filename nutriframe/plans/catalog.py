"""The catalogue queries over product_info (p), nutrient_info (n) and derived_metrics (d).

Each query is a DataFrame function of the tables it reads. Top-k queries sort
on their measure and break ties on the brand or code, so their output is
deterministic; Spark plans them as a per-partition top-k (TakeOrderedAndProject)
instead of a full sort. All joins are inner equi-joins on the unique
product_code. Each query is followed by its reference SQL over the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import is_blank_name
from nutriframe.sources.tables import CatalogueTables


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("product_count")


def products_per_brand(p: DataFrame) -> DataFrame:
    """Products per brand ('' is a brand)."""
    return p.groupBy("brand").agg(_count())


PRODUCTS_PER_BRAND_SQL = "SELECT brand, count(*) AS product_count FROM product_info GROUP BY brand"


def unique_products_per_brand(p: DataFrame) -> DataFrame:
    """Distinct product codes per brand."""
    return p.groupBy("brand").agg(F.count_distinct("product_code").alias("unique_products"))


UNIQUE_PRODUCTS_PER_BRAND_SQL = (
    "SELECT brand, count(DISTINCT product_code) AS unique_products FROM product_info GROUP BY brand"
)


def top_brands(p: DataFrame, k: int = 5) -> DataFrame:
    """The k brands with the most products."""
    return products_per_brand(p).orderBy(F.desc("product_count"), F.asc_nulls_last("brand")).limit(k)


TOP_BRANDS_SQL = (
    "SELECT brand, count(*) AS product_count FROM product_info GROUP BY brand "
    "ORDER BY product_count DESC, brand ASC NULLS LAST LIMIT 5"
)


def missing_names(p: DataFrame) -> DataFrame:
    """Products whose name is null or only ASCII spaces (tabs and other white space do not count)."""
    return p.where(is_blank_name(F.col("product_name")))


MISSING_NAMES_SQL = (
    "SELECT * FROM product_info WHERE product_name IS NULL OR trim(BOTH ' ' FROM product_name) = ''"
)


def brand_count(p: DataFrame) -> DataFrame:
    """Exact number of distinct non-null brands."""
    return p.agg(F.count_distinct("brand").alias("brand_count"))


BRAND_COUNT_SQL = "SELECT count(DISTINCT brand) AS brand_count FROM product_info"


def code_prefix(p: DataFrame, prefix: str = "3") -> DataFrame:
    """Products whose code text starts with ``prefix`` (pushed to the Parquet scan as a string filter)."""
    return p.where(F.col("product_code").startswith(prefix))


CODE_PREFIX_SQL = "SELECT * FROM product_info WHERE starts_with(product_code, '3')"


def top_calorie_products(n: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most energy, nulls last."""
    return n.orderBy(F.desc_nulls_last("energy_kcal_value"), F.asc("product_code")).limit(k)


TOP_CALORIE_PRODUCTS_SQL = (
    "SELECT * FROM nutrient_info ORDER BY energy_kcal_value DESC NULLS LAST, product_code LIMIT 10"
)


def sugar_by_nova(n: DataFrame) -> DataFrame:
    """Mean sugars per NOVA group; imputed halves and a null group are groups of their own."""
    return n.groupBy("nova_group").agg(F.avg("sugars_value").alias("avg_sugars"))


SUGAR_BY_NOVA_SQL = "SELECT nova_group, avg(sugars_value) AS avg_sugars FROM nutrient_info GROUP BY nova_group"


def high_fat_count(n: DataFrame, above: float = 20.0) -> DataFrame:
    """Products with fat strictly above ``above``."""
    return n.where(F.col("fat_value") > above).agg(_count())


HIGH_FAT_COUNT_SQL = "SELECT count(*) AS product_count FROM nutrient_info WHERE fat_value > 20"


def carbs_per_product(n: DataFrame) -> DataFrame:
    """Mean carbohydrates per product code."""
    return n.groupBy("product_code").agg(F.avg("carbohydrates_value").alias("avg_carbohydrates"))


CARBS_PER_PRODUCT_SQL = (
    "SELECT product_code, avg(carbohydrates_value) AS avg_carbohydrates FROM nutrient_info GROUP BY product_code"
)


def high_sodium_products(n: DataFrame, above: float = 1.0) -> DataFrame:
    """Products with sodium strictly above ``above``."""
    return n.where(F.col("sodium_value") > above)


HIGH_SODIUM_PRODUCTS_SQL = "SELECT * FROM nutrient_info WHERE sodium_value > 1"


def fruit_veg_nut_count(n: DataFrame) -> DataFrame:
    """Products with some fruit, vegetables or nuts."""
    return n.where(F.col("fruits_veg_nuts") > 0).agg(_count())


FRUIT_VEG_NUT_COUNT_SQL = "SELECT count(*) AS product_count FROM nutrient_info WHERE fruits_veg_nuts > 0"


def high_energy_products(n: DataFrame, above: float = 500.0) -> DataFrame:
    """Products with energy strictly above ``above`` kcal."""
    return n.where(F.col("energy_kcal_value") > above)


HIGH_ENERGY_PRODUCTS_SQL = "SELECT * FROM nutrient_info WHERE energy_kcal_value > 500"


def count_by_calorie_category(d: DataFrame) -> DataFrame:
    """Products per calorie band present (a null band is a row)."""
    return d.groupBy("calorie_category").agg(_count())


COUNT_BY_CALORIE_CATEGORY_SQL = (
    "SELECT calorie_category, count(*) AS product_count FROM derived_metrics GROUP BY calorie_category"
)


def high_sugar_count(d: DataFrame) -> DataFrame:
    """Products in the High Sugar band."""
    return d.where(F.col("sugar_category") == "High Sugar").agg(_count())


HIGH_SUGAR_COUNT_SQL = "SELECT count(*) AS product_count FROM derived_metrics WHERE sugar_category = 'High Sugar'"


def high_calorie_ratio(d: DataFrame) -> DataFrame:
    """Mean sugar-to-carbohydrate ratio of High calorie products."""
    return d.where(F.col("calorie_category") == "High").agg(F.avg("sugar_to_carb_ratio").alias("avg_ratio"))


HIGH_CALORIE_RATIO_SQL = (
    "SELECT avg(sugar_to_carb_ratio) AS avg_ratio FROM derived_metrics WHERE calorie_category = 'High'"
)


def _high_high(d: DataFrame) -> F.Column:
    return (F.col("calorie_category") == "High") & (F.col("sugar_category") == "High Sugar")


def high_calorie_high_sugar(d: DataFrame) -> DataFrame:
    """Products both High calorie and High Sugar."""
    return d.where(_high_high(d))


HIGH_CALORIE_HIGH_SUGAR_SQL = (
    "SELECT * FROM derived_metrics WHERE calorie_category = 'High' AND sugar_category = 'High Sugar'"
)


def ultra_processed_count(d: DataFrame) -> DataFrame:
    """Products flagged ultra-processed."""
    return d.where(F.col("is_ultra_processed") == schema.FLAG_YES).agg(_count())


ULTRA_PROCESSED_COUNT_SQL = "SELECT count(*) AS product_count FROM derived_metrics WHERE is_ultra_processed = 'Yes'"


def high_ratio_products(d: DataFrame, above: float = 0.7) -> DataFrame:
    """Products whose ratio is strictly above ``above``."""
    return d.where(F.col("sugar_to_carb_ratio") > above)


HIGH_RATIO_PRODUCTS_SQL = "SELECT * FROM derived_metrics WHERE sugar_to_carb_ratio > 0.7"


def ratio_by_calorie_category(d: DataFrame) -> DataFrame:
    """Mean ratio per calorie band (a null band is a row)."""
    return d.groupBy("calorie_category").agg(F.avg("sugar_to_carb_ratio").alias("avg_ratio"))


RATIO_BY_CALORIE_CATEGORY_SQL = (
    "SELECT calorie_category, avg(sugar_to_carb_ratio) AS avg_ratio FROM derived_metrics GROUP BY calorie_category"
)


def top_high_calorie_brands(p: DataFrame, d: DataFrame, k: int = 5) -> DataFrame:
    """The k brands with the most High calorie products."""
    high = d.where(F.col("calorie_category") == "High").select("product_code")
    counts = p.join(high, "product_code", "inner").groupBy("brand").agg(_count())
    return counts.orderBy(F.desc("product_count"), F.asc_nulls_last("brand")).limit(k)


TOP_HIGH_CALORIE_BRANDS_SQL = (
    "SELECT p.brand, count(*) AS product_count FROM product_info p JOIN derived_metrics d "
    "ON p.product_code = d.product_code WHERE d.calorie_category = 'High' GROUP BY p.brand "
    "ORDER BY product_count DESC, p.brand ASC NULLS LAST LIMIT 5"
)


def calories_by_category(d: DataFrame, n: DataFrame) -> DataFrame:
    """Mean energy per calorie band."""
    joined = d.select("product_code", "calorie_category").join(
        n.select("product_code", "energy_kcal_value"), "product_code"
    )
    return joined.groupBy("calorie_category").agg(F.avg("energy_kcal_value").alias("avg_calories"))


CALORIES_BY_CATEGORY_SQL = (
    "SELECT d.calorie_category, avg(n.energy_kcal_value) AS avg_calories FROM derived_metrics d "
    "JOIN nutrient_info n ON d.product_code = n.product_code GROUP BY d.calorie_category"
)


def ultra_processed_per_brand(p: DataFrame, d: DataFrame) -> DataFrame:
    """Ultra-processed products per brand; brands without any are absent."""
    ultra = d.where(F.col("is_ultra_processed") == schema.FLAG_YES).select("product_code")
    return p.join(ultra, "product_code").groupBy("brand").agg(_count())


ULTRA_PROCESSED_PER_BRAND_SQL = (
    "SELECT p.brand, count(*) AS product_count FROM product_info p JOIN derived_metrics d "
    "ON p.product_code = d.product_code WHERE d.is_ultra_processed = 'Yes' GROUP BY p.brand"
)


def high_calorie_high_sugar_brands(d: DataFrame, p: DataFrame) -> DataFrame:
    """Brand and code of every product both High calorie and High Sugar."""
    both = d.where(_high_high(d)).select("product_code")
    return both.join(p.select("product_code", "brand"), "product_code").select("brand", "product_code")


HIGH_CALORIE_HIGH_SUGAR_BRANDS_SQL = (
    "SELECT p.brand, d.product_code FROM derived_metrics d JOIN product_info p ON d.product_code = p.product_code "
    "WHERE d.calorie_category = 'High' AND d.sugar_category = 'High Sugar'"
)


def ultra_processed_sugar_by_brand(p: DataFrame, n: DataFrame, d: DataFrame) -> DataFrame:
    """Mean sugars per brand among ultra-processed products."""
    ultra = d.where(F.col("is_ultra_processed") == schema.FLAG_YES).select("product_code")
    joined = p.select("product_code", "brand").join(n.select("product_code", "sugars_value"), "product_code")
    return joined.join(ultra, "product_code").groupBy("brand").agg(F.avg("sugars_value").alias("avg_sugars"))


ULTRA_PROCESSED_SUGAR_BY_BRAND_SQL = (
    "SELECT p.brand, avg(n.sugars_value) AS avg_sugars FROM product_info p "
    "JOIN nutrient_info n ON p.product_code = n.product_code JOIN derived_metrics d ON p.product_code = d.product_code "
    "WHERE d.is_ultra_processed = 'Yes' GROUP BY p.brand"
)


def fruit_veg_nut_by_category(d: DataFrame, n: DataFrame) -> DataFrame:
    """Products with fruit, vegetables or nuts per calorie band."""
    some = n.where(F.col("fruits_veg_nuts") > 0).select("product_code")
    return d.select("product_code", "calorie_category").join(some, "product_code").groupBy(
        "calorie_category"
    ).agg(_count())


FRUIT_VEG_NUT_BY_CATEGORY_SQL = (
    "SELECT d.calorie_category, count(*) AS product_count FROM derived_metrics d "
    "JOIN nutrient_info n ON d.product_code = n.product_code WHERE n.fruits_veg_nuts > 0 GROUP BY d.calorie_category"
)


def top_ratio(d: DataFrame, k: int = 5) -> DataFrame:
    """The k highest ratios with code and both bands."""
    return top_ratio_full(d, k).select("product_code", "sugar_to_carb_ratio", "calorie_category", "sugar_category")


TOP_RATIO_SQL = (
    "SELECT product_code, sugar_to_carb_ratio, calorie_category, sugar_category FROM derived_metrics "
    "ORDER BY sugar_to_carb_ratio DESC NULLS LAST, product_code LIMIT 5"
)


def top_ratio_full(d: DataFrame, k: int = 5) -> DataFrame:
    """The k highest ratios with every metric column (the dashboard's variant)."""
    return d.orderBy(F.desc_nulls_last("sugar_to_carb_ratio"), F.asc("product_code")).limit(k)


TOP_RATIO_FULL_SQL = "SELECT * FROM derived_metrics ORDER BY sugar_to_carb_ratio DESC NULLS LAST, product_code LIMIT 5"


# The catalogue by the identifiers the dashboard records (q01 .. q27, q27b): each query and the tables it takes.
CATALOGUE: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "q01": (products_per_brand, "p"),
    "q02": (unique_products_per_brand, "p"),
    "q03": (top_brands, "p"),
    "q04": (missing_names, "p"),
    "q05": (brand_count, "p"),
    "q06": (code_prefix, "p"),
    "q07": (top_calorie_products, "n"),
    "q08": (sugar_by_nova, "n"),
    "q09": (high_fat_count, "n"),
    "q10": (carbs_per_product, "n"),
    "q11": (high_sodium_products, "n"),
    "q12": (fruit_veg_nut_count, "n"),
    "q13": (high_energy_products, "n"),
    "q14": (count_by_calorie_category, "d"),
    "q15": (high_sugar_count, "d"),
    "q16": (high_calorie_ratio, "d"),
    "q17": (high_calorie_high_sugar, "d"),
    "q18": (ultra_processed_count, "d"),
    "q19": (high_ratio_products, "d"),
    "q20": (ratio_by_calorie_category, "d"),
    "q21": (top_high_calorie_brands, "pd"),
    "q22": (calories_by_category, "dn"),
    "q23": (ultra_processed_per_brand, "pd"),
    "q24": (high_calorie_high_sugar_brands, "dp"),
    "q25": (ultra_processed_sugar_by_brand, "pnd"),
    "q26": (fruit_veg_nut_by_category, "dn"),
    "q27": (top_ratio, "d"),
    "q27b": (top_ratio_full, "d"),
}


# Queries whose rows come in an order of their own.
RANKED = (top_brands, top_calorie_products, top_high_calorie_brands, top_ratio, top_ratio_full)


def run_catalog_query(name: str, tables: CatalogueTables, limit: int | None = None) -> DataFrame:
    """Run one catalogue query by its identifier (q01 .. q27, q27b).

    With ``limit`` the result is a preview of its first rows. A query without an
    order of its own is sorted by all columns first, so the preview is the same on
    every run.
    """
    if name not in CATALOGUE:
        raise KeyError(f"unknown catalogue query {name!r}; choose one of {', '.join(CATALOGUE)}")
    query, needs = CATALOGUE[name]
    result = query(*[getattr(tables, table) for table in needs])
    if limit is None:
        return result
    if query not in RANKED:
        result = result.orderBy(*[F.asc_nulls_last(c) for c in result.columns])
    return result.limit(limit)


def catalog_report(tables: CatalogueTables, preview_rows: int = 5) -> DataFrame:
    """Every catalogue query in one job: a JSON preview of its first rows, or the error that stopped it.

    Columns: query_name, title, status ('ok' or 'error'), row_json (one row
    per preview row, the row as a JSON object) and error. The previews of all queries are
    unioned into one plan, so a report is one Spark job.
    """
    spark = tables.p.sparkSession
    parts = []
    for name, (query, _) in CATALOGUE.items():
        title = query.__doc__.splitlines()[0]
        try:
            preview = run_catalog_query(name, tables, preview_rows)
            part = preview.select(
                F.lit(name).alias("query_name"),
                F.lit(title).alias("title"),
                F.lit("ok").alias("status"),
                F.to_json(F.struct(*preview.columns)).alias("row_json"),
                F.lit(None).cast("string").alias("error"),
            )
        except Exception as exc:  # a query that cannot be planned is reported, not raised
            part = spark.createDataFrame(
                [(name, title, "error", None, str(exc).splitlines()[0][:500])],
                "query_name string, title string, status string, row_json string, error string",
            )
        parts.append(part)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
