"""Exploratory statistics of the enriched product set: the tables behind its charts.

Each function takes the enriched frame ``e`` and returns the data a chart
would draw, computed on the cluster; only the small result leaves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.functions import round_half_even
from nutriframe.operators.boxstats import box_stats
from nutriframe.operators.correlation import correlation_matrix
from nutriframe.operators.histogram import equal_width_histogram

CORRELATED_NUTRIENTS = ("energy_kcal_value", "sugars_value", "fat_value", "carbohydrates_value")


def dataset_shape(e: DataFrame) -> DataFrame:
    """Row count and column count of the enriched set."""
    return e.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(e.columns)).cast("int").alias("column_count"))


DATASET_SHAPE_SQL = "SELECT count(*) AS row_count, 20 AS column_count FROM enriched_products"


def null_profile(e: DataFrame) -> DataFrame:
    """Nulls per column, one row per column, from one aggregation."""
    counts = e.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in e.columns])
    return counts.unpivot([], e.columns, "column_name", "null_count")


def nova_counts(e: DataFrame) -> DataFrame:
    """Products per non-null NOVA group (imputed halves are groups of their own)."""
    return e.where(F.col("nova_group").isNotNull()).groupBy("nova_group").agg(F.count(F.lit(1)).alias("product_count"))


NOVA_COUNTS_SQL = (
    "SELECT nova_group, count(*) AS product_count FROM enriched_products WHERE nova_group IS NOT NULL GROUP BY nova_group"
)


def ultra_processed_counts(e: DataFrame) -> DataFrame:
    """Products per value of the ultra-processed flag."""
    return e.groupBy("is_ultra_processed").agg(F.count(F.lit(1)).alias("product_count"))


ULTRA_PROCESSED_COUNTS_SQL = (
    "SELECT is_ultra_processed, count(*) AS product_count FROM enriched_products GROUP BY is_ultra_processed"
)


def _top_brands_by_mean(e: DataFrame, column: str, alias: str, k: int) -> DataFrame:
    means = e.groupBy("brand").agg(F.avg(column).alias(alias))
    return means.orderBy(F.desc_nulls_last(alias), F.asc_nulls_last("brand")).limit(k)


def top_brands_by_calories(e: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the highest mean energy, no minimum group size."""
    return _top_brands_by_mean(e, "energy_kcal_value", "avg_calories", k)


TOP_BRANDS_BY_CALORIES_SQL = (
    "SELECT brand, avg(energy_kcal_value) AS avg_calories FROM enriched_products GROUP BY brand "
    "ORDER BY avg_calories DESC NULLS LAST, brand LIMIT 10"
)


def top_brands_by_sugar(e: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the highest mean sugars."""
    return _top_brands_by_mean(e, "sugars_value", "avg_sugars", k)


TOP_BRANDS_BY_SUGAR_SQL = (
    "SELECT brand, avg(sugars_value) AS avg_sugars FROM enriched_products GROUP BY brand "
    "ORDER BY avg_sugars DESC NULLS LAST, brand LIMIT 10"
)


def calorie_histogram(e: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of energy per 100 g."""
    return equal_width_histogram(e, "energy_kcal_value", bins)


def ratio_histogram(e: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of the sugar-to-carbohydrate ratio."""
    return equal_width_histogram(e, "sugar_to_carb_ratio", bins)


def nova_shares(e: DataFrame) -> DataFrame:
    """Share of each non-null NOVA group in percent, rounded half to even to one decimal.

    The total is a window over the per-group counts, which are few rows.
    """
    counts = nova_counts(e)
    total = F.sum("product_count").over(Window.partitionBy())
    return counts.withColumn("pct", round_half_even(F.col("product_count") * 100.0 / total, 1))


NOVA_SHARES_SQL = (
    "SELECT nova_group, product_count, round_even(product_count * 100.0 / sum(product_count) OVER () * 10, 0) / 10 "
    "AS pct FROM (SELECT nova_group, count(*) AS product_count FROM enriched_products "
    "WHERE nova_group IS NOT NULL GROUP BY nova_group)"
)


def calorie_box_stats(e: DataFrame) -> DataFrame:
    """Box-plot figures of energy within each non-null calorie band."""
    return box_stats(e, "energy_kcal_value", ["calorie_category"])


def carbs_vs_sugars(e: DataFrame) -> DataFrame:
    """Carbohydrate and sugar pairs of every product with both values (a multiset)."""
    return e.select("carbohydrates_value", "sugars_value").dropna()


CARBS_VS_SUGARS_SQL = (
    "SELECT carbohydrates_value, sugars_value FROM enriched_products "
    "WHERE carbohydrates_value IS NOT NULL AND sugars_value IS NOT NULL"
)


def nutrient_correlations(e: DataFrame) -> DataFrame:
    """4 x 4 Pearson matrix of energy, sugars, fat and carbohydrates as 16 rows."""
    return correlation_matrix(e, CORRELATED_NUTRIENTS)


def null_profile_sql(columns) -> str:
    """Reference SQL of ``null_profile`` over ``enriched_products``."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM enriched_products"
        for c in columns
    )


def histogram_sql(column: str, bins: int = 30) -> str:
    """Reference SQL of ``equal_width_histogram`` over ``enriched_products`` (same edge arithmetic)."""
    return (
        f"WITH v AS (SELECT {column} AS x FROM enriched_products WHERE {column} IS NOT NULL), "
        "r0 AS (SELECT min(x) AS a, max(x) AS b FROM v HAVING count(*) > 0), "
        "r AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM r0), "
        f"w AS (SELECT lo, (hi - lo) / {bins} AS width FROM r), "
        f"g AS (SELECT x, lo, width, least(greatest(floor((x - lo) / width), 0), {bins - 1}) AS guess FROM v, w), "
        "b AS (SELECT CAST(CASE WHEN x < lo + guess * width AND guess > 0 THEN guess - 1 "
        f"WHEN x >= lo + (guess + 1) * width AND guess < {bins - 1} THEN guess + 1 ELSE guess END AS INTEGER) AS bin FROM g), "
        "c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin) "
        "SELECT CAST(i AS INTEGER) AS bin, lo + i * width AS lower_edge, lo + (i + 1) * width AS upper_edge, "
        f"coalesce(c.n, 0) AS product_count FROM w, range({bins}) t(i) LEFT JOIN c ON c.bin = i"
    )


CALORIE_HISTOGRAM_SQL = histogram_sql("energy_kcal_value")
RATIO_HISTOGRAM_SQL = histogram_sql("sugar_to_carb_ratio")

CALORIE_BOX_STATS_SQL = (
    "WITH v AS (SELECT calorie_category, energy_kcal_value AS x FROM enriched_products "
    "WHERE calorie_category IS NOT NULL AND energy_kcal_value IS NOT NULL), "
    "q AS (SELECT calorie_category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, "
    "quantile_cont(x, 0.75) AS q3 FROM v GROUP BY calorie_category) "
    "SELECT calorie_category, q1, median, q3, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low, "
    "max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high, "
    "count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count "
    "FROM v JOIN q USING (calorie_category) GROUP BY calorie_category, q1, median, q3"
)


def correlations_sql(columns=CORRELATED_NUTRIENTS) -> str:
    """Reference SQL of ``nutrient_correlations`` over ``enriched_products``."""
    parts = []
    for x in columns:
        for y in columns:
            if x == y:
                value = f"CASE WHEN var_pop({x}) > 0 THEN 1.0 END"
            else:
                value = f"CASE WHEN isnan(corr({x}, {y})) THEN NULL ELSE corr({x}, {y}) END"
            parts.append(
                f"SELECT '{x}' AS column_x, '{y}' AS column_y, {value} AS correlation FROM enriched_products"
            )
    return " UNION ALL ".join(parts)


NUTRIENT_CORRELATIONS_SQL = correlations_sql()
