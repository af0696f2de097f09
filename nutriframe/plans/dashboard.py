"""Dashboard data: the product view, its filter options, and the figures of a filter selection.

The view joins the three catalogue tables on the unique product code and
drops the code, so identical rows may occur and are kept. Filters are plain
equality predicates that Catalyst pushes towards the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import percent, round_half_even, rounded_mean, rounded_mean_sql
from nutriframe.operators.prefix import ranks

FACETS = ("brand", "calorie_category", "sugar_category")


def dashboard_view(p: DataFrame, n: DataFrame, d: DataFrame) -> DataFrame:
    """Name, brand, energy, sugars, fat, both bands and the flag of every product in all three tables."""
    joined = (
        p.select("product_code", "product_name", "brand")
        .join(n.select("product_code", "energy_kcal_value", "sugars_value", "fat_value"), "product_code")
        .join(d.select("product_code", "calorie_category", "sugar_category", "is_ultra_processed"), "product_code")
    )
    return joined.select(*schema.VIEW_COLUMNS)


DASHBOARD_VIEW_SQL = (
    "SELECT p.product_name, p.brand, n.energy_kcal_value, n.sugars_value, n.fat_value, d.calorie_category, "
    "d.sugar_category, d.is_ultra_processed FROM product_info p JOIN nutrient_info n ON p.product_code = n.product_code "
    "JOIN derived_metrics d ON p.product_code = d.product_code"
)


def normalize_facets(view: DataFrame) -> DataFrame:
    """Lower-case brands and turn null bands into the text 'None', ready for exact-text filters."""
    return view.withColumns(
        {
            "brand": F.lower("brand"),
            "calorie_category": F.coalesce("calorie_category", F.lit(schema.NULL_BAND_TEXT)),
            "sugar_category": F.coalesce("sugar_category", F.lit(schema.NULL_BAND_TEXT)),
        }
    )


NORMALIZED_VIEW_SQL = (
    "SELECT product_name, lower(brand) AS brand, energy_kcal_value, sugars_value, fat_value, "
    "coalesce(calorie_category, 'None') AS calorie_category, coalesce(sugar_category, 'None') AS sugar_category, "
    "is_ultra_processed FROM (" + DASHBOARD_VIEW_SQL + ")"
)


def facet_options(view: DataFrame) -> DataFrame:
    """The choices of the three filters: 'All' first (sort_order 0), then distinct values in code-point order.

    Brands grow with the catalogue, so they are numbered range by range.
    """
    values = (
        view.select(*FACETS)
        .unpivot([], list(FACETS), "facet", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    ranked = ranks(values, "facet", "value", "sort_order")
    spark = view.sparkSession
    alls = spark.createDataFrame([(f, schema.ALL, 0) for f in FACETS], "facet string, value string, sort_order int")
    return alls.unionByName(ranked.withColumn("sort_order", F.col("sort_order").cast("int")))


FACET_OPTIONS_SQL = (
    "SELECT facet, value, sort_order FROM (SELECT unnest(['brand', 'calorie_category', 'sugar_category']) AS facet, "
    "'All' AS value, 0 AS sort_order) UNION ALL SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet "
    "ORDER BY value COLLATE \"binary\") AS INTEGER) AS sort_order FROM (SELECT DISTINCT facet, value FROM "
    "(UNPIVOT (" + NORMALIZED_VIEW_SQL + ") ON brand, calorie_category, sugar_category INTO NAME facet VALUE value) "
    "WHERE value IS NOT NULL)"
)


def apply_filters(
    view: DataFrame, brand: str = schema.ALL, calorie: str = schema.ALL, sugar: str = schema.ALL
) -> DataFrame:
    """Rows whose brand, calorie band and sugar band equal the chosen values; 'All' removes a condition."""
    out = view
    for column, value in (("brand", brand), ("calorie_category", calorie), ("sugar_category", sugar)):
        if value != schema.ALL:
            out = out.where(F.col(column) == F.lit(value))
    return out


def filtered_view_sql(brand: str = schema.ALL, calorie: str = schema.ALL, sugar: str = schema.ALL) -> str:
    """Reference SQL of the normalised view with the same filters."""
    conds = [
        f"{c} = '{v}'" for c, v in (("brand", brand), ("calorie_category", calorie), ("sugar_category", sugar))
        if v != schema.ALL
    ]
    where = (" WHERE " + " AND ".join(conds)) if conds else ""
    return f"SELECT * FROM ({NORMALIZED_VIEW_SQL}){where}"


def has_rows(v: DataFrame) -> DataFrame:
    """Whether the selection has at least one row (reads at most one row)."""
    return v.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))


def overview_kpis(v: DataFrame) -> DataFrame:
    """Product count, mean energy, mean sugars and percent ultra-processed, each figure to two decimals."""
    yes = F.count_if(F.col("is_ultra_processed") == schema.FLAG_YES)
    total = F.count(F.lit(1))
    return v.agg(
        total.alias("total_products"),
        rounded_mean(F.col("energy_kcal_value")).alias("avg_calories"),
        rounded_mean(F.col("sugars_value")).alias("avg_sugars"),
        round_half_even(percent(yes, total), 2).alias("ultra_processed_pct"),
    )


OVERVIEW_KPIS_SQL_TEMPLATE = (
    f"SELECT count(*) AS total_products, {rounded_mean_sql('energy_kcal_value')} AS avg_calories, "
    f"{rounded_mean_sql('sugars_value')} AS avg_sugars, "
    "round_even(100.0 * count(*) FILTER (WHERE is_ultra_processed = 'Yes') / nullif(count(*), 0) * 100, 0) / 100 "
    "AS ultra_processed_pct FROM ({view})"
)


def filtered_calorie_counts(v: DataFrame) -> DataFrame:
    """Rows per calorie band present in the selection, largest first."""
    return v.groupBy("calorie_category").agg(F.count(F.lit(1)).alias("product_count")).orderBy(
        F.desc("product_count"), "calorie_category"
    )


def filtered_sugar_counts(v: DataFrame) -> DataFrame:
    """Rows per sugar band present in the selection, largest first."""
    return v.groupBy("sugar_category").agg(F.count(F.lit(1)).alias("product_count")).orderBy(
        F.desc("product_count"), "sugar_category"
    )


def calories_vs_sugars(v: DataFrame) -> DataFrame:
    """Energy and sugar pairs of the selection where both are present (a multiset)."""
    return v.select("energy_kcal_value", "sugars_value").dropna()


def calorie_processing_crosstab(v: DataFrame) -> DataFrame:
    """Calorie band by flag counts; both flag columns always present, empty cells 0."""
    flag = F.col("is_ultra_processed")
    return v.groupBy("calorie_category").agg(
        F.count_if(flag == schema.FLAG_NO).alias("no_count"),
        F.count_if(flag == schema.FLAG_YES).alias("yes_count"),
    )


def kpis_per_filter_pick(view: DataFrame, picks: DataFrame) -> DataFrame:
    """Headline figures for every distinct filter selection users made.

    Instead of filtering the view once per selection, the view is aggregated
    once over all eight combinations of the three facets (a cube) and each
    selection is looked up by an equi-join, where a cube total stands for
    'All'. Work is one pass over the view plus a join of two small frames,
    however many selections there are. Selections that match nothing get
    total_products 0, has_rows false and null figures.
    """
    v = normalize_facets(view)
    yes = F.count_if(F.col("is_ultra_processed") == schema.FLAG_YES)
    cube = v.cube(*FACETS).agg(
        F.count(F.lit(1)).alias("total_products"),
        rounded_mean(F.col("energy_kcal_value")).alias("avg_calories"),
        rounded_mean(F.col("sugars_value")).alias("avg_sugars"),
        yes.alias("_yes"),
        *[F.grouping(f).alias(f"_all_{f}") for f in FACETS],
    )
    keyed = cube.select(
        *[F.when(F.col(f"_all_{f}") == 1, F.lit(schema.ALL)).otherwise(F.col(f)).alias(f) for f in FACETS],
        "total_products",
        "avg_calories",
        "avg_sugars",
        "_yes",
    )
    chosen = picks.groupBy(*FACETS).agg(F.count(F.lit(1)).alias("pick_count"))
    joined = chosen.join(keyed, list(FACETS), "left")
    total = F.coalesce(F.col("total_products"), F.lit(0))
    return joined.select(
        *FACETS,
        "pick_count",
        (total > 0).alias("has_rows"),
        total.alias("total_products"),
        "avg_calories",
        "avg_sugars",
        round_half_even(percent(F.col("_yes"), F.col("total_products")), 2).alias("ultra_processed_pct"),
    )


def _count_sql(column: str, view: str) -> str:
    return f"SELECT {column}, count(*) AS product_count FROM ({view}) GROUP BY {column}"


def filtered_calorie_counts_sql(view: str) -> str:
    return _count_sql("calorie_category", view)


def filtered_sugar_counts_sql(view: str) -> str:
    return _count_sql("sugar_category", view)


def has_rows_sql(view: str) -> str:
    return f"SELECT count(*) > 0 AS has_rows FROM ({view})"


def calories_vs_sugars_sql(view: str) -> str:
    return (
        f"SELECT energy_kcal_value, sugars_value FROM ({view}) "
        "WHERE energy_kcal_value IS NOT NULL AND sugars_value IS NOT NULL"
    )


def crosstab_sql(view: str) -> str:
    return (
        "SELECT calorie_category, count(*) FILTER (WHERE is_ultra_processed = 'No') AS no_count, "
        f"count(*) FILTER (WHERE is_ultra_processed = 'Yes') AS yes_count FROM ({view}) GROUP BY calorie_category"
    )


KPIS_PER_FILTER_PICK_SQL = (
    "SELECT t.brand, t.calorie_category, t.sugar_category, t.pick_count, count(v.brand) > 0 AS has_rows, "
    f"count(v.brand) AS total_products, {rounded_mean_sql('v.energy_kcal_value')} AS avg_calories, "
    f"{rounded_mean_sql('v.sugars_value')} AS avg_sugars, "
    "round_even(100.0 * count(*) FILTER (WHERE v.is_ultra_processed = 'Yes') / nullif(count(v.brand), 0) * 100, 0) "
    "/ 100 AS ultra_processed_pct FROM (SELECT brand, calorie_category, sugar_category, count(*) AS pick_count "
    "FROM filter_picks GROUP BY ALL) t LEFT JOIN (" + NORMALIZED_VIEW_SQL + ") v ON (t.brand = 'All' OR "
    "v.brand = t.brand) AND (t.calorie_category = 'All' OR v.calorie_category = t.calorie_category) AND "
    "(t.sugar_category = 'All' OR v.sugar_category = t.sugar_category) "
    "GROUP BY t.brand, t.calorie_category, t.sugar_category, t.pick_count"
)
