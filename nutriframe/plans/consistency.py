"""Consistency checks of the delivered catalogue data, for tuning the cleaning rules.

* ``nutrient_outliers``: kept products whose delivered nutrients break a
  physical limit (a part larger than its whole, more than 100 g in 100 g,
  energy beyond pure fat, energy far from what the macronutrients give).
* ``brand_spelling_variants``: delivered brand spellings that the brand rule
  folds into one catalogue brand.
* ``category_overlap``: codes delivered under several categories, and whether
  the first version seen in each category differs after cleaning.
* ``page_products_vs_feed``: codes a category's landed API pages list that
  its feed rows lack, and the reverse.

Each check is a projection or at most two partially aggregated shuffles, so a brand
or code holding a large share of all rows costs one row per task in an
exchange, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import normalize_brand, parse_number, primary_brand
from nutriframe.plans.enrich import complete_first_arrivals, feed_to_raw, normalized_brand_sql, number_sql
from nutriframe.sources.api_pages import flatten_products, flattened_products_sql

# Nutrients given in grams per 100 g: each lies between 0 and 100.
MASS_NUTRIENTS = (
    "carbohydrates_value",
    "sugars_value",
    "fat_value",
    "saturated_fat_value",
    "proteins_value",
    "fiber_value",
    "salt_value",
    "sodium_value",
)
# A part can not exceed its whole: (part, whole).
PART_OF = (
    ("sugars_value", "carbohydrates_value"),
    ("saturated_fat_value", "fat_value"),
    ("sodium_value", "salt_value"),
)
# Components whose grams per 100 g together can not exceed 100.
MASS_COMPONENTS = ("carbohydrates_value", "fat_value", "proteins_value", "fiber_value", "salt_value")
# Energy per 100 g can not exceed that of pure fat: 900 kcal, 3766 kJ.
ENERGY_MAX = (("energy_kcal_value", 900.0), ("energy_kj_value", 3766.0))
# kJ per kcal, and the largest relative gap between the two energy figures.
KJ_PER_KCAL = 4.184
KJ_TOLERANCE = 0.1
# kcal per gram of carbohydrate, protein, fat and fibre (food-label conversion factors).
KCAL_PER_GRAM = (("carbohydrates_value", 4.0), ("proteins_value", 4.0), ("fat_value", 9.0), ("fiber_value", 2.0))
# Largest gap between delivered kcal and the macronutrient estimate: 50 kcal or a quarter of the estimate.
MACRO_TOLERANCE_KCAL = 50.0
MACRO_TOLERANCE_SHARE = 0.25
# NOVA groups are 1 to 4; the French nutrition score runs from -15 to 40; both are whole numbers.
NOVA_RANGE = (1.0, 4.0)
SCORE_RANGE = (-15.0, 40.0)

OUTLIER_COLUMNS = ("product_code", "rule", "nutrient", "observed", "bound")


def _finding(cond: Column, rule: str, nutrient: str, observed: Column, bound: Column | float | None) -> Column:
    bound_col = bound if isinstance(bound, Column) else F.lit(bound)
    return F.when(
        cond,
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(nutrient).alias("nutrient"),
            observed.cast("double").alias("observed"),
            bound_col.cast("double").alias("bound"),
        ),
    )


def _macro_estimate() -> Column:
    terms = [F.col(c) * factor for c, factor in KCAL_PER_GRAM[:3]]
    fiber, factor = KCAL_PER_GRAM[3]
    terms.append(F.coalesce(F.col(fiber), F.lit(0.0)) * factor)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def outlier_findings() -> list[Column]:
    """One optional finding per rule and nutrient, as columns over a frame of kept products."""
    c = F.col
    found = []
    for n in MASS_NUTRIENTS:
        found.append(_finding(c(n) < 0, "negative", n, c(n), 0.0))
        found.append(_finding(c(n) > 100, "above_100g", n, c(n), 100.0))
    for n, limit in ENERGY_MAX:
        found.append(_finding(c(n) < 0, "negative", n, c(n), 0.0))
        found.append(_finding(c(n) > limit, "above_energy_of_fat", n, c(n), limit))
    for part, whole in PART_OF:
        found.append(_finding(c(part) > c(whole), "part_above_whole", part, c(part), c(whole)))
    known = F.filter(F.array(*[c(n) for n in MASS_COMPONENTS]), lambda v: v.isNotNull())
    mass = F.aggregate(known, F.lit(0.0), lambda acc, v: acc + v)
    found.append(_finding((F.size(known) >= 2) & (mass > 100), "components_above_100g", "components", mass, 100.0))
    kcal, kj = c("energy_kcal_value"), c("energy_kj_value")
    expected_kj = kcal * KJ_PER_KCAL
    found.append(
        _finding(
            (kcal > 0) & (kj > 0) & (F.abs(kj - expected_kj) > expected_kj * KJ_TOLERANCE),
            "kj_kcal_mismatch",
            "energy_kj_value",
            kj,
            expected_kj,
        )
    )
    estimate = _macro_estimate()
    gap = F.greatest(F.lit(MACRO_TOLERANCE_KCAL), estimate * MACRO_TOLERANCE_SHARE)
    found.append(
        _finding(F.abs(kcal - estimate) > gap, "energy_far_from_macros", "energy_kcal_value", kcal, estimate)
    )
    for n, (lo, hi) in (("nova_group", NOVA_RANGE), ("nutrition_score_fr", SCORE_RANGE)):
        v = c(n)
        found.append(_finding((v < lo) | (v > hi) | (v != F.floor(v)), "out_of_range", n, v, None))
    return found


def nutrient_outliers(complete: DataFrame) -> DataFrame:
    """One row per kept product and broken rule, with the value seen and the limit it broke.

    ``complete`` holds the kept products before imputation (first arrival per
    code, nutrients as numbers, incomplete rows dropped), so only delivered
    values are checked: an imputed median never raises or hides a finding.
    ``bound`` is the limit or the value the observed figure is compared with
    (the whole for a part, the expected kJ, the macronutrient estimate), null
    for range rules. A per-row projection: no shuffle beyond the cleaning.
    """
    findings = F.filter(F.array(*outlier_findings()), lambda f: f.isNotNull())
    return complete.select("product_code", F.inline(findings)).select(*OUTLIER_COLUMNS)


def nutrient_outliers_of_feed(rows: DataFrame) -> DataFrame:
    """``nutrient_outliers`` over the kept products of a raw feed."""
    return nutrient_outliers(complete_first_arrivals(feed_to_raw(rows)))


def brand_spelling_variants(rows: DataFrame) -> DataFrame:
    """Delivered spellings of the first listed brand that fold into one catalogue brand.

    One row per (brand, spelling) for every brand with more than one
    spelling: ``spelling`` is the text before the first comma as delivered,
    ``brand`` the catalogue brand it becomes (white space stripped, lower
    case), ``row_count`` the feed rows with that spelling and
    ``spelling_count`` the spellings of the brand. The count per spelling is
    partially aggregated before its shuffle; the window then sees one row per
    spelling.
    """
    per_spelling = (
        rows.where(F.col("brands").isNotNull())
        .select(normalize_brand(F.col("brands")).alias("brand"), primary_brand(F.col("brands")).alias("spelling"))
        .groupBy("brand", "spelling")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("brand"))
    return (
        per_spelling.withColumn("spelling_count", spellings)
        .where(F.col("spelling_count") > 1)
        .select("brand", "spelling", "row_count", "spelling_count")
    )


def _delivered_version() -> Column:
    return F.struct("product_name", "brands", *schema.NUTRIENTS)


def _cleaned_version(version: Column) -> Column:
    return F.struct(
        version["product_name"].alias("product_name"),
        normalize_brand(version["brands"]).alias("brand"),
        *[parse_number(version[n].cast("string")).alias(n) for n in schema.NUTRIENTS],
    )


def category_overlap(rows: DataFrame) -> DataFrame:
    """Product codes delivered under more than one category.

    One row per code: the sorted ``categories``, their number, the feed rows
    under them, and ``versions_differ``: whether the first version of the
    code in each category (smallest ingest_seq), after the number and brand
    rules, differs between categories, which is when the per-category
    builds disagree with each other about the product. Rows without code or
    category are left out. The first pass is partially aggregated per (code,
    category); the second sees at most one row per category and code.
    """
    per_category = (
        rows.where(F.col("product_code").isNotNull() & F.col("category").isNotNull())
        .groupBy("product_code", "category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min_by(_delivered_version(), F.col("ingest_seq")).alias("first_delivered"),
        )
        # The rules run on the one winning row per code and category, not on every delivered row.
        .withColumn("first_version", _cleaned_version(F.col("first_delivered")))
    )
    return (
        per_category.groupBy("product_code")
        .agg(
            F.sort_array(F.collect_list("category")).alias("categories"),
            F.count(F.lit(1)).alias("category_count"),
            F.sum("rows").alias("row_count"),
            (F.count_distinct("first_version") > 1).alias("versions_differ"),
        )
        .where(F.col("category_count") > 1)
    )


def page_products_vs_feed(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Codes of a category seen in only one of the two sources: landed API pages or the feed.

    One row per (category, product_code) with ``seen_in`` ('pages' or 'feed')
    and ``row_count``, the product elements (on usable landings) or feed rows
    that carry the code. Codes and categories are compared as delivered;
    elements or rows without either are left out. Both sources are tagged and
    unioned into one partially aggregated group-by, so the comparison is a
    single exchange of at most one row per key and task, with no join.
    """
    listed = (
        flatten_products(pages, keep=("category",))
        .where(F.col("product_code").isNotNull() & F.col("category").isNotNull())
        .select("category", "product_code", F.lit(1).alias("in_pages"), F.lit(0).alias("in_feed"))
    )
    fed = rows.where(F.col("product_code").isNotNull() & F.col("category").isNotNull()).select(
        "category", "product_code", F.lit(0).alias("in_pages"), F.lit(1).alias("in_feed")
    )
    counts = (
        listed.unionByName(fed)
        .groupBy("category", "product_code")
        .agg(F.sum("in_pages").alias("page_rows"), F.sum("in_feed").alias("feed_rows"))
    )
    return counts.where((F.col("page_rows") == 0) | (F.col("feed_rows") == 0)).select(
        "category",
        "product_code",
        F.when(F.col("page_rows") > 0, F.lit("pages")).otherwise(F.lit("feed")).alias("seen_in"),
        (F.col("page_rows") + F.col("feed_rows")).alias("row_count"),
    )


# Reference SQL (DuckDB) over a view ``product_rows``; tests compare the checks with it.
BRAND_SPELLING_VARIANTS_SQL = f"""
SELECT brand, spelling, row_count, spelling_count FROM (
  SELECT brand, spelling, count(*) AS row_count, count(*) OVER (PARTITION BY brand) AS spelling_count
  FROM (SELECT {normalized_brand_sql('brands')} AS brand, split_part(brands, ',', 1) AS spelling
        FROM product_rows WHERE brands IS NOT NULL)
  GROUP BY brand, spelling)
WHERE spelling_count > 1
"""

_VERSION_SQL = (
    "struct_pack(product_name := product_name, brand := "
    + normalized_brand_sql("brands")
    + ", "
    + ", ".join(f"{n} := {number_sql(n)}" for n in schema.NUTRIENTS)
    + ")"
)

CATEGORY_OVERLAP_SQL = f"""
SELECT product_code, list(category ORDER BY category) AS categories, count(*) AS category_count,
       sum(n) AS row_count, count(DISTINCT first_version) > 1 AS versions_differ
FROM (SELECT product_code, category, count(*) AS n, arg_min({_VERSION_SQL}, ingest_seq) AS first_version
      FROM product_rows WHERE product_code IS NOT NULL AND category IS NOT NULL
      GROUP BY product_code, category)
GROUP BY product_code
HAVING count(*) > 1
"""


def _macro_estimate_sql() -> str:
    parts = [f"{c} * {factor}" for c, factor in KCAL_PER_GRAM[:3]]
    fiber, factor = KCAL_PER_GRAM[3]
    parts.append(f"coalesce({fiber}, 0.0) * {factor}")
    return "(" + " + ".join(parts) + ")"


def _nutrient_outliers_sql() -> str:
    def finding(cond: str, rule: str, nutrient: str, observed: str, bound: str) -> str:
        return (
            f"SELECT product_code, '{rule}' AS rule, '{nutrient}' AS nutrient, CAST({observed} AS DOUBLE) AS observed, "
            f"CAST({bound} AS DOUBLE) AS bound FROM complete WHERE {cond}"
        )

    parts = []
    for n in MASS_NUTRIENTS:
        parts.append(finding(f"{n} < 0", "negative", n, n, "0.0"))
        parts.append(finding(f"{n} > 100", "above_100g", n, n, "100.0"))
    for n, limit in ENERGY_MAX:
        parts.append(finding(f"{n} < 0", "negative", n, n, "0.0"))
        parts.append(finding(f"{n} > {limit}", "above_energy_of_fat", n, n, str(limit)))
    for part, whole in PART_OF:
        parts.append(finding(f"{part} > {whole}", "part_above_whole", part, part, whole))
    known = "list_filter([" + ", ".join(MASS_COMPONENTS) + "], lambda x: x IS NOT NULL)"
    mass = f"list_reduce(list_prepend(CAST(0 AS DOUBLE), {known}), lambda a, b: a + b)"
    parts.append(finding(f"len({known}) >= 2 AND {mass} > 100", "components_above_100g", "components", mass, "100.0"))
    expected_kj = f"(energy_kcal_value * {KJ_PER_KCAL})"
    parts.append(
        finding(
            f"energy_kcal_value > 0 AND energy_kj_value > 0 AND "
            f"abs(energy_kj_value - {expected_kj}) > {expected_kj} * {KJ_TOLERANCE}",
            "kj_kcal_mismatch",
            "energy_kj_value",
            "energy_kj_value",
            expected_kj,
        )
    )
    est = _macro_estimate_sql()
    parts.append(
        finding(
            f"abs(energy_kcal_value - {est}) > greatest({MACRO_TOLERANCE_KCAL}, {est} * {MACRO_TOLERANCE_SHARE})",
            "energy_far_from_macros",
            "energy_kcal_value",
            "energy_kcal_value",
            est,
        )
    )
    for n, (lo, hi) in (("nova_group", NOVA_RANGE), ("nutrition_score_fr", SCORE_RANGE)):
        parts.append(finding(f"{n} < {lo} OR {n} > {hi} OR {n} <> floor({n})", "out_of_range", n, n, "NULL"))
    return "\nUNION ALL\n".join(parts)


# Over the ``complete`` step of the reference cleaning SQL (kept products before imputation).
NUTRIENT_OUTLIERS_SQL = _nutrient_outliers_sql()


# Over views ``api_pages`` and ``product_rows``.
PAGE_PRODUCTS_VS_FEED_SQL = f"""
SELECT category, product_code, CASE WHEN page_rows > 0 THEN 'pages' ELSE 'feed' END AS seen_in,
       page_rows + feed_rows AS row_count
FROM (SELECT category, product_code, sum(in_pages) AS page_rows, sum(in_feed) AS feed_rows
      FROM (SELECT category, product_code, 1 AS in_pages, 0 AS in_feed FROM ({flattened_products_sql('category, ')})
            WHERE product_code IS NOT NULL AND category IS NOT NULL
            UNION ALL
            SELECT category, product_code, 0, 1 FROM product_rows
            WHERE product_code IS NOT NULL AND category IS NOT NULL)
      GROUP BY category, product_code)
WHERE page_rows = 0 OR feed_rows = 0
"""
