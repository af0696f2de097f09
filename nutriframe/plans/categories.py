"""The catalogue built separately for every fetched category, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.plans.enrich import clean, clean_ctes_sql, enrich, feed_to_raw
from nutriframe.sources.tables import write_tables


def enriched_per_category(rows: DataFrame) -> DataFrame:
    """enrich_products applied to each category's rows on its own, as one job.

    First arrivals are taken per (category, code) and medians per category,
    so a code delivered under two categories appears once in each. The
    per-category medians come from one exact selection over all categories
    together (one target per category, nutrient and middle rank).
    """
    raw = feed_to_raw(rows, extra=("category",))
    return enrich(clean(raw, keys=("product_code",), group_cols=("category",)), group_cols=("category",))


def build_tables_per_category(rows: DataFrame, root: str) -> DataFrame:
    """Write the three catalogue tables partitioned by category and return the enriched rows."""
    enriched = enriched_per_category(rows)
    write_tables(enriched, root, partition_by=("category",))
    return enriched


def category_band_distribution(per_category: DataFrame) -> DataFrame:
    """Products per (category, calorie band) of the per-category build; a null band is its own row."""
    return per_category.groupBy("category", "calorie_category").agg(F.count(F.lit(1)).alias("product_count"))


def per_category_sql(body: str) -> str:
    """Reference SQL (DuckDB) over ``product_rows`` with the per-category pipeline as CTEs."""
    return f"WITH {clean_ctes_sql(group_cols=('category',))}\n{body}"


ENRICHED_PER_CATEGORY_SQL = per_category_sql("SELECT * FROM enriched_products")
CATEGORY_BAND_DISTRIBUTION_SQL = per_category_sql(
    "SELECT category, calorie_category, count(*) AS product_count FROM enriched_products GROUP BY ALL"
)
