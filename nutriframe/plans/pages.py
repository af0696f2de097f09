"""Jobs over landed API responses: ingest, quarantine, the full batch build and run completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.config import materialize
from nutriframe.plans.enrich import clean, clean_ctes_sql, enrich
from nutriframe.sources.api_pages import (
    USABLE_SQL,
    flatten_products,
    flattened_products_sql,
    products_and_rejects,
    quarantine,
    with_products,
)
from nutriframe.sources.tables import write_tables

# Products arrive in this order: landing time of fetch, then landing, then list position.
ARRIVAL_ORDER = ("fetched_at", "landing_id", "position")


def ingest_api_pages(pages: DataFrame) -> DataFrame:
    """Raw product rows of every usable landing, one per list element, with the 13 nutrients as numbers."""
    return flatten_products(pages)


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Landings that yield no products, with the reason, for refetching."""
    return quarantine(pages)


LANDING = ("landing_id", "run_id", "page", "status")


def parsed_landings(pages: DataFrame) -> DataFrame:
    """The products of all landings, and a row with a reason per unusable one, saved so that bodies are parsed once."""
    return materialize(products_and_rejects(pages, (*LANDING, "fetched_at", "landed_at")))


def enriched_from_pages(parsed: DataFrame, filled: str | None = None) -> DataFrame:
    """The enriched product set of parsed landings; the first product in arrival order wins per code."""
    raw = parsed.where("reason IS NULL").withColumnRenamed("brands", "brand")
    cleaned = clean(raw, keys=("product_code",), order=ARRIVAL_ORDER, filled=filled)
    return enrich(cleaned, [filled] if filled else [])


def rejected_landings(parsed: DataFrame) -> DataFrame:
    """The unusable ones among parsed landings, with the reason."""
    return parsed.where("reason IS NOT NULL").select(*LANDING, "reason")


def build_product_tables(pages: DataFrame, root: str) -> DataFrame:
    """The whole batch job: landed responses to the three catalogue tables under ``root``.

    Writes product_info, nutrient_info and derived_metrics plus the
    quarantine of unusable landings as one new committed snapshot (the
    previous contents stay readable but are no longer current) and returns
    the enriched rows that were stored.
    """
    parsed = parsed_landings(pages)
    enriched = enriched_from_pages(parsed)
    write_tables(enriched, root, extra_tables={"quarantine": rejected_landings(parsed)})
    return enriched


def run_completeness(pages: DataFrame) -> DataFrame:
    """Per fetch run: highest page landed, usable, missing and repeated pages, and products on usable pages.

    Products are counted once per page (the usable landing with the smallest
    id), so a page that landed twice is not counted twice.
    """
    marked = with_products(pages).select(
        "run_id",
        "category",
        "page",
        "landing_id",
        F.col("reason").isNull().alias("usable"),
        "n_products",
    )
    per_page = marked.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max("usable").alias("usable"),
        F.min_by(F.when(F.col("usable"), F.col("n_products")), F.when(F.col("usable"), F.col("landing_id"))).alias(
            "n_products"
        ),
        F.min("category").alias("category"),
    )
    return per_page.groupBy("run_id").agg(
        F.min("category").alias("category"),
        F.max("page").alias("max_page"),
        F.count_if("usable").alias("usable_pages"),
        (F.max("page") - F.count_if("usable")).cast("long").alias("missing_pages"),
        (F.sum("landings") - F.count(F.lit(1))).alias("repeated_landings"),
        F.coalesce(F.sum(F.when(F.col("usable"), F.col("n_products"))), F.lit(0)).cast("long").alias("product_count"),
    )


# Reference SQL (DuckDB) over a view ``api_pages``.
def build_product_tables_sql() -> str:
    """The enriched rows of the batch build: flattened products, first in arrival order per code wins."""
    source = f"({flattened_products_sql('fetched_at, ')})"
    ctes = clean_ctes_sql(source=source, order_by="fetched_at, landing_id, position", numbers_are_text=False)
    return f"WITH {ctes}\nSELECT * FROM enriched_products"


RUN_COMPLETENESS_SQL = (
    "WITH marked AS (SELECT run_id, category, page, landing_id, (" + USABLE_SQL + ") "
    "AS usable FROM api_pages), counted AS (SELECT m.*, CASE WHEN usable THEN json_array_length(a.body, '$.products') "
    "END AS n FROM marked m JOIN api_pages a USING (landing_id)), per_page AS (SELECT run_id, page, count(*) AS "
    "landings, bool_or(usable) AS usable, arg_min(n, landing_id) FILTER (WHERE usable) AS n, min(category) AS category "
    "FROM counted GROUP BY run_id, page) SELECT run_id, min(category) AS category, max(page) AS max_page, "
    "count(*) FILTER (WHERE usable) AS usable_pages, max(page) - count(*) FILTER (WHERE usable) AS missing_pages, "
    "sum(landings) - count(*) AS repeated_landings, CAST(coalesce(sum(n) FILTER (WHERE usable), 0) AS BIGINT) "
    "AS product_count FROM per_page GROUP BY run_id"
)
