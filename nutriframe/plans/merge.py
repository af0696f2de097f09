"""One complete record per barcode, put together from every source that delivered it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import normalize_brand, strip_unicode_space
from nutriframe.operators.cleaning import coerce_nutrients
from nutriframe.plans.enrich import number_sql
from nutriframe.sources.api_pages import flatten_products, flattened_products_sql

FIELDS = ("product_name", "brands", *schema.NUTRIENTS)
# Later ones give way at equal times.
SOURCES = ("feed", "api", "label")


def _deliveries(rows: DataFrame, source: str, at: str, number: str, position: str = "0") -> DataFrame:
    """A source's rows in one layout; ``rank`` orders deliveries from oldest to latest."""
    rank = F.struct(
        F.col(at).alias("at"),
        F.lit(-SOURCES.index(source)).alias("source"),
        F.col(number).alias("number"),
        F.expr(position).cast("long").alias("position"),
    )
    missing = {f: F.lit(None).cast("string" if f in FIELDS[:2] else "double") for f in FIELDS if f not in rows.columns}
    return (
        rows.where("product_code IS NOT NULL")
        .withColumns(missing)
        .select("product_code", F.lit(source).alias("source"), rank.alias("rank"), *FIELDS)
    )


def _latest(field: str) -> Column:
    """Aggregate: the latest value of a field that isn't missing."""
    value = F.col(field)
    known = strip_unicode_space(value) != "" if field in FIELDS[:2] else value.isNotNull()
    return F.max_by(value, F.when(known, F.col("rank")))


def merge_product_sources(feed: DataFrame, pages: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per product code with each field's latest known value over feed rows, API products and label entries.

    Fields are chosen independently of each other, so a copy that lacks a value
    never hides an older one that has it. Nothing is guessed: a nutrient that no
    source holds stays null. Names and brands count as missing when they are
    blank. Codes for which no source gives a name or a brand are left out. At
    equal times feed rows come before API products and these before labels;
    within a source the later number wins. ``feed_rows``, ``api_rows`` and
    ``label_rows`` count a code's deliveries.

    All fields come from one aggregation that combines rows before they are
    shuffled, so a code with very many deliveries costs one row per task.
    """
    delivered = (
        _deliveries(coerce_nutrients(feed), "feed", "fetched_at", "ingest_seq")
        .unionByName(_deliveries(flatten_products(pages, ("landing_id", "fetched_at")), "api", "fetched_at", "landing_id", "position"))
        .unionByName(_deliveries(labels, "label", "entered_at", "entry_id"))
    )
    merged = delivered.groupBy("product_code").agg(
        *[_latest(f).alias(f) for f in FIELDS],
        *[F.count_if(F.col("source") == s).alias(f"{s}_rows") for s in SOURCES],
    )
    return merged.where("product_name IS NOT NULL AND brands IS NOT NULL").select(
        "product_code",
        "product_name",
        normalize_brand(F.col("brands")).alias("brand"),
        *schema.NUTRIENTS,
        *[f"{s}_rows" for s in SOURCES],
    )


def merged_products_sql() -> str:
    """Reference SQL (DuckDB) over the views product_rows, api_pages and label_entries."""
    numbers = ", ".join(f"{number_sql(n)} AS {n}" for n in schema.NUTRIENTS)
    nothing = ", ".join(f"CAST(NULL AS DOUBLE) AS {n}" for n in schema.NUTRIENTS)
    api = flattened_products_sql("fetched_at, ")
    space = "'[\\s\\pZ\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+'"
    known = {f: f"regexp_replace({f}, {space}, '', 'g') <> ''" for f in FIELDS[:2]}
    latest = ", ".join(
        f"first({f} ORDER BY delivered_at DESC, source, number DESC, position DESC) FILTER (WHERE {known.get(f, f'{f} IS NOT NULL')}) AS {f}"
        for f in FIELDS
    )
    return f"""
WITH delivered AS (
    SELECT product_code, 0 AS source, fetched_at AS delivered_at, ingest_seq AS number, 0 AS position, product_name, brands, {numbers}
    FROM product_rows
    UNION ALL
    SELECT product_code, 1, fetched_at, landing_id, position, product_name, brands, {", ".join(schema.NUTRIENTS)} FROM ({api})
    UNION ALL
    SELECT product_code, 2, entered_at, entry_id, 0, NULL, brands, {nothing} FROM label_entries
), merged AS (
    SELECT product_code, {latest}, count(*) FILTER (WHERE source = 0) AS feed_rows,
           count(*) FILTER (WHERE source = 1) AS api_rows, count(*) FILTER (WHERE source = 2) AS label_rows
    FROM delivered WHERE product_code IS NOT NULL GROUP BY product_code
)
SELECT product_code, product_name,
       lower(regexp_replace(split_part(brands, ',', 1), '^' || {space} || '|' || {space} || '$', '', 'g')) AS brand,
       {", ".join(schema.NUTRIENTS)}, feed_rows, api_rows, label_rows
FROM merged WHERE product_name IS NOT NULL AND brands IS NOT NULL
"""
