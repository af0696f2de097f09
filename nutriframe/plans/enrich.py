"""The cleaning and enrichment pipeline from raw product rows to the enriched product set.

Steps, in an order that is part of the result:

1. keep the first arrival of every product code (null codes are dropped);
2. turn the 13 nutrient texts into numbers (anything else becomes null);
3. drop rows whose code, name or brand is null, so a code whose first copy
   has no name disappears even when a later copy is complete;
4. fill each nutrient's nulls with its exact median over the remaining rows;
5. reduce the brand list to its first brand, stripped and lower-cased;
6. add the four health metrics.

Steps 1-3 end in a checkpoint: the medians read the surviving rows several
times, and the checkpoint also keeps them hash-partitioned by product code, so
joins of the catalogue tables on the code need no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutriframe import schema
from nutriframe.config import materialize
from nutriframe.operators.cleaning import (
    coerce_nutrients,
    drop_incomplete,
    impute_group_medians,
    impute_medians,
    normalize_brands,
)
from nutriframe.operators.dedup import first_arrivals
from nutriframe.operators.features import add_health_metrics


def feed_to_raw(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project the feed to the raw product layout: arrival order, identity, brand list, 13 nutrient texts."""
    return rows.select(
        *extra,
        "ingest_seq",
        "product_code",
        "product_name",
        F.col("brands").alias("brand"),
        *schema.NUTRIENTS,
    )


def complete_first_arrivals(
    raw: DataFrame, keys: Sequence[str] = ("product_code",), order: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Steps 1-3: first arrival per key, nutrients as numbers, incomplete rows dropped (no imputation)."""
    firsts = first_arrivals(raw, list(keys), order)
    text_nutrients = [c for c in schema.NUTRIENTS if isinstance(raw.schema[c].dataType, T.StringType)]
    typed = coerce_nutrients(firsts, text_nutrients).withColumns(
        {c: F.col(c).cast("double") for c in schema.NUTRIENTS}
    )
    return drop_incomplete(typed, schema.IDENTITY)


def clean(
    raw: DataFrame,
    keys: Sequence[str] = ("product_code",),
    order: Sequence[str] = ("ingest_seq",),
    group_cols: Sequence[str] = (),
    filled: str | None = None,
) -> DataFrame:
    """Steps 1-5 on a raw product frame.

    ``group_cols`` (for example ``("category",)``) cleans every group on its
    own: the first arrival is taken per group and code, and medians are per group.
    ``filled`` names an extra column that lists the nutrients filled by step 4.
    """
    group_cols = list(group_cols)
    complete = complete_first_arrivals(raw, group_cols + [k for k in keys if k not in group_cols], order)
    kept = [*group_cols, *schema.CLEAN_COLUMNS]
    if filled:
        missing = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in schema.NUTRIENTS]))
        complete = complete.withColumn(filled, missing)
        kept.append(filled)
    complete = materialize(complete.select(kept))
    if group_cols:
        imputed = impute_group_medians(complete, schema.NUTRIENTS, group_cols)
    else:
        imputed = impute_medians(complete, schema.NUTRIENTS)
    return normalize_brands(imputed).select(kept)


def clean_products(rows: DataFrame) -> DataFrame:
    """The cleaned product set of a feed: one row per kept code, 13 imputed nutrients, normalised brand."""
    return clean(feed_to_raw(rows))


def enrich(clean_frame: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Step 6: add the four health metrics to a cleaned frame."""
    return add_health_metrics(clean_frame).select(*group_cols, *schema.ENRICHED_COLUMNS)


def enrich_products(rows: DataFrame) -> DataFrame:
    """The enriched product set of a feed: cleaned products plus the four health metrics."""
    return enrich(clean_products(rows))


# Reference SQL (DuckDB) of the same pipeline over a view ``product_rows``. It states
# what clean_products and enrich_products return and is used to test them.
_NUMBER_SQL = (
    "CASE WHEN isfinite(TRY_CAST(regexp_extract({c}, "
    "'^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1) AS DOUBLE)) "
    "THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1) "
    "AS DOUBLE) END"
)
_EDGE_SPACE_SQL = "'^[\\s\\pZ\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+|[\\s\\pZ\\x{0b}\\x{1c}-\\x{1f}\\x{85}]+$'"


def number_sql(column: str) -> str:
    """Reference SQL (DuckDB) of the number rule: the double value of ``column``'s text, or NULL."""
    return _NUMBER_SQL.format(c=column)


def normalized_brand_sql(column: str) -> str:
    """Reference SQL (DuckDB) of the brand rule: first listed brand, stripped of white space, lower case."""
    return f"lower(regexp_replace(split_part({column}, ',', 1), {_EDGE_SPACE_SQL}, '', 'g'))"


def _median_sql(c: str, group_cols: Sequence[str]) -> str:
    part = f"PARTITION BY {', '.join(group_cols)} " if group_cols else ""
    keys = "".join(f"{g}, " for g in group_cols)
    return (
        f"SELECT {keys}avg(v) AS {c} FROM (SELECT {keys}{c} AS v, row_number() OVER ({part}ORDER BY {c}) AS r, "
        f"count(*) OVER ({part[:-1] if part else ''}) AS n FROM complete WHERE {c} IS NOT NULL) "
        f"WHERE r IN ((n + 1) // 2, (n + 2) // 2) GROUP BY ALL"
    )


def clean_ctes_sql(
    source: str = "product_rows",
    order_by: str = "ingest_seq",
    group_cols: Sequence[str] = (),
    numbers_are_text: bool = True,
) -> str:
    """Reference SQL (DuckDB) CTEs of steps 1-6 over ``source`` (columns product_code, product_name,
    brands and the 13 nutrients), defining clean_products, enriched_products and the three tables."""
    g = list(group_cols)
    keys = "".join(f"{c}, " for c in g)
    part = ", ".join(g + ["product_code"])
    parse = (lambda c: _NUMBER_SQL.format(c=c)) if numbers_are_text else (lambda c: f"CAST({c} AS DOUBLE)")
    if g:
        groups = f"groups AS (SELECT DISTINCT {', '.join(g)} FROM complete)"
        medians = groups + ",\n" + "medians AS (SELECT * FROM groups " + " ".join(
            f"LEFT JOIN ({_median_sql(c, g)}) USING ({', '.join(g)})" for c in schema.NUTRIENTS
        ) + ")"
        join = f"complete c LEFT JOIN medians m USING ({', '.join(g)})"
    else:
        medians = "medians AS (SELECT " + ", ".join(
            f"(SELECT {c} FROM ({_median_sql(c, g)})) AS {c}" for c in schema.NUTRIENTS
        ) + ")"
        join = "complete c, medians m"
    return (
        f"firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order_by}) AS rn "
        f"FROM {source} WHERE product_code IS NOT NULL) WHERE rn = 1),\n"
        f"typed AS (SELECT {keys}product_code, product_name, brands, "
        + ", ".join(f"{parse(c)} AS {c}" for c in schema.NUTRIENTS)
        + " FROM firsts),\n"
        "complete AS (SELECT * FROM typed WHERE product_name IS NOT NULL AND brands IS NOT NULL),\n"
        + medians + ",\n"
        f"clean_products AS (SELECT {''.join(f'c.{k}, ' for k in g)}c.product_code, c.product_name, "
        f"lower(regexp_replace(split_part(c.brands, ',', 1), {_EDGE_SPACE_SQL}, '', 'g')) AS brand, "
        + ", ".join(f"coalesce(c.{n}, m.{n}) AS {n}" for n in schema.NUTRIENTS)
        + f" FROM {join}),\n"
        "enriched_products AS (SELECT *, "
        "CASE WHEN carbohydrates_value > 0 THEN sugars_value / carbohydrates_value ELSE 0.0 END AS sugar_to_carb_ratio, "
        "CASE WHEN energy_kcal_value <= 300 THEN 'Low' WHEN energy_kcal_value <= 500 THEN 'Moderate' "
        "WHEN energy_kcal_value > 500 THEN 'High' END AS calorie_category, "
        "CASE WHEN sugars_value <= 20 THEN 'Low Sugar' WHEN sugars_value <= 40 THEN 'Moderate Sugar' "
        "WHEN sugars_value > 40 THEN 'High Sugar' END AS sugar_category, "
        "CASE WHEN nova_group = 4 THEN 'Yes' ELSE 'No' END AS is_ultra_processed FROM clean_products),\n"
        f"product_info AS (SELECT {keys}product_code, product_name, brand FROM enriched_products),\n"
        f"nutrient_info AS (SELECT {keys}product_code, " + ", ".join(schema.NUTRIENTS) + " FROM enriched_products),\n"
        f"derived_metrics AS (SELECT {keys}product_code, " + ", ".join(schema.METRICS) + " FROM enriched_products)"
    )


CLEAN_PRODUCTS_CTES_SQL = clean_ctes_sql()
CLEAN_PRODUCTS_SQL = "SELECT * FROM clean_products"
ENRICHED_PRODUCTS_SQL = "SELECT * FROM enriched_products"


def with_catalogue_ctes(body_sql: str) -> str:
    """Prefix a query over clean_products, enriched_products, product_info, nutrient_info or
    derived_metrics with the reference pipeline, so it runs over a ``product_rows`` view."""
    body = body_sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {CLEAN_PRODUCTS_CTES_SQL},\n{body[5:]}"
    return f"WITH {CLEAN_PRODUCTS_CTES_SQL}\n{body}"
