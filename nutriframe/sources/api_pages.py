"""Landed responses of the paged product search API: usability, quarantine reasons and flattening.

A body is parsed once, with a fixed envelope schema whose ``products`` field
is a VARIANT: one parse validates the document, keeps the product list in a
binary form, and lets each product field be read with its JSON type. The
type matters: a code, name or brand list is only taken when it is a JSON
string, and a nutrient is a JSON number, or a string that follows the number
rule. Malformed bodies land in the corrupt-record column instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import parse_number

# Fast path: the product list as structs. Identity fields stay VARIANT so a non-string JSON value can be
# told apart from a string; the nutrient bag is read as text, JSON numbers included.
PRODUCT_FIELDS = "code: variant, product_name: variant, brands: variant, nutriments: map<string, string>"
LISTING_SCHEMA = f"all array<struct<products: array<struct<{PRODUCT_FIELDS}>>>>, end bigint, _corrupt_record string"
# Slow path, for bodies the fast path cannot type (for example a list element that is not an object).
ENVELOPE_SCHEMA = "all array<struct<products: variant>>, end bigint, _corrupt_record string"
_STRICT = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Quarantine reasons, in the order they are tested.
REASON_STATUS = "status"
REASON_UNPARSABLE = "unparsable"
REASON_NO_PRODUCTS = "no_products"


def _spread(pages: DataFrame) -> DataFrame:
    """Landings spread over at least the cluster's default parallelism before their bodies are parsed.

    Parsing costs follow body bytes, not rows, and a table of few large,
    well-compressed bodies can be a single split, which would parse every
    body in one task. Such an input is hash-partitioned on the unique
    landing_id (deterministic when a task is retried); an input that already
    has enough splits, as any large one does, is left as it is.
    """
    if pages.isStreaming:
        return pages
    want = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= want:
        return pages
    return pages.repartition(want, "landing_id")


def _parse(layout: str) -> Column:
    """The body as the first of two list elements, with its length behind the list.

    The parser stops behind a complete document, so text after an object would
    go unnoticed. Here it breaks the list, or the count or the length is off.
    """
    wrapped = F.concat(F.lit('{"all":['), "body", F.lit(',{}],"end":'), F.length("body"), F.lit("}"))
    return F.from_json(wrapped, layout, _STRICT)


def _complete(parsed: Column) -> Column:
    whole = parsed["_corrupt_record"].isNull() & (F.size(parsed["all"]) == 2) & (parsed["end"] == F.length("body"))
    return F.coalesce(whole & parsed["all"][0].isNotNull(), F.lit(False))


def _products(parsed: Column) -> Column:
    return parsed["all"][0]["products"]


def _parsed(pages: DataFrame) -> DataFrame:
    """Add ``_fast`` (struct-layout parse), ``_fast_ok`` and, only where that layout failed, ``_slow``."""
    pages = _spread(pages)
    fast = pages.withColumn("_fast", _parse(LISTING_SCHEMA))
    fast = fast.withColumn("_fast_ok", _complete(F.col("_fast")))
    retry = (F.col("status") == 200) & ~F.col("_fast_ok") & F.col("_fast").isNotNull()
    return fast.withColumn("_slow", F.when(retry, _parse(ENVELOPE_SCHEMA)))


def _slow_list(slow: Column) -> Column:
    return F.when(_complete(slow), F.try_variant_get(_products(slow), "$", "array<variant>"))


def with_products(pages: DataFrame) -> DataFrame:
    """Add ``n_products`` (length of the product list, null when unusable) and ``reason``.

    ``reason`` is null for a usable landing, else 'status' (status is not
    200), 'unparsable' (the body is not a complete JSON object) or
    'no_products' (products missing, null or not a list).

    Bodies are parsed once with the struct layout. Only bodies that layout
    rejects are parsed again with a VARIANT envelope, which decides between
    'unparsable' and 'no_products' and can still read odd product lists.
    """
    parsed = _parsed(pages)
    n = F.size(_products(F.col("_fast")))
    n = F.when(F.col("_fast_ok"), n).otherwise(F.size(_slow_list(F.col("_slow"))))
    return (
        parsed.withColumn("reason", _reason())
        .withColumn("n_products", F.when(F.col("reason").isNull(), n))
        .drop("_fast", "_fast_ok", "_slow")
    )


def _reason() -> Column:
    """Why a parsed landing yields no products, null when it does."""
    listed = F.when(F.col("_fast_ok"), _products(F.col("_fast")).isNotNull()).otherwise(
        _slow_list(F.col("_slow")).isNotNull()
    )
    return (
        F.when(F.col("status") != 200, F.lit(REASON_STATUS))
        .when(~F.col("_fast_ok") & ~_complete(F.col("_slow")), F.lit(REASON_UNPARSABLE))
        .when(~listed, F.lit(REASON_NO_PRODUCTS))
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """One row per unusable landing: landing_id, run_id, page, status and the reason.

    The rows are emitted by a generator of zero or one reason per landing,
    not by a filter: a filter on the reason would be pushed below the
    projection that parses the body, and every body would be parsed twice.
    """
    reasons = F.array_compact(F.array(F.col("reason")))
    return with_products(pages).select(
        "landing_id", "run_id", "page", "status", F.explode(reasons).alias("reason")
    )


def _json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _variant_number(element: Column, path: str) -> Column:
    return parse_number(F.try_variant_get(element, path, "string"))


_FLAT_NAMES = ("product_code", "product_name", "brands") + schema.NUTRIENTS


def _fast_fields(e: Column) -> list[Column]:
    """Code, name, brands and the 13 nutrients of a struct-layout element, in the order of ``_FLAT_NAMES``."""
    bag = e["nutriments"]
    return [
        _json_string(e["code"]),
        _json_string(e["product_name"]),
        _json_string(e["brands"]),
        *[parse_number(bag[key]) for key in schema.NUTRIENT_JSON_KEYS],
    ]


def _slow_fields(e: Column) -> list[Column]:
    """The same fields read from a VARIANT element."""
    return [
        _json_string(F.try_variant_get(e, "$.code", "variant")),
        _json_string(F.try_variant_get(e, "$.product_name", "variant")),
        _json_string(F.try_variant_get(e, "$.brands", "variant")),
        *[_variant_number(e, f"$.nutriments['{key}']") for key in schema.NUTRIENT_JSON_KEYS],
    ]


def flatten_products(pages: DataFrame, keep: tuple[str, ...] = ("landing_id",)) -> DataFrame:
    """One row per product element of every usable landing, nothing removed.

    Columns: ``keep`` (landing columns to carry), position (0-based index in
    the list), product_code, product_name, brands (JSON strings as decoded,
    else null) and the 13 nutrients as doubles (JSON number, or string by the
    number rule, else null; other nutrient keys are ignored).

    Each landing contributes either its struct-layout list or, where that
    layout failed, its VARIANT list; the elements of both are wrapped into
    one struct type so a single generator explodes them. Every body is
    therefore parsed once, and no filter on a parsed column exists that the
    optimizer could push below the spread of the landings into the scan.
    """
    return _flatten(_parsed(pages.where(F.col("status") == 200)), keep, F.lit(None).cast("string")).drop("reason")


def products_and_rejects(pages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The rows of ``flatten_products`` and one row with a ``reason`` per unusable landing, from one parse of the bodies.

    Save the result before splitting it by ``reason``: a filter would be pushed
    down to the landings and parse them again.
    """
    parsed = _parsed(pages).withColumn("reason", _reason())
    return _flatten(parsed, keep, F.col("reason"))


def _flatten(parsed: DataFrame, keep: tuple[str, ...], reason: Column) -> DataFrame:
    fast_type = f"struct<{PRODUCT_FIELDS}>"

    def wrap_fast(e: Column) -> Column:
        return F.struct(e.alias("f"), F.lit(None).cast("variant").alias("s"))

    def wrap_slow(e: Column) -> Column:
        return F.struct(F.lit(None).cast(fast_type).alias("f"), e.alias("s"))

    items = F.when(F.col("_fast_ok"), F.transform(_products(F.col("_fast")), wrap_fast)).otherwise(
        F.transform(_slow_list(F.col("_slow")), wrap_slow)
    )
    nothing = F.array(F.struct(F.lit(None).cast(fast_type).alias("f"), F.lit(None).cast("variant").alias("s")))
    items = F.when(reason.isNotNull(), nothing).otherwise(items)
    exploded = parsed.select(*keep, "_fast_ok", reason.alias("reason"), F.posexplode(items).alias("position", "_item"))
    fast, slow = _fast_fields(F.col("_item.f")), _slow_fields(F.col("_item.s"))
    return exploded.select(
        *keep,
        "reason",
        F.col("position").cast("int").alias("position"),
        *[F.when(F.col("_fast_ok"), a).otherwise(b).alias(name) for a, b, name in zip(fast, slow, _FLAT_NAMES)],
    )


# Reference SQL (DuckDB) over a view ``api_pages``: usable landings, quarantine and flattened products.
USABLE_SQL = (
    "status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
    "AND coalesce(json_type(body, '$.products') = 'ARRAY', false) ELSE false END"
)

QUARANTINE_SQL = (
    "SELECT landing_id, run_id, page, status, CASE WHEN status <> 200 THEN 'status' "
    "WHEN NOT json_valid(body) THEN 'unparsable' WHEN json_type(body) <> 'OBJECT' THEN 'unparsable' "
    "WHEN json_type(body, '$.products') IS DISTINCT FROM 'ARRAY' THEN 'no_products' END AS reason "
    "FROM api_pages WHERE reason IS NOT NULL"
)


def _sql_string(path: str) -> str:
    return f"CASE WHEN json_type(e, '{path}') = 'VARCHAR' THEN json_extract_string(e, '{path}') END"


def _sql_number(path: str) -> str:
    text = f"json_extract_string(e, '{path}')"
    rule = (
        f"CASE WHEN isfinite(TRY_CAST(regexp_extract({text}, "
        "'^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1) AS DOUBLE)) "
        f"THEN TRY_CAST(regexp_extract({text}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1) "
        "AS DOUBLE) END"
    )
    number = f"CASE WHEN isfinite(CAST(json_extract(e, '{path}') AS DOUBLE)) THEN CAST(json_extract(e, '{path}') AS DOUBLE) END"
    return (
        f"CASE WHEN json_type(e, '{path}') = 'VARCHAR' THEN {rule} "
        f"WHEN json_type(e, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN {number} END"
    )


def flattened_products_sql(extra: str = "") -> str:
    """Reference SQL of ``flatten_products``; ``extra`` adds landing columns (for example 'fetched_at, ')."""
    nutrients = ", ".join(
        f"{_sql_number(f'$.nutriments.\"{key}\"')} AS {name}"
        for key, name in zip(schema.NUTRIENT_JSON_KEYS, schema.NUTRIENTS)
    )
    return (
        f"SELECT landing_id, {extra}CAST(position AS INTEGER) AS position, {_sql_string('$.code')} AS product_code, "
        f"{_sql_string('$.product_name')} AS product_name, {_sql_string('$.brands')} AS brands, {nutrients} "
        f"FROM (SELECT landing_id, {extra}position, json_extract(body, '$.products[' || position || ']') AS e "
        f"FROM (SELECT landing_id, {extra}body, unnest(range(CAST(json_array_length(body, '$.products') AS BIGINT))) AS position "
        f"FROM api_pages WHERE {USABLE_SQL}))"
    )


INGESTED_PRODUCTS_SQL = flattened_products_sql()
