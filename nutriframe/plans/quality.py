"""Data-quality reports on the raw product feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.functions import parse_number
from nutriframe.operators.dedup import first_arrival_keys
from nutriframe.operators.prefix import prior_max

REASON_NULL_CODE = "null_code"
REASON_DUPLICATE = "duplicate"
REASON_MISSING_FIELD = "missing_field"


def clean_rejects(rows: DataFrame) -> DataFrame:
    """Every feed row that cleaning removes, with why: null_code, duplicate or missing_field.

    The first arrival of each code is found by a partially aggregated
    ``min(ingest_seq)`` per code and joined back on the unique ingest_seq, so
    neither step sends a frequent code to one task.
    """
    firsts = first_arrival_keys(rows).withColumn("_first", F.lit(True))
    tagged = rows.select("ingest_seq", "product_code", "product_name", "brands").join(firsts, "ingest_seq", "left")
    reason = (
        F.when(F.col("product_code").isNull(), F.lit(REASON_NULL_CODE))
        .when(F.col("_first").isNull(), F.lit(REASON_DUPLICATE))
        .when(F.col("product_name").isNull() | F.col("brands").isNull(), F.lit(REASON_MISSING_FIELD))
    )
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "ingest_seq", "product_code", "reason"
    )


CLEAN_REJECTS_SQL = (
    "SELECT ingest_seq, product_code, CASE WHEN product_code IS NULL THEN 'null_code' "
    "WHEN rn > 1 THEN 'duplicate' ELSE 'missing_field' END AS reason FROM (SELECT *, row_number() OVER "
    "(PARTITION BY product_code ORDER BY ingest_seq) AS rn FROM product_rows) "
    "WHERE product_code IS NULL OR rn > 1 OR product_name IS NULL OR brands IS NULL"
)


def raw_quality_profile(rows: DataFrame) -> DataFrame:
    """Per nutrient column: missing values, values that are numbers, and other (unusable) text."""
    aggs = []
    for c in schema.NUTRIENTS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(parse_number(F.col(c)).isNotNull()).alias(f"{c}__number"),
            F.count(F.col(c)).alias(f"{c}__present"),
        ]
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_count"),
            F.col(f"{c}__number").alias("number_count"),
            (F.col(f"{c}__present") - F.col(f"{c}__number")).alias("bad_count"),
        )
        for c in schema.NUTRIENTS
    ]
    return rows.agg(*aggs).select(F.inline(F.array(*cells)))


def duplicate_codes_report(rows: DataFrame) -> DataFrame:
    """Codes delivered more than once: copies, first and last ingest_seq, and distinct versions.

    A version is the combination of name, brand list and the 13 nutrient
    texts, compared as exact text with null as a value.
    """
    version = F.struct("product_name", "brands", *schema.NUTRIENTS)
    return (
        rows.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingest_seq").alias("first_ingest_seq"),
            F.max("ingest_seq").alias("last_ingest_seq"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


DUPLICATE_CODES_REPORT_SQL = (
    "SELECT product_code, count(*) AS copies, min(ingest_seq) AS first_ingest_seq, max(ingest_seq) AS last_ingest_seq, "
    "count(DISTINCT (product_name, brands, " + ", ".join(schema.NUTRIENTS) + ")) AS versions FROM product_rows "
    "WHERE product_code IS NOT NULL GROUP BY product_code HAVING count(*) > 1"
)


def late_arrivals_report(rows: DataFrame, lag_seconds: int = 2 * 3600) -> DataFrame:
    """Rows served more than ``lag_seconds`` before the latest fetch time of the rows that arrived earlier.

    prior_max is the largest fetched_at over rows with a smaller ingest_seq;
    delay_seconds the whole seconds from fetched_at to prior_max, rounded down.
    """
    with_prior = prior_max(rows.select("ingest_seq", "fetched_at"), "ingest_seq", "fetched_at")
    late = with_prior.where(F.unix_micros("fetched_at") < F.unix_micros("prior_max") - lag_seconds * 1_000_000)
    delay = F.floor((F.unix_micros("prior_max") - F.unix_micros("fetched_at")) / 1_000_000).cast("long")
    return late.select("ingest_seq", "fetched_at", "prior_max", delay.alias("delay_seconds"))


LATE_ARRIVALS_REPORT_SQL = (
    "SELECT ingest_seq, fetched_at, prior_max, CAST(floor((epoch_us(prior_max) - epoch_us(fetched_at)) / 1000000) "
    "AS BIGINT) AS delay_seconds FROM (SELECT ingest_seq, fetched_at, max(fetched_at) OVER (ORDER BY ingest_seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM product_rows) "
    "WHERE epoch_us(fetched_at) < epoch_us(prior_max) - 7200000000"
)


def raw_quality_profile_sql() -> str:
    """Reference SQL of ``raw_quality_profile`` over ``product_rows``."""
    rule = "'^\\s*[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\s*$'"
    parts = []
    for c in schema.NUTRIENTS:
        number = f"(regexp_matches({c}, {rule}) AND isfinite(TRY_CAST(trim({c}, ' \t\n\r\x0b\x0c') AS DOUBLE)))"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {number}) AS number_count, "
            f"count({c}) - count(*) FILTER (WHERE {number}) AS bad_count FROM product_rows"
        )
    return " UNION ALL ".join(parts)
