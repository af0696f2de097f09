"""Incremental refresh of the catalogue tables from later feed rows.

The stored tables must always equal a full rebuild over every row received
so far. Two facts shape the design:

* the first arrival of a code decides its row, so only a row that arrives
  with a smaller ingest_seq than the stored first row can change a code;
* medians are recomputed over all kept rows, so a new batch can change the
  imputed value of any earlier product.

The state is therefore the first raw row of every code seen so far, kept as
an append-only table under ``<root>/_first_rows``: a batch appends only the
rows that beat what is stored (new codes, or smaller ingest_seq), and the
current state is the first arrival per code over that table. Re-running a
batch appends nothing. After each batch the three tables are rebuilt from
the state and committed as a new snapshot, so readers switch atomically.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.plans.enrich import clean, enrich, feed_to_raw
from nutriframe.operators.dedup import first_arrivals
from nutriframe.sources.tables import read_tables, write_tables

RAW_COLUMNS = ("ingest_seq", "product_code", "product_name", "brand") + schema.NUTRIENTS


def _state(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        log = spark.read.parquet(f"{root}/_first_rows")
    except AnalysisException:
        return None
    return first_arrivals(log.select(*RAW_COLUMNS))


def merge_batch(batch_rows: DataFrame, root: str) -> DataFrame:
    """Merge one batch of feed rows into the tables under ``root``; returns the enriched rows now stored."""
    spark = batch_rows.sparkSession
    candidates = first_arrivals(feed_to_raw(batch_rows).select(*RAW_COLUMNS))
    state = _state(spark, root)
    if state is None:
        better = candidates
    else:
        stored = state.select("product_code", F.col("ingest_seq").alias("_stored_seq"))
        better = (
            candidates.join(stored, "product_code", "left")
            .where(F.col("_stored_seq").isNull() | (F.col("ingest_seq") < F.col("_stored_seq")))
            .select(*RAW_COLUMNS)
        )
    better.write.mode("append").parquet(f"{root}/_first_rows")
    state = _state(spark, root)
    enriched = enrich(clean(state))
    write_tables(enriched, root)
    return stored_enriched(spark, root)


def stored_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched rows of the current snapshot, rebuilt by joining the three tables on the code."""
    t = read_tables(spark, root)
    return t.p.join(t.n, "product_code").join(t.d, "product_code").select(*schema.ENRICHED_COLUMNS)


def split_by_arrival(rows: DataFrame, fractions: Iterable[float]) -> list[DataFrame]:
    """Split feed rows into consecutive ingest_seq ranges holding about the given fractions of rows.

    The bounds are approximate quantiles of ingest_seq (one sketch pass);
    every row falls in exactly one range.
    """
    fractions = list(fractions)
    cumulative, total = [], 0.0
    for f in fractions[:-1]:
        total += f
        cumulative.append(total)
    bounds = rows.approxQuantile("ingest_seq", cumulative, 0.001) if cumulative else []
    edges = [None] + [int(b) for b in bounds] + [None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingest_seq") > lo)
        if hi is not None:
            cond = cond & (F.col("ingest_seq") <= hi)
        parts.append(rows.where(cond))
    return parts


def upsert_product_tables(rows: DataFrame, root: str, fractions: Iterable[float] = (0.6, 0.25, 0.15)) -> DataFrame:
    """Load the feed as an initial load followed by later batches, in ingest_seq order, merging each one."""
    result = None
    for part in split_by_arrival(rows, fractions):
        result = merge_batch(part, root)
    return result
