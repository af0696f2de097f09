"""Streaming jobs on the product feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.plans.upsert import merge_batch, stored_enriched
from nutriframe.streaming.sinks import committed_rows, write_batch_once


def _feed(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_product_tables(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the catalogue tables under ``root`` current while feed files arrive in ``source``.

    Each micro-batch is merged with ``plans.upsert.merge_batch``: earliest
    arrival per code wins and medians are recomputed, so the tables equal a
    full rebuild over the rows seen so far. A merge is idempotent, so a
    micro-batch replayed after a restart changes nothing. Runs until the
    files available now are processed, then returns the stored enriched rows.
    """
    query = (
        _feed(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, _: merge_batch(batch, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_enriched(spark, root)


HOURLY_ROWS_SCHEMA = "window_start timestamp, category string, row_count bigint, distinct_codes bigint"
PARTIAL_COUNTS_SCHEMA = "window_start timestamp, category string, product_code string, rows bigint"


def _counts_per_code(rows: DataFrame) -> DataFrame:
    return rows.groupBy(
        F.window("fetched_at", "1 hour").start.alias("window_start"), "category", "product_code"
    ).agg(F.count(F.lit(1)).alias("rows"))


def stream_rows_per_hour(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly feed arrivals per category with distinct codes, kept current as the feed streams in.

    Rows count in the hour of their own fetched_at however late they arrive,
    so no watermark may close an hour, and a streaming aggregation would have
    to keep one state entry per (hour, category, code) forever, about one per
    input row. Instead each micro-batch is counted on its own per (hour,
    category, code), a partially aggregated batch job, and stored once in
    ``out`` (replays are ignored by the reader); the job keeps no state
    between batches. The hourly figures add up the stored counts when read.
    """
    feed = _feed(spark, source, max_files_per_trigger)
    query = (
        feed.writeStream.foreachBatch(write_batch_once(out, _counts_per_code))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return hourly_rows(spark, out)


def hourly_rows(spark: SparkSession, out: str) -> DataFrame:
    """The current hourly figures from the sink of ``stream_rows_per_hour``."""
    partials = committed_rows(spark, out, PARTIAL_COUNTS_SCHEMA)
    return partials.groupBy("window_start", "category").agg(
        F.sum("rows").cast("long").alias("row_count"), F.count_distinct("product_code").alias("distinct_codes")
    )


def rows_per_hour(rows: DataFrame) -> DataFrame:
    """Batch form of the hourly figures, for checking the stream against."""
    return rows.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "category").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("product_code").alias("distinct_codes")
    )


ROWS_PER_HOUR_SQL = (
    "SELECT date_trunc('hour', fetched_at) AS window_start, category, count(*) AS row_count, "
    "count(DISTINCT product_code) AS distinct_codes FROM product_rows GROUP BY ALL"
)
