"""Streaming counts of dashboard filter picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.streaming.sinks import append_updates, latest_totals


def stream_filter_pick_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly picks per calorie band, kept as picks stream in from ``source``.

    A running count per (hour, band) lives in the streaming state (a few
    rows per hour); updates are appended to ``out``. No watermark is set,
    because every pick counts however late it arrives, so the final result
    equals the batch count.
    """
    reader = spark.readStream.schema(schema.FILTER_PICKS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = (
        reader.parquet(source)
        .groupBy(F.window("picked_at", "1 hour").start.alias("window_start"), "calorie_category")
        .agg(F.count(F.lit(1)).alias("picks"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(append_updates(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return hourly_picks(spark, out)


def hourly_picks(spark: SparkSession, out: str) -> DataFrame:
    """The current hourly pick counts from the sink of ``stream_filter_pick_counts``."""
    return latest_totals(
        spark, out, ["window_start", "calorie_category"], "picks",
        "window_start timestamp, calorie_category string, picks bigint",
    )


def filter_pick_counts(picks: DataFrame) -> DataFrame:
    """Batch form of the hourly pick counts."""
    return picks.groupBy(F.window("picked_at", "1 hour").start.alias("window_start"), "calorie_category").agg(
        F.count(F.lit(1)).alias("picks")
    )


FILTER_PICK_COUNTS_SQL = (
    "SELECT date_trunc('hour', picked_at) AS window_start, calorie_category, count(*) AS picks "
    "FROM filter_picks GROUP BY ALL"
)
