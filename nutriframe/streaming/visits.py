"""Visits to the dashboard, followed while filter picks stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.streaming.sinks import committed_rows, write_batch_once

PARTS_SCHEMA = "session_id long, slot long, visit_start timestamp, visit_end timestamp, picks long"


def _parts(picks: DataFrame, gap_hours: float) -> DataFrame:
    """Picks per session and slot of time. A slot is as long as the gap, so its picks belong to one visit."""
    slot = F.floor(F.unix_micros("picked_at") / int(gap_hours * 3_600_000_000))
    return picks.groupBy("session_id", slot.alias("slot")).agg(
        F.min("picked_at").alias("visit_start"), F.max("picked_at").alias("visit_end"), F.count("*").alias("picks")
    )


def _visits(parts: DataFrame, gap_hours: float) -> DataFrame:
    """Join the parts of a session that follow each other by less than the gap."""
    slots = parts.groupBy("session_id", "slot").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("picks").alias("picks")
    )
    in_time = Window.partitionBy("session_id").orderBy("slot")
    pause = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(in_time))
    begins = F.coalesce(pause >= int(gap_hours * 3_600_000_000), F.lit(True)).cast("long")
    return (
        slots.withColumn("begins", begins)
        .withColumn("visit", F.sum("begins").over(in_time))
        .groupBy("session_id", "visit")
        .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("picks").alias("picks"))
        .drop("visit")
    )


def stream_dashboard_visits(
    spark: SparkSession, source: str, out: str, checkpoint: str, gap_hours: float = 24, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per visit: picks of a session of which each comes less than ``gap_hours`` after the one before.

    A pick counts however late it arrives: it can lengthen a visit that was
    written long ago or join two. So no visit waits in the streaming state for an
    end that is never certain. Each micro-batch writes its parts of visits to the
    table ``out`` once, replays are ignored, and visits are put together when the
    table is read. Pass the same ``gap_hours`` when a stream is started again.
    """
    reader = spark.readStream.schema(schema.FILTER_PICKS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(write_batch_once(out, lambda batch: _parts(batch, gap_hours)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return dashboard_visits(spark, out, gap_hours)


def dashboard_visits(spark: SparkSession, out: str, gap_hours: float = 24) -> DataFrame:
    """The current visits from the table of ``stream_dashboard_visits``."""
    return _visits(committed_rows(spark, out, PARTS_SCHEMA), gap_hours)


# Reference SQL (DuckDB) over a view filter_picks, with the default gap.
DASHBOARD_VISITS_SQL = """
SELECT session_id, min(picked_at) AS visit_start, max(picked_at) AS visit_end, count(*) AS picks
FROM (SELECT *, sum(begins) OVER (PARTITION BY session_id ORDER BY picked_at) AS visit FROM (
    SELECT *, CASE WHEN picked_at - lag(picked_at) OVER (PARTITION BY session_id ORDER BY picked_at) < INTERVAL 24 HOUR
    THEN 0 ELSE 1 END AS begins FROM filter_picks))
GROUP BY session_id, visit
"""
