"""Sinks for streaming aggregates that tolerate replayed micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_updates(path: str):
    """A foreachBatch function appending a micro-batch of updated aggregate rows with its batch id.

    Update-mode aggregates emit running totals, which only grow, so a batch
    that is replayed after a failure writes the same or larger values again;
    ``latest_totals`` keeps the largest value per key, which makes the sink
    idempotent without deleting anything.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_totals(spark: SparkSession, path: str, keys: Sequence[str], total: str, schema: str) -> DataFrame:
    """The current running total per key from an ``append_updates`` sink (empty when nothing was written)."""
    try:
        updates = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return updates.groupBy(*keys).agg(F.max(total).alias(total))


def write_batch_once(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function that stores each micro-batch once, however often it is replayed.

    The (optionally ``prepare``d) rows of a batch go to a new attempt folder
    ``<path>/batch_id=<id>/attempt=<random>``; only then is the row
    (batch_id, attempt) appended to ``<path>/_commits``. A batch replayed
    after a failure writes and commits another attempt, and
    ``committed_rows`` reads one committed attempt per batch id, so no row
    counts twice and nothing has to be deleted. An attempt whose commit row
    was never written is ignored. Unlike a streaming aggregation, the sink
    keeps no state between batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        rows = prepare(batch) if prepare is not None else batch
        rows.write.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
        commit = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        commit.write.mode("append").parquet(f"{path}/_commits")

    return write


def committed_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of one committed attempt per micro-batch of a ``write_batch_once`` sink.

    ``schema`` is the layout of the stored rows; the result has those
    columns only, and is empty when nothing was committed yet. Attempts are
    chosen by a semi join on the partition columns, so unchosen attempt
    folders are pruned rather than read.
    """
    try:
        commits = spark.read.parquet(f"{path}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    stored = spark.read.schema(f"{schema}, batch_id long, attempt string").parquet(path)
    columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    return stored.join(chosen, ["batch_id", "attempt"], "left_semi").select(*columns)
