"""Continuous ingest of landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutriframe import schema
from nutriframe.sources.api_pages import flatten_products, quarantine


def stream_ingest_pages(
    spark: SparkSession, source: str, out_root: str, checkpoint_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flatten landings as they arrive in ``source`` and append product rows and quarantined landings.

    Two stateless queries read the same landing folder: one appends the
    flattened products to ``<out_root>/products``, the other the unusable
    landings to ``<out_root>/quarantine``. Both use Spark's file sink, whose
    commit log together with the checkpoint under ``checkpoint_root`` makes
    every landing count exactly once across stops and restarts. Late
    landings are processed whenever they arrive; nothing is dropped for
    lateness. Runs until the landings available now are processed, then
    returns the products appended so far.
    """
    reader = spark.readStream.schema(schema.API_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landings = reader.parquet(source)
    products = (
        flatten_products(landings)
        .writeStream.format("parquet")
        .option("path", f"{out_root}/products")
        .option("checkpointLocation", f"{checkpoint_root}/products")
        .trigger(availableNow=True)
        .start()
    )
    bad = (
        quarantine(landings)
        .writeStream.format("parquet")
        .option("path", f"{out_root}/quarantine")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    products.awaitTermination()
    bad.awaitTermination()
    return spark.read.parquet(f"{out_root}/products")
