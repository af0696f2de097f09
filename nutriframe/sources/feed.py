"""Readers of the input tables: the product feed, landed API pages, dashboard filter picks and label entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutriframe import schema


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_product_rows(spark: SparkSession, path: str) -> DataFrame:
    """The raw product feed: one row per delivered product occurrence, nutrients as text."""
    return spark.read.schema(schema.FEED_SCHEMA).parquet(path)


def read_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses of the paged product search API, one row per landing."""
    return spark.read.schema(schema.API_PAGES_SCHEMA).parquet(path)


def read_filter_picks(spark: SparkSession, path: str) -> DataFrame:
    """Filter choices submitted on the catalogue dashboard."""
    return spark.read.schema(schema.FILTER_PICKS_SCHEMA).parquet(path)


def read_label_entries(spark: SparkSession, path: str) -> DataFrame:
    """Brands typed in from product labels, one row per entry."""
    return spark.read.schema(schema.LABEL_ENTRIES_SCHEMA).parquet(path)


def stream_source(data_dir: str, name: str) -> str:
    """A path pattern a file stream can watch for table ``name`` (a folder of files, or the single file)."""
    base = data_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    return f"{base}/{{{name}.parquet}}" if not single.endswith("/") else single
