"""From raw documents to packed training sequences.

STAGES are applied in order. Each takes the documents that its predecessor kept
and returns documents with the same columns; the last returns the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.config import fresh_path
from nutriframe.llm import decontamination, near_duplicates, packing, quality_rules, queries, substring_dedup


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.accepted(docs, "v1")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of documents that are at least 80 % similar, also of rows that repeat an id."""
    # A row without an id is known by its text and comes after all others.
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2))
    rows = docs.select(known.alias("known"), F.struct(*docs.columns).alias("row"))
    found = near_duplicates.near_duplicates(docs.select(known.alias("doc_id"), "text"), percent=80)
    ids = found.groupBy(F.col("doc_id").alias("known")).agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    single = rows.join(ids.where("NOT kept OR copies > 1"), "known", "left_anti").select("row.*")
    repeated = rows.join(ids.where("kept AND copies > 1"), "known", "left_semi")
    return single.unionByName(repeated.groupBy("known").agg(F.min_by("row", "row.text").alias("row")).select("row.*"))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    found = substring_dedup.deduplicated_passages(docs).select("doc_id", "text", "others.*")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    matches = decontamination.benchmark_matches(docs, queries.read(spark, data_dir, "benchmark"))
    contaminated = queries.contamination(matches).where("contaminated AND doc_id IS NOT NULL")
    return docs.join(contaminated.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return packing.packed_sequences(
        docs,
        queries.tokenizer("word_bpe_49k.json"),
        size=queries.SEQUENCE_TOKENS,
        # Workers go on to other stages, which need the memory more than packing needs the time.
        cache_size=200_000,
        keep_cache=False,
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", delete_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    rows = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, rows, data_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
