"""Corpus jobs over a folder of input tables, one function per result.

Every function takes ``(spark, data_dir)``, reads ``documents``, ``labels``,
``benchmark`` or ``pages`` from there and returns one row per document, page or
piece. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.llm import (
    conversation_repair,
    decontamination,
    html_text,
    language_id,
    near_duplicates,
    packing,
    periodic_runs,
    personal_data,
    quality_rules,
    substring_dedup,
    token_counts,
    toxicity,
)
from nutriframe.llm.scratch import Scratch

# Tokens beyond which a document does not fit into one training sequence.
SEQUENCE_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by category."""
    return toxicity.toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 5-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.deduplicated_passages(docs).drop("others")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = language_id.languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up at least a twentieth."""
    found = decontamination.benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return contamination(found)


def contamination(matches: DataFrame) -> DataFrame:
    """Figures per document from the passages found in it."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return matches.withColumn("n_hit", n_hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = packing.packed_sequences(read(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), size=SEQUENCE_TOKENS)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document and whether the current policy keeps it."""
    return quality_rules.rule_ledger(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails("base").alias("base_failed"),
        (~quality_rules.fails("v1")).alias("kept"),
        "failures",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds one training sequence."""
    counted = token_counts.token_counts(read(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = html_text.main_texts(read(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Figures of the periodic runs in every document, its longest run, and checksums of all runs and of the text without them."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs.collapse_runs(docs).select("*", longest.alias("longest"))
    length = -F.col("longest.col1")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Faults of every conversation, the edits that repair it, and a checksum of the repaired messages."""
    with Scratch(rows.sparkSession, "conversations") as scratch:
        found = conversation_repair.repair_conversations(rows, scratch)
        line = F.concat_ws(":", "role", "text").alias("line")
        lines = F.array_sort(F.collect_list(F.struct("slice", "step", line)))
        whole = F.array_join(F.transform(lines, lambda message: message["line"]), "\n")
        checksums = found.messages.groupBy("conv_id").agg(F.sha2(whole, 256).alias("repaired_sha256"))
        same = F.col("s.conv_id").eqNullSafe(F.col("c.conv_id"))
        result = found.summary.alias("s").join(checksums.alias("c"), same, "left").select(
            "s.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
        return scratch.keep(result)


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of what strict rules find, and all spans."""
    found = personal_data.personal_data(read(spark, data_dir, "documents")).withColumn("ruled", F.filter("spans", lambda span: span["by_rule"]))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.size(F.filter("ruled", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.RULED]
    return found.select("doc_id", *counts, F.sha2(listed("ruled"), 256).alias("base_sha256"), listed("spans").alias("spans"))
