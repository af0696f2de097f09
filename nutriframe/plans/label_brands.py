"""Traces brands typed in from labels to the catalogue brands that they most likely misspell."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nutriframe.config import materialize
from nutriframe.functions import normalize_brand

MAX_EDITS = 2
# From this length on, brands are cut into three parts to find similar ones.
LONG_BRAND = 12


def composed(text: Column) -> Column:
    """The text in Unicode's composed form, so that a letter and its accent are one character."""
    return F.udf(lambda value: None if value is None else unicodedata.normalize("NFC", value), StringType(), useArrow=True)(text)


def _shortened(text: str, edits: str) -> Column:
    """The text and all texts that remain after deleting up to ``edits`` (at most 2) of its characters."""
    def without_one(value: str, place: str) -> str:
        places = f"filter(sequence(1, length({value}) + 1), {place} -> {place} <= length({value}))"
        return f"transform({places}, {place} -> concat(left({value}, {place} - 1), substring({value}, {place} + 1)))"

    once = without_one(text, "first")
    twice = f"flatten(transform({once}, part -> {without_one('part', 'second')}))"
    return F.expr(
        f"array_distinct(concat(array({text}), IF({edits} > 0, {once}, array()), IF({edits} > 1, {twice}, array())))"
    )


def _parts_of(text: str) -> Column:
    """The three parts of a long text, each with its number and the text's length."""
    size = f"length({text})"
    return F.expr(
        f"transform(sequence(0, {MAX_EDITS}), n -> struct({size} AS size, n AS part, "
        f"substring({text}, CAST(floor(n * {size} / 3) AS INT) + 1, "
        f"CAST(floor((n + 1) * {size} / 3) - floor(n * {size} / 3) AS INT)) AS piece))"
    )


def _parts_near(text: str) -> Column:
    """All places where a part of a text at most two edits away may stand in this one."""
    return F.expr(
        f"array_distinct(flatten(transform(sequence(greatest(length({text}) - {MAX_EDITS}, {LONG_BRAND}), length({text}) + {MAX_EDITS}), "
        f"size -> flatten(transform(sequence(0, {MAX_EDITS}), n -> transform(sequence(-{MAX_EDITS}, {MAX_EDITS}), shift -> "
        f"struct(size AS size, n AS part, substring({text}, greatest(CAST(floor(n * size / 3) AS INT) + 1 + shift, 1), "
        f"CAST(floor((n + 1) * size / 3) - floor(n * size / 3) AS INT)) AS piece)))))))"
    )


def match_label_brands(enriched: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per label brand that the catalogue doesn't know, with the brand it most likely stands for.

    That is the catalogue brand with the fewest edits (characters inserted,
    deleted or replaced), at most two and at most a quarter of the label brand's
    length; of several, the one with more products, then the smaller text.
    ``label_rows`` counts the entries with the brand. Blank brands are left out.

    Brands aren't compared pair by pair. Two short texts within two edits become
    equal when up to two characters of each are deleted, and of a long text cut
    into three parts, two edits leave one part whole, at most two places away.
    Brands that share such a key are then measured.
    """
    known = materialize(
        enriched.where("brand <> ''").groupBy("brand").agg(F.count("*").alias("products")).withColumn("text", composed(F.col("brand")))
    )
    typed = labels.select(normalize_brand(F.col("brands")).alias("brand")).where("brand <> ''")
    unknown = typed.groupBy("brand").agg(F.count("*").alias("label_rows")).join(known, "brand", "left_anti")
    allowed = F.least(F.lit(MAX_EDITS), F.floor(F.length("text") / 4).cast("int"))
    unknown = materialize(unknown.withColumn("text", composed(F.col("brand"))).withColumn("allowed", allowed))

    short = f"length(text) < {LONG_BRAND}"
    near_short = f"length(text) < {LONG_BRAND + MAX_EDITS}"
    near_long = f"length(text) >= {LONG_BRAND - MAX_EDITS}"
    offered = F.struct("products", F.col("brand").alias("known"), F.col("text").alias("known_text")).alias("offer")
    pairs = (
        unknown.where(short)
        .select("brand", "text", "allowed", F.explode(_shortened("text", "allowed")).alias("key"))
        .join(known.where(near_short).select(offered, F.explode(_shortened("text", str(MAX_EDITS))).alias("key")), "key")
        .drop("key")
    ).unionByName(
        unknown.where(f"NOT ({short})")
        .select("brand", "text", "allowed", F.explode(_parts_of("text")).alias("key"))
        .join(known.where(near_long).select(offered, F.explode(_parts_near("text")).alias("key")), "key")
        .drop("key")
    )
    edits = F.levenshtein("text", "offer.known_text")
    best = (
        pairs.withColumn("edits", edits)
        .where("edits <= allowed")
        .groupBy("brand")
        .agg(F.min(F.struct("edits", (-F.col("offer.products")).alias("products"), "offer.known")).alias("best"))
    )
    return unknown.join(best, "brand", "left").select(
        "brand", F.col("best.known").alias("likely_brand"), F.col("best.edits").alias("edits"), "label_rows"
    )

