"""Every product's history: the versions of its record and the time each was valid.

Products with an ordinary number of deliveries are worked out by windows over
their rows in time, which takes one shuffle of the feed. The few codes with very
many rows, such as a placeholder barcode, are split into blocks of time. Inside a
block, windows find the last known values; between blocks, only the values at each
block's end are carried on. So such a code is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.config import materialize
from nutriframe.functions import normalize_brand, sugar_category
from nutriframe.operators.cleaning import coerce_nutrients

FIELDS = ("product_name", "brand", *schema.NUTRIENTS)


def product_history(rows: DataFrame, block_days: int = 7, busy_rows: int = 100_000) -> DataFrame:
    """One row per product code and version of its record.

    Rows count in the order of ``fetched_at``, then ``ingest_seq``, so late
    arrivals take their place in time. A null is no news: each field keeps its
    last known value. A new version starts wherever a known value changes.
    ``valid_to`` is the start of the next version, null for the last one;
    ``deliveries`` counts the rows of a version. Rows without a code are left
    out; rows without a time come before all others. Codes with more than
    ``busy_rows`` rows are worked on in blocks of ``block_days`` days.
    """
    delivered = coerce_nutrients(rows.where("product_code IS NOT NULL")).select(
        "product_code",
        "fetched_at",
        "ingest_seq",
        "product_name",
        normalize_brand(F.col("brands")).alias("brand"),
        *schema.NUTRIENTS,
    )
    # At most one code per busy_rows rows of the feed, so the list is short.
    busy = materialize(delivered.groupBy("product_code").count().where(F.col("count") > busy_rows).select("product_code"))
    if busy.isEmpty():
        return _versions(delivered)
    busy = F.broadcast(busy)
    return _versions(delivered.join(busy, "product_code", "left_anti")).unionByName(
        _versions_by_block(delivered.join(busy, "product_code", "left_semi"), block_days)
    )


def _versions(delivered: DataFrame) -> DataFrame:
    """The versions of products whose rows each fit one task."""
    in_time = Window.partitionBy("product_code").orderBy("fetched_at", "ingest_seq", *FIELDS)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    known = delivered.select(
        "*",
        F.row_number().over(in_time).alias("position"),
        F.count("*").over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
        F.struct(*[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in FIELDS]).alias("record"),
    )
    # All windows share one order, so the rows are sorted once.
    starts = known.withColumn("before", F.lag("record").over(in_time)).where(
        (F.col("position") == 1) | ~F.col("record").eqNullSafe(F.col("before"))
    )
    end = F.coalesce(F.lead("position").over(in_time), F.col("total") + 1)
    return starts.select(
        "product_code",
        F.row_number().over(in_time).cast("long").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        (end - F.col("position")).alias("deliveries"),
        "record",
    ).select("product_code", "version", "valid_from", "valid_to", "deliveries", "record.*")


def _versions_by_block(delivered: DataFrame, block_days: int) -> DataFrame:
    """The versions of products with too many rows for one task."""
    block = F.floor(F.unix_seconds("fetched_at") / (block_days * 86_400))
    delivered = delivered.withColumn("block", F.coalesce(block, F.lit(-(1 << 62))))
    in_block = Window.partitionBy("product_code", "block")
    in_time = in_block.orderBy("fetched_at", "ingest_seq", *FIELDS)
    # Saved, as the block ends and the versions both build on it.
    known = materialize(delivered.select(
        "product_code",
        "block",
        "fetched_at",
        F.row_number().over(in_time).alias("position"),
        *[F.last(f, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias(f) for f in FIELDS],
    ))

    earlier = Window.partitionBy("product_code").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        known.groupBy("product_code", "block")
        .agg(F.max_by(F.struct(*FIELDS), "position").alias("end"))
        .select(
            "product_code",
            "block",
            (F.count("*").over(earlier) == 0).alias("is_first"),
            F.struct(*[F.last(f"end.{f}", ignorenulls=True).over(earlier).alias(f) for f in FIELDS]).alias("carried"),
        )
    )
    record = F.struct(*[F.coalesce(f, f"carried.{f}").alias(f) for f in FIELDS])
    by_position = in_block.orderBy("position")
    before = F.when(F.col("position") == 1, F.col("carried")).otherwise(F.lag("record").over(by_position))
    starts = (F.col("is_first") & (F.col("position") == 1)) | ~F.col("record").eqNullSafe(before)
    parts = materialize(
        known.join(carried, ["product_code", "block"])
        .withColumn("record", record)
        .withColumn("starts", starts.cast("long"))
        .withColumn("part", F.sum("starts").over(by_position))
        .groupBy("product_code", "block", "part")
        .agg(
            F.count("*").alias("deliveries"),
            F.min_by(F.struct("fetched_at", "record"), "position").alias("start"),
        )
    )

    started = parts.groupBy("product_code", "block").agg(F.max("part").alias("started")).select(
        "product_code", "block", F.coalesce(F.sum("started").over(earlier), F.lit(0)).alias("started_before")
    )
    versions = (
        parts.join(started, ["product_code", "block"])
        .groupBy("product_code", (F.col("started_before") + F.col("part")).alias("version"))
        .agg(F.sum("deliveries").alias("deliveries"), F.min_by("start", "block").alias("start"))
        .select("product_code", "version", F.col("start.fetched_at").alias("valid_from"), "deliveries", "start.record.*")
    )
    following = versions.select("product_code", F.col("version") - 1, F.col("valid_from")).toDF(
        "product_code", "version", "valid_to"
    )
    return versions.join(following, ["product_code", "version"], "left").select(
        "product_code", "version", "valid_from", "valid_to", "deliveries", *FIELDS
    )


def brand_reformulation(history: DataFrame) -> DataFrame:
    """How the sugars of each brand's products changed between their earliest and latest known value.

    ``history`` is the result of ``product_history``. A product belongs to the
    brand of its last version; products without a brand or any sugars are left
    out. Counts products with less and with more sugar than at first, and those
    that left or entered the high-sugar band; means are over all of the brand's
    products.
    """
    known = F.when(F.col("sugars_value").isNotNull(), F.col("version"))
    products = history.groupBy("product_code").agg(
        F.min_by("sugars_value", known).alias("first"),
        F.max_by("sugars_value", "version").alias("last"),
        F.max_by("brand", "version").alias("brand"),
    )
    was, is_now = (sugar_category(F.col(c)) == schema.SUGAR_LABELS[-1] for c in ("first", "last"))
    return products.where("brand IS NOT NULL AND first IS NOT NULL").groupBy("brand").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("last") < F.col("first")).alias("lowered"),
        F.count_if(F.col("last") > F.col("first")).alias("raised"),
        F.count_if(was & ~is_now).alias("left_high_sugar"),
        F.count_if(~was & is_now).alias("entered_high_sugar"),
        F.avg("first").alias("avg_first_sugars"),
        F.avg("last").alias("avg_last_sugars"),
    )
