"""Running aggregates over a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.config import materialize


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max", ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over all rows with a smaller ``order_col``.

    A window ordered over the whole table would run in one task. Instead the
    rows are range-partitioned on ``order_col`` into ``ranges`` balanced
    ranges (sampled bounds), and the running maximum is taken in two levels:
    within each range by a window partitioned on the range, and across
    ranges by a prefix over the per-range maxima, which is one row per range.
    ``order_col`` must be unique. The first row gets null.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(ranges, F.col(order_col)).withColumn("_range", F.spark_partition_id())
    )
    earlier = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_in_range_max", F.max(value_col).over(earlier))
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    before = per_range.select(
        "_range",
        F.max("_range_max")
        .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_max"),
    )
    joined = within.join(before, "_range", "left")
    return joined.withColumn(out_col, F.greatest("_in_range_max", "_before_max")).drop(
        "_range", "_in_range_max", "_before_max"
    )


def ranks(df: DataFrame, group_col: str, order_col: str, out_col: str = "rank", ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the place of each row within its group by ``order_col``, from 1.

    As above, no task sees a whole group: rows are numbered within balanced
    ranges of the order, and each range adds the group's rows in earlier ones.
    """
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(ranges, group_col, order_col).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(group_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(group_col, "_range").agg(F.count("*").alias("_rows")).select(
        group_col, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("_range", group_col).orderBy(order_col))
    return (
        ranged.withColumn("_within", within)
        .join(before, [group_col, "_range"])
        .withColumn(out_col, F.col("_before") + F.col("_within"))
        .drop("_range", "_within", "_before")
    )
