"""First arrival per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_arrivals(
    df: DataFrame, key: str | Sequence[str] = "product_code", order: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Keep, for each non-null ``key``, the row that comes first by ``order``.

    ``key`` may be one column or several (for example category and code); a
    row is dropped when any key column is null. ``order`` must identify rows
    uniquely (an arrival sequence), so the result does not depend on how the
    input is split into files or partitions.

    Written as ``row_number() == 1`` over the key, which Spark plans with a
    partial group limit before the shuffle: every task sorts its own rows and
    sends at most one row per key, so a key holding a large share of all rows
    costs one row per task in the exchange instead of landing whole in one
    reducer. Null keys are filtered out before the shuffle for the same reason.
    The output is hash-partitioned by ``key``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    first = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (
        df.where(present)
        .withColumn("_arrival_rank", F.row_number().over(first))
        .where(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )


def first_arrival_keys(df: DataFrame, key: str = "product_code", order_col: str = "ingest_seq") -> DataFrame:
    """The ``order_col`` value of each non-null key's first row, as one column named ``order_col``.

    Narrow (two columns) and partially aggregated, so it is cheap to build and
    to join back on the unique ``order_col``.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order_col).alias(order_col))
        .select(order_col)
    )
