"""The three catalogue tables: projections of the enriched products, and their storage.

Storage is a folder with one sub-folder per table. Every full refresh writes
all three tables into folders of its own (``<root>/<table>/refresh-<id>``) and
then appends its id to ``<root>/_commits``. Readers take the newest committed
refresh, so the tables are replaced as one unit: a reader never sees a new
product table next to an old metric table. A refresh that stops before its
commit leaves the previous tables current and does not get in the way of the
next one. Every refresh is a version that can still be read by its number.

A job that refreshes often can ask to keep only its latest versions. It then
removes folders that it wrote itself, never those of other jobs, and leaves at
least the version before the current one for readers that are still at work.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutriframe import schema

# Prefix of the columns that only name folders.
_FOLDER = "folder_"

TABLE_NAMES: tuple[str, ...] = ("product_info", "nutrient_info", "derived_metrics")


class CatalogueTables(NamedTuple):
    """product_info (p), nutrient_info (n) and derived_metrics (d)."""

    p: DataFrame
    n: DataFrame
    d: DataFrame


def product_info(enriched: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Identity table: code, name, brand."""
    return enriched.select(*extra, *schema.TABLE_COLUMNS["product_info"])


def nutrient_info(enriched: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Nutrient table: code and the 13 nutrients."""
    return enriched.select(*extra, *schema.TABLE_COLUMNS["nutrient_info"])


def derived_metrics(enriched: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Metric table: code and the four health metrics."""
    return enriched.select(*extra, *schema.TABLE_COLUMNS["derived_metrics"])


def catalogue_tables(enriched: DataFrame) -> CatalogueTables:
    """The three tables as projections of one enriched frame (same code set by construction)."""
    return CatalogueTables(product_info(enriched), nutrient_info(enriched), derived_metrics(enriched))


_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot", T.LongType(), False),
        T.StructField("refresh", T.StringType(), False),
        T.StructField("committed_at_ms", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException:
        return None


# Refreshes this process committed, oldest first, by the folder they are stored under.
_written: dict[str, list[str]] = defaultdict(list)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _newest(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, str] | None:
    """Number and name of the newest refresh, or of the newest one with a given number."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    if version is not None:
        commits = commits.where(F.col("snapshot") == version)
    row = commits.agg(F.max(F.struct("snapshot", "refresh")).alias("newest")).first()
    return tuple(row["newest"]) if row["newest"] else None


def current_snapshot(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed refresh under ``root``, or None when nothing was written yet."""
    newest = _newest(spark, root)
    return newest[0] if newest else None


def write_tables(
    enriched: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    extra_tables: dict[str, DataFrame] | None = None,
    keep: int | None = None,
) -> DataFrame:
    """Store product_info, nutrient_info and derived_metrics as a new refresh and commit it.

    ``partition_by`` (for example ``("category",)``) is kept as a leading
    column. The folders are named after a marked copy of it, because a folder
    name cannot tell an empty text from null, or ``007`` from 7.
    ``extra_tables`` (for example a quarantine) are written by the same
    refresh. ``keep`` (at least 2) removes all but the latest versions that this
    process wrote under ``root``. Returns one row per written table with its row
    count. Writing the same input twice leaves the same current tables.
    """
    if keep is not None and keep < 2:
        raise ValueError("keep at least 2 versions, as readers may still use the one before the current")
    spark = enriched.sparkSession
    previous = current_snapshot(spark, root)
    snapshot = 1 if previous is None else previous + 1
    refresh = f"refresh-{uuid.uuid4().hex}"
    extra = list(partition_by)
    tables = {
        "product_info": product_info(enriched, extra),
        "nutrient_info": nutrient_info(enriched, extra),
        "derived_metrics": derived_metrics(enriched, extra),
    }
    counts = []
    for name, frame in list(tables.items()) + list((extra_tables or {}).items()):
        path = f"{root}/{name}/{refresh}"
        if extra and name in tables:
            folders = {f"{_FOLDER}{c}": F.concat(F.lit("="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in extra}
            # Rows of a folder come together, large ones over several files, instead of every task writing to every folder.
            frame.withColumns(folders).hint("rebalance", *folders).write.partitionBy(*folders).parquet(path)
        else:
            frame.write.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    now = int(time.time() * 1000)
    commit = spark.createDataFrame([(snapshot, refresh, now, name, n) for name, n in counts], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    mine = _written[root]
    mine.append(refresh)
    while keep is not None and len(mine) > keep:
        for name, _ in counts:
            _delete(spark, f"{root}/{name}/{mine[0]}")
        del mine[0]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_table(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """One table (for example the quarantine) of the newest committed refresh, or of an earlier version."""
    newest = _newest(spark, root, version)
    if newest is None:
        raise FileNotFoundError(f"no committed tables under {root}")
    stored = spark.read.parquet(f"{root}/{name}/{newest[1]}")
    return stored.drop(*[c for c in stored.columns if c.startswith(_FOLDER)])


def read_tables(spark: SparkSession, root: str, version: int | None = None) -> CatalogueTables:
    """The three tables of the newest committed refresh, or of an earlier version."""
    return CatalogueTables(*[read_table(spark, root, name, version) for name in TABLE_NAMES])


# Reference SQL of the row counts a write reports, over the catalogue CTEs.
WRITTEN_ROW_COUNTS_SQL = (
    "SELECT 'product_info' AS table_name, count(*) AS row_count FROM product_info UNION ALL "
    "SELECT 'nutrient_info', count(*) FROM nutrient_info UNION ALL SELECT 'derived_metrics', count(*) FROM derived_metrics"
)
