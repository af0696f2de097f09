"""Intermediate tables of one operator run, kept in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutriframe.config import fresh_path


class Scratch:
    """Writes intermediate frames once and deletes them when the run ends.

    A written table survives lost executors, is computed exactly once and
    cuts the lineage. ``save`` returns a frame that is valid inside the
    ``with`` block only; ``keep`` returns one that outlives it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name
        self._root = fresh_path(spark, name)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._root)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, f"{self._root}/{name}")

    def keep(self, df: DataFrame) -> DataFrame:
        return self._write(df, fresh_path(self._spark, f"{self._name}-result"))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
