"""Bounded-memory approximations: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.config import materialize

# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


# log2 of the HLL register count: relative standard error about 1.04 / sqrt(2 ** 16) = 0.4%.
HLL_LG_K = 16


def approx_distinct(df: DataFrame, column: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null values of ``column`` (relative standard error 1.04 / 2^(lg_k/2)).

    The sketch is one binary aggregation buffer per task (merged in one small
    final step), and it counts exactly while few values have been seen. Spark's
    ``approx_count_distinct`` at comparable accuracy would plan one buffer
    column per register word (thousands) and spend seconds generating code.
    Values are prefixed before hashing, because the sketch ignores empty
    strings and '' is a value here.
    """
    value = F.concat(F.lit("#"), F.col(column).cast("string"))
    sketch = F.hll_sketch_agg(value, lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).alias("estimate"))


def approx_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Greenwald-Khanna quantile sketches per group; each value is from the data, rank error <= n / 10000."""
    return df.groupBy(*group_cols).agg(
        F.percentile_approx(column, list(probabilities), QUANTILE_ACCURACY).alias("quantiles")
    )


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, counters: int) -> Iterator[pd.DataFrame]:
    summary = pd.Series(dtype="int64")
    for batch in batches:
        counts = batch[column].value_counts(dropna=False)
        summary = summary.add(counts, fill_value=0)
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    if len(summary):
        out = summary.reset_index()
        out.columns = ["item", "count"]
        out["count"] = out["count"].astype("int64")
        yield out


def heavy_hitters(df: DataFrame, column: str, counters: int = 2000) -> DataFrame:
    """Misra-Gries frequent items of ``column`` with at most ``counters`` counters per task.

    Each task folds its Arrow batches into a summary of at most ``counters``
    items; the summaries of all tasks are merged by adding counts and
    subtracting the (counters + 1)-th largest total (Agarwal et al.,
    "Mergeable Summaries", PODS 2012). Every returned ``count`` undercounts
    the true frequency by at most n / (counters + 1), and every item more
    frequent than that is returned. Memory per task is bounded by the batch
    size plus ``counters``.
    """
    schema = f"item {df.schema[column].dataType.simpleString()}, count long"
    partial = df.select(column).mapInPandas(lambda it: _misra_gries(it, column, counters), schema)
    # Checkpointed (at most ``counters`` rows per task) so the Python pass over the input runs once,
    # although both the cut and the result read the merged summary.
    merged = materialize(partial.groupBy("item").agg(F.sum("count").alias("count")))
    cut_row = merged.orderBy(F.desc("count")).limit(counters + 1).agg(
        F.min("count").alias("cut"), F.count(F.lit(1)).alias("n")
    ).first()
    cut = int(cut_row["cut"]) if cut_row["n"] > counters else 0
    return merged.where(F.col("count") > cut).select("item", (F.col("count") - cut).alias("count"))
