"""Usage of the dashboard from its log of filter picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def daily_filter_usage(picks: DataFrame) -> DataFrame:
    """Picks and distinct sessions per UTC day and brand option ('All' included, repeats counted)."""
    return picks.groupBy(utc_day(F.col("picked_at")).alias("day"), "brand").agg(
        F.count(F.lit(1)).alias("picks"), F.count_distinct("session_id").alias("sessions")
    )


DAILY_FILTER_USAGE_SQL = (
    "SELECT CAST(timezone('UTC', picked_at) AS DATE) AS day, brand, count(*) AS picks, "
    "count(DISTINCT session_id) AS sessions FROM filter_picks GROUP BY 1, 2"
)


def query_usage_by_day(picks: DataFrame) -> DataFrame:
    """Picks and distinct sessions per UTC day and chosen catalogue query (rows without a query left out)."""
    chosen = picks.where(F.col("query_name").isNotNull())
    return chosen.groupBy(utc_day(F.col("picked_at")).alias("day"), "query_name").agg(
        F.count(F.lit(1)).alias("picks"), F.count_distinct("session_id").alias("sessions")
    )


QUERY_USAGE_BY_DAY_SQL = (
    "SELECT CAST(timezone('UTC', picked_at) AS DATE) AS day, query_name, count(*) AS picks, "
    "count(DISTINCT session_id) AS sessions FROM filter_picks WHERE query_name IS NOT NULL GROUP BY 1, 2"
)
