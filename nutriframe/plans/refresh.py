"""Refreshes of a stored catalogue from landed API responses: what changed, and versions to go back to."""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.config import materialize
from nutriframe.plans.dashboard import dashboard_view, overview_kpis
from nutriframe.plans.pages import enriched_from_pages, parsed_landings, rejected_landings
from nutriframe.plans.upsert import stored_enriched
from nutriframe.sources.tables import current_snapshot, read_table, read_tables, write_tables

# Extra table of a refresh: which nutrients of a product were not delivered but filled with medians.
FILLED = "filled_nutrients"
CHANGES = "changes"
VERSION_LAYOUT = (
    "version long, landed_before timestamp, total_products long, avg_calories double, avg_sugars double, "
    "ultra_processed_pct double"
)


def landed_until(pages: DataFrame, since: datetime.datetime | str | None = None) -> DataFrame:
    """Landings up to a time, by default up to a week before the latest."""
    week_before = pages.agg((F.max("landed_at") - F.expr("INTERVAL 7 DAYS")).alias("since"))
    limit = week_before if since is None else pages.sparkSession.range(1).select(F.lit(since).cast("timestamp").alias("since"))
    # One row, so this is no pairing of tables.
    return pages.join(F.broadcast(limit), F.col("landed_at") <= F.col("since")).drop("since")


def _store(parsed: DataFrame, enriched: DataFrame, location: str, changes: DataFrame | None = None) -> None:
    extra = {"quarantine": rejected_landings(parsed), FILLED: enriched.select("product_code", FILLED)}
    write_tables(enriched, location, extra_tables=extra | ({CHANGES: changes} if changes is not None else {}))


def store_catalogue(pages: DataFrame, location: str) -> None:
    """Store the catalogue of landed responses so that a later refresh can tell what changed."""
    parsed = parsed_landings(pages)
    _store(parsed, enriched_from_pages(parsed, FILLED), location)


def _stored(spark: SparkSession, location: str) -> DataFrame:
    """The current rows with the names of filled nutrients; a catalogue stored without them counts as delivered."""
    rows = stored_enriched(spark, location)
    try:
        return rows.join(read_table(spark, location, FILLED), "product_code", "left")
    except AnalysisException:
        return rows.withColumn(FILLED, F.array().cast("array<string>"))


def refresh_stored_catalogue(pages: DataFrame, location: str) -> DataFrame:
    """Replace the catalogue at ``location`` by that of all landed responses and report the difference.

    One row per product that isn't the same as before: ``change`` is 'added',
    'removed', 'refilled' when only medians moved, or else 'changed', with the
    names of the changed columns. The report is stored with the refresh, and all
    of it becomes current at once. If the job stops before that, the old
    catalogue stays, and a rerun gives the same report.
    """
    spark = pages.sparkSession
    parsed = parsed_landings(pages)
    enriched = materialize(enriched_from_pages(parsed, FILLED))
    _store(parsed, enriched, location, catalogue_changes(_stored(spark, location), enriched))
    return read_table(spark, location, CHANGES)


def catalogue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products that differ between two enriched sets that also name their filled nutrients."""
    both = old.withColumn("held", F.lit(True)).alias("old").join(
        new.withColumn("held", F.lit(True)).alias("new"), "product_code", "full"
    )

    def same(column: str) -> Column:
        return F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))

    def delivered(side: str, nutrient: str) -> Column:
        return F.when(~F.array_contains(f"{side}.{FILLED}", nutrient), F.col(f"{side}.{nutrient}"))

    columns = schema.ENRICHED_COLUMNS[1:]
    differing = F.array_compact(F.array(*[F.when(~same(c), F.lit(c)) for c in columns]))
    only_medians = same("product_name") & same("brand")
    for nutrient in schema.NUTRIENTS:
        only_medians &= delivered("old", nutrient).eqNullSafe(delivered("new", nutrient))
    change = (
        F.when(F.col("old.held").isNull(), "added")
        .when(F.col("new.held").isNull(), "removed")
        .when(F.size(differing) > 0, F.when(only_medians, "refilled").otherwise("changed"))
    )
    return both.select(
        "product_code",
        change.alias("change"),
        F.when(F.col("old.held") & F.col("new.held"), F.array_join(differing, ",")).alias("changed_columns"),
    ).where("change IS NOT NULL")


def monthly_versions(pages: DataFrame, location: str, keep: int = 3) -> DataFrame:
    """Store one version of the catalogue per month in which responses landed and keep the latest ones.

    Every version holds the catalogue of all responses landed before its month's
    end (UTC). Returns one row per version that is left, with the dashboard's
    figures read back from it. A rerun on a location that already holds versions
    adds new ones behind them.
    """
    spark = pages.sparkSession
    parsed = parsed_landings(pages)
    # Months are few: they grow with the calendar, not with the data.
    month = F.date_format(F.to_utc_timestamp("landed_at", spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM")
    months = sorted(r["month"] for r in pages.select(month.alias("month")).distinct().collect() if r["month"])
    versions = []
    for name in months:
        year, number = map(int, name.split("-"))
        end = datetime.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=datetime.timezone.utc)
        until = parsed.where(F.col("landed_at") < F.lit(end))
        write_tables(enriched_from_pages(until), location, extra_tables={"quarantine": rejected_landings(until)}, keep=keep)
        versions.append((current_snapshot(spark, location), end))
    report = spark.createDataFrame([], VERSION_LAYOUT)
    for version, end in versions[-keep:]:
        t = read_tables(spark, location, version)
        figures = overview_kpis(dashboard_view(t.p, t.n, t.d))
        report = report.unionByName(
            figures.select(F.lit(version).cast("long").alias("version"), F.lit(end).alias("landed_before"), "*")
        )
    return report
