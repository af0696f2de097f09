"""Weekly figures: the catalogue as it stood at the end of every past week, and changes in delivered nutrients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.config import materialize
from nutriframe.functions import percent, round_half_even, rounded_mean, rounded_mean_sql
from nutriframe.operators.cleaning import coerce_nutrients
from nutriframe.operators.dedup import first_arrivals
from nutriframe.plans.enrich import number_sql

WEEK = 7 * 86_400
# Seconds from the start of Unix time to its first Monday.
FIRST_MONDAY = 4 * 86_400
MEASURED = ("energy_kcal_value", "sugars_value", "nova_group")


def _week(at: str) -> Column:
    """Number of the week (Monday to Sunday, UTC) that holds a time."""
    return F.floor((F.unix_seconds(at) - FIRST_MONDAY) / WEEK)


def _start(week: str) -> Column:
    return F.timestamp_seconds(F.col(week) * WEEK + FIRST_MONDAY).alias("week_start")


def weekly_kpi_backfill(rows: DataFrame) -> DataFrame:
    """One row per week with feed rows: the dashboard's figures over the catalogue of that time.

    Only rows fetched before the week's end count, for first copies and medians
    too, so later deliveries never change a past week. ``new_products`` counts
    codes that the week before did not have. Rows without a time belong to no
    week.

    The catalogue isn't rebuilt for each week. A code's first copy changes only
    when an earlier arrival turns up, so each copy stands for a range of weeks.
    Counts of equal values per range then give every week's medians and means.
    """
    dated = rows.where("fetched_at IS NOT NULL").withColumn("week", _week("fetched_at"))
    weeks = materialize(
        dated.select("week").distinct().withColumn("place", F.row_number().over(Window.orderBy("week")))
    )
    per_week = first_arrivals(dated, ["product_code", "week"])
    by_code = Window.partitionBy("product_code").orderBy("week")
    before = F.min("ingest_seq").over(by_code.rowsBetween(Window.unboundedPreceding, -1))
    complete = F.col("product_name").isNotNull() & F.col("brands").isNotNull()
    copies = (
        coerce_nutrients(per_week, MEASURED)
        .select("product_code", "week", "ingest_seq", complete.alias("complete"), *MEASURED)
        .withColumn("before", before)
        .where("before IS NULL OR ingest_seq < before")
        .join(weeks, "week")
        .select(
            "place",
            F.lead("place").over(by_code).alias("until"),
            "complete",
            (F.col("complete") & ~F.coalesce(F.lag("complete").over(by_code), F.lit(False))).alias("is_new"),
            *MEASURED,
        )
        .where("complete")
    )
    copies = materialize(copies)

    last = weeks.agg(F.max("place").alias("last"))
    counted = (
        copies.unpivot(["place", "until"], list(MEASURED), "nutrient", "value")
        .groupBy("place", "until", "nutrient", "value")
        .agg(F.count("*").alias("copies"))
        .join(last)
        .select(
            F.explode(F.sequence("place", F.coalesce(F.col("until") - 1, "last"))).alias("place"), "nutrient", "value", "copies"
        )
        .groupBy("place", "nutrient", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    medians = (
        counted.where("value IS NOT NULL")
        .groupBy("place", "nutrient")
        .agg(F.percentile("value", 0.5, F.col("copies")).alias("median"))
    )
    filled = counted.join(medians, ["place", "nutrient"], "left").withColumn("value", F.coalesce("value", "median"))
    of = {n: F.when(F.col("nutrient") == n, F.col("value")) for n in MEASURED}
    products = F.sum(F.when(F.col("nutrient") == MEASURED[2], F.col("copies")))
    processed = F.sum(F.when(of["nova_group"] == schema.ULTRA_PROCESSED_NOVA_GROUP, F.col("copies")))
    figures = filled.groupBy("place").agg(
        products.alias("total_products"),
        rounded_mean(of["energy_kcal_value"], F.col("copies")).alias("avg_calories"),
        rounded_mean(of["sugars_value"], F.col("copies")).alias("avg_sugars"),
        round_half_even(percent(F.coalesce(processed, F.lit(0)), products), 2).alias("ultra_processed_pct"),
    )
    added = copies.where("is_new").groupBy("place").agg(F.count("*").alias("new_products"))
    none = F.lit(0).cast("long")
    return weeks.join(figures, "place", "left").join(added, "place", "left").select(
        _start("week"),
        F.coalesce("total_products", none).alias("total_products"),
        F.coalesce("new_products", none).alias("new_products"),
        "avg_calories",
        "avg_sugars",
        "ultra_processed_pct",
    )


# Reference SQL (DuckDB) over a view product_rows: first copies and medians anew for every week.
WEEKLY_KPI_BACKFILL_SQL = f"""
WITH weeks AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start) AS place
    FROM (SELECT DISTINCT date_trunc('week', fetched_at) AS week_start FROM product_rows WHERE fetched_at IS NOT NULL)
), copies AS (
    SELECT place, week_start, p.* FROM weeks JOIN product_rows p ON fetched_at < week_start + INTERVAL 7 DAY
    WHERE product_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place, product_code ORDER BY ingest_seq) = 1
), complete AS (
    SELECT place, product_code, {", ".join(f"{number_sql(n)} AS {n}" for n in MEASURED)}
    FROM copies WHERE product_name IS NOT NULL AND brands IS NOT NULL
), filled AS (
    SELECT place, product_code, {", ".join(f"coalesce({n}, median({n}) OVER (PARTITION BY place)) AS {n}" for n in MEASURED)}
    FROM complete
), figures AS (
    SELECT place, count(*) AS total_products, {rounded_mean_sql("energy_kcal_value")} AS avg_calories,
           {rounded_mean_sql("sugars_value")} AS avg_sugars,
           round_even(10000.0 * count(*) FILTER (WHERE nova_group = 4) / count(*), 0) / 100 AS ultra_processed_pct
    FROM filled GROUP BY place
), added AS (
    SELECT a.place, count(*) AS new_products FROM complete a LEFT JOIN complete b
    ON a.product_code = b.product_code AND b.place = a.place - 1 WHERE b.place IS NULL GROUP BY a.place
)
SELECT week_start, coalesce(total_products, 0) AS total_products, coalesce(new_products, 0) AS new_products,
       avg_calories, avg_sugars, ultra_processed_pct
FROM weeks LEFT JOIN figures USING (place) LEFT JOIN added USING (place)
"""


def weekly_nutrient_drift(rows: DataFrame) -> DataFrame:
    """One row per week and nutrient column: how its delivered values differ from those of all earlier weeks.

    ``missing_share`` is the share of the week's rows without a number. ``drift``
    is the largest distance between the cumulative distributions of the week's
    values and of all earlier ones (Kolmogorov-Smirnov): 0 for equal ones, 1 for
    fully separate ones, null when either has no value. Every feed row with a
    time counts, repeats included.

    Equal values are counted first, so later steps see distinct values per week.
    """
    parsed = coerce_nutrients(rows.where("fetched_at IS NOT NULL"))
    counts = materialize(
        parsed.select(_week("fetched_at").alias("week"), *schema.NUTRIENTS)
        .unpivot("week", list(schema.NUTRIENTS), "column_name", "value")
        .groupBy("week", "column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    shares = counts.groupBy("week", "column_name").agg(
        (F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("missing_share")
    )
    weeks = counts.select("week").distinct()
    values = counts.where("value IS NOT NULL")
    # Each value in every week from its first on, with its rows in that week and before it.
    firsts = values.groupBy("column_name", "value").agg(F.min("week").alias("first"))
    before = Window.partitionBy("column_name", "value").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    seen = (
        firsts.join(F.broadcast(weeks), F.col("week") >= F.col("first"))
        .join(values, ["week", "column_name", "value"], "left")
        .select("week", "column_name", "value", F.coalesce("n", F.lit(0)).alias("now"))
        .withColumn("earlier", F.coalesce(F.sum("now").over(before), F.lit(0)))
    )
    whole = Window.partitionBy("week", "column_name")
    up_to = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    distance = F.abs(
        F.try_divide(F.sum("now").over(up_to), F.sum("now").over(whole))
        - F.try_divide(F.sum("earlier").over(up_to), F.sum("earlier").over(whole))
    )
    drifts = seen.select("week", "column_name", distance.alias("distance")).groupBy("week", "column_name").agg(
        F.max("distance").alias("drift")
    )
    return shares.join(drifts, ["week", "column_name"], "left").select(_start("week"), "column_name", "missing_share", "drift")


# Reference SQL (DuckDB) over a view product_rows: both shares at every value, counted anew for every week.
WEEKLY_NUTRIENT_DRIFT_SQL = f"""
WITH typed AS (
    SELECT date_trunc('week', fetched_at) AS week_start, {", ".join(f"coalesce({number_sql(n)}, 'nan') AS {n}" for n in schema.NUTRIENTS)}
    FROM product_rows WHERE fetched_at IS NOT NULL
), delivered AS (
    SELECT week_start, column_name, nullif(value, 'nan') AS value, count(*) AS n
    FROM (UNPIVOT typed ON {", ".join(schema.NUTRIENTS)} INTO NAME column_name VALUE value) GROUP BY ALL
), shares AS (
    SELECT week_start, column_name, coalesce(sum(n) FILTER (WHERE value IS NULL), 0) / sum(n) AS missing_share
    FROM delivered GROUP BY ALL
), steps AS (
    SELECT s.week_start, s.column_name, x.value,
           sum(d.n) FILTER (WHERE d.week_start = s.week_start AND d.value <= x.value) AS now,
           sum(d.n) FILTER (WHERE d.week_start < s.week_start AND d.value <= x.value) AS earlier
    FROM shares s JOIN (SELECT DISTINCT column_name, value FROM delivered WHERE value IS NOT NULL) x USING (column_name)
    JOIN delivered d ON d.column_name = s.column_name AND d.week_start <= s.week_start AND d.value IS NOT NULL GROUP BY ALL
), drifts AS (
    SELECT week_start, column_name, max(abs(coalesce(now, 0) / all_now - coalesce(earlier, 0) / all_earlier)) AS drift
    FROM (SELECT *, max(now) OVER w AS all_now, max(earlier) OVER w AS all_earlier FROM steps
          WINDOW w AS (PARTITION BY week_start, column_name)) GROUP BY ALL
)
SELECT week_start, column_name, missing_share, drift FROM shares LEFT JOIN drifts USING (week_start, column_name)
"""
