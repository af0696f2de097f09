"""Alternatives, merged records and weekly figures against their reference SQL, on made-up rows and the sample tables."""

import datetime
import os
import random

import duckdb
import pytest

from helpers import same_rows
from nutriframe import jobs, schema
from nutriframe.plans import alternatives, history, merge, trends
from nutriframe.plans.enrich import enrich_products, with_catalogue_ctes

START = datetime.datetime(2026, 1, 1)
SQL = {
    jobs.weekly_kpi_backfill: trends.WEEKLY_KPI_BACKFILL_SQL,
    jobs.healthier_alternatives: with_catalogue_ctes(alternatives.HEALTHIER_ALTERNATIVES_SQL),
    jobs.merge_product_sources: merge.merged_products_sql(),
    jobs.healthiest_products: with_catalogue_ctes(alternatives.HEALTHIEST_PRODUCTS_SQL),
    jobs.weekly_nutrient_drift: trends.WEEKLY_NUTRIENT_DRIFT_SQL,
}


def reference(folder, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("product_rows", "api_pages", "label_entries"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}{'/*.parquet' if os.path.isdir(path) else ''}'")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("job", SQL)
def test_sample_tables(spark, small_dir, job):
    assert same_rows(job(spark, small_dir).collect(), reference(small_dir, SQL[job]))


def feed(spark, rows):
    """Feed rows from tuples (ingest_seq, hours after START, category, code, name, brands, {nutrient: text})."""
    return spark.createDataFrame(
        [(seq, START + datetime.timedelta(hours=hours), category, code, name, brands, *[values.get(n) for n in schema.NUTRIENTS])
         for seq, hours, category, code, name, brands, values in rows],
        schema.FEED_SCHEMA,
    )


def test_weeks_with_late_and_incomplete_copies(spark, scratch_dir):
    rng = random.Random(3)
    rows = feed(spark, [
        (seq, rng.choice([0, 5, 500, 700, 1500, 1510, 4000]), "c", rng.choice([None, *"abcdefgh"]), rng.choice([None, "n", "n"]), "x",
         {"energy_kcal_value": rng.choice([None, "1", "2.5", "x", "400"]), "sugars_value": rng.choice([None, "0.005", "3"]),
          "nova_group": rng.choice([None, "4", "3"])})
        for seq in rng.sample(range(10_000), 60)
    ])
    rows.write.parquet(os.path.join(scratch_dir, "product_rows.parquet"))
    assert same_rows(jobs.weekly_kpi_backfill(spark, scratch_dir).collect(), reference(scratch_dir, trends.WEEKLY_KPI_BACKFILL_SQL))
    nothing = trends.weekly_kpi_backfill(feed(spark, [(1, 0, "c", None, "n", "x", {})])).collect()
    assert [tuple(r)[1:] for r in nothing] == [(0, 0, None, None, None)]
    assert trends.weekly_kpi_backfill(feed(spark, [])).count() == 0


def test_alternatives_of_short_and_long_names(spark, scratch_dir):
    """Names of up to 14 words, so that both ways of finding common words take part."""
    rng = random.Random(4)
    sweet = {"energy_kcal_value": "600", "sugars_value": "50", "nova_group": "4"}
    mild = {"energy_kcal_value": "100", "nova_group": "1"}
    rows = feed(spark, [
        (seq, 0, rng.choice("pq"), f"{seq:03}", " ".join(rng.choices("abcdefghijklmnoP", k=rng.choice([0, 1, 2, 4, 9, 14]))), "x",
         sweet if seq % 3 else mild | {"sugars_value": rng.choice("123")})
        for seq in range(150)
    ])
    rows.write.parquet(os.path.join(scratch_dir, "product_rows.parquet"))
    found = alternatives.healthier_alternatives(enrich_products(rows), rows).collect()
    assert len(found) == 100 and sum(r["alternative_code"] is None for r in found) > 5
    assert same_rows(found, reference(scratch_dir, SQL[jobs.healthier_alternatives]))


def test_unbeaten_products_with_ties(spark, scratch_dir):
    rng = random.Random(6)
    for name in ("few values", "many values"):
        values = [str(n) for n in range(-1, 4 if name == "few values" else 90)]
        rows = feed(spark, [
            (seq, 0, rng.choice("pq"), f"{seq:03}", "n", "x",
             {"energy_kcal_value": rng.choice(values), "sugars_value": rng.choice(values), "nova_group": rng.choice("1234")})
            for seq in range(120)
        ])
        folder = os.path.join(scratch_dir, name)
        rows.write.parquet(os.path.join(folder, "product_rows.parquet"))
        found = alternatives.healthiest_products(enrich_products(rows), rows).collect()
        assert found and same_rows(found, reference(folder, SQL[jobs.healthiest_products]))


def test_drift_of_equal_and_separate_weeks(spark):
    rows = feed(spark, [
        (seq, hours, "c", None, None, None, {"fat_value": fat})
        for seq, (hours, fat) in enumerate([(0, "1"), (1, "2"), (200, "2"), (201, "1"), (400, "7"), (401, "n/a"), (600, None)])
    ])
    found = trends.weekly_nutrient_drift(rows).where("column_name = 'fat_value'").orderBy("week_start").collect()
    assert [(r["missing_share"], r["drift"]) for r in found] == [(0.0, None), (0.0, 0.0), (0.5, 1.0), (1.0, None)]
    assert trends.weekly_nutrient_drift(rows.limit(0)).count() == 0


def test_reformulated_products(spark):
    rows = feed(spark, [
        (seq, seq, "c", code, "n", brand, {"sugars_value": sugars})
        for seq, (code, brand, sugars) in enumerate([
            ("a", "old", "50"), ("a", "new", None), ("a", "new", "10"), ("b", "new", None), ("b", "new", "30"),
            ("c", "new", "40"), ("c", "new", "41"), ("d", None, "9"), ("e", "new", "x"),
        ])
    ])
    (row,) = history.brand_reformulation(history.product_history(rows)).collect()
    assert tuple(row) == ("new", 3, 1, 1, 1, 1, 40.0, 27.0)


def test_merge_takes_the_latest_known_value_of_each_field(spark):
    def page(number, code, name, brands, kcal):
        body = f'{{"products": [{{}}, {{"code": "{code}", "product_name": "{name}", "brands": "{brands}", "nutriments": {{"energy-kcal_value": {kcal}}}}}]}}'
        return (number, 1, "c", 1, 200, START, START, body)

    rows = feed(spark, [
        (1, 0, "c", "tie", "feed", " ", {"energy_kcal_value": "1"}),
        (2, 0, "c", "tie", "feed later", None, {"energy_kcal_value": "1,5", "fat_value": "7"}),
        (3, -9, "c", "tie", "older", "Older", {"fat_value": "8", "salt_value": "9"}),
        (4, 0, "c", "no brand", "n", None, {}),
        (5, 0, "c", None, "n", "b", {}),
    ])
    pages = spark.createDataFrame([page(1, "tie", "api", "Api, x", 2), page(2, "api only", " ", "b", 3)], schema.API_PAGES_SCHEMA)
    labels = spark.createDataFrame(
        [(1, START, "tie", "label"), (2, START, "label only", "b"), (3, START, None, "b")], schema.LABEL_ENTRIES_SCHEMA
    )
    (row,) = merge.merge_product_sources(rows, pages, labels).collect()
    assert (row["product_code"], row["product_name"], row["brand"]) == ("tie", "feed later", "api")
    assert (row["energy_kcal_value"], row["fat_value"], row["salt_value"], row["fiber_value"]) == (1.0, 7.0, 9.0, None)
    assert (row["feed_rows"], row["api_rows"], row["label_rows"]) == (3, 1, 1)
