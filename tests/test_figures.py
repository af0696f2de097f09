"""Hand-worked values of figures that depend on rounding, order or strict parsing."""

import datetime

import pytest
from pyspark.sql import functions as F

from nutriframe.functions import rounded_mean
from nutriframe.operators.boxstats import box_stats
from nutriframe.plans import catalog
from nutriframe.sources import api_pages
from nutriframe.sources.tables import CatalogueTables


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_mean_rounds_exact_ties_to_even(spark, partitions):
    values = [52.3, 52.31] * 13
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(partitions)
    assert df.agg(rounded_mean(F.col("x"))).first()[0] == 52.3
    odd = spark.createDataFrame([(0.01,), (0.02,), (None,)], "x double")
    assert odd.agg(rounded_mean(F.col("x"))).first()[0] == 0.02
    assert odd.agg(rounded_mean(-F.col("x"))).first()[0] == -0.02
    assert odd.where("x > 1").agg(rounded_mean(F.col("x"))).first()[0] is None
    assert spark.createDataFrame([(1e300,), (3e300,)], "x double").agg(rounded_mean(F.col("x"))).first()[0] == 2e300


def test_preview_shows_the_first_rows(spark):
    n = spark.createDataFrame([(str(i), float(i)) for i in range(30)], "product_code string, energy_kcal_value double")
    tables = CatalogueTables(None, n, None)
    preview = catalog.run_catalog_query("q07", tables, 3).collect()
    assert [r["product_code"] for r in preview] == ["29", "28", "27"]


def test_box_stats_by_hand(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    df = spark.createDataFrame([("a", v) for v in values] + [("a", None), (None, 1.0), ("b", None)], "g string, x double")
    assert [tuple(r) for r in box_stats(df, "x", ["g"]).collect()] == [("a", 3.0, 5.0, 7.0, 1.0, 8.0, 1)]


def test_only_complete_json_objects_are_usable(spark):
    # Bodies made up for the test.
    good = '{"products": [{"code": "1"}]}'
    bodies = [good, f" {good}\n", "{'products': []}", f"{good} x", f"{good}{good}", f"{good},{good}", "[]", "null", "1", good[:-1],
              '{"products": [{"nutriments": {"fat_value": NaN}}]}', "{}", '{"products": null}', '{"products": [1, "a"]}']
    at = datetime.datetime(2026, 1, 1)
    rows = [(i, 1, "c", i, 200, at, at, body) for i, body in enumerate(bodies)]
    names = "landing_id long, run_id long, category string, page int, status int, fetched_at timestamp, landed_at timestamp, body string"
    got = {r["landing_id"]: r["reason"] for r in api_pages.with_products(spark.createDataFrame(rows, names)).collect()}
    bad = api_pages.REASON_UNPARSABLE
    none = api_pages.REASON_NO_PRODUCTS
    assert [got[i] for i in range(len(bodies))] == [None, None, *[bad] * 9, none, none, None]
