"""Product history and accent variants against plain-Python versions on built rows."""

import datetime
import random

import pytest

from nutriframe import jobs, schema
from nutriframe.plans.brands import brand_accent_variants
from nutriframe.plans.history import FIELDS, product_history

START = datetime.datetime(2026, 1, 1)


def feed(spark, rows):
    """Feed rows from tuples (ingest_seq, hours after START or None, code, name, brands, sugars)."""
    data = [
        (seq, None if hours is None else START + datetime.timedelta(hours=hours), "chocolates", code, name, brands)
        + tuple(sugars if n == "sugars_value" else None for n in schema.NUTRIENTS)
        for seq, hours, code, name, brands, sugars in rows
    ]
    return spark.createDataFrame(data, schema.FEED_SCHEMA)


def versions(df):
    return sorted(
        (r["product_code"], r["version"], r["valid_from"], r["valid_to"], r["deliveries"], r["product_name"], r["brand"], r["sugars_value"])
        for r in df.collect()
    )


def at(hours):
    return START + datetime.timedelta(hours=hours)


def test_versions_by_hand(spark):
    rows = [
        (1, 0, "a", "Bar", None, "10"),
        (5, 1, "a", None, None, "10.0"),  # no news, and the same number
        (2, 500, "a", "Bar", " ÜNI ,x", None),  # the brand becomes known in a later block
        (3, 900, "a", "", "üni", None),  # empty text is a value
        (9, 400, "a", None, None, "1,5"),  # not a number, so no news; arrives late
        (4, 3, "b", None, None, None),
        (6, 3, None, "no code", None, None),
    ]
    assert versions(product_history(feed(spark, rows))) == [
        ("a", 1, at(0), at(500), 3, "Bar", None, 10.0),
        ("a", 2, at(500), at(900), 1, "Bar", "üni", 10.0),
        ("a", 3, at(900), None, 1, "", "üni", 10.0),
        ("b", 1, at(3), None, 1, None, None, None),
    ]
    assert product_history(feed(spark, [])).count() == 0


@pytest.mark.parametrize(
    "block_days, busy_rows", [(1, 0), (7, 0), (10_000, 0), (7, 150), (7, 100_000)], ids=["1", "7", "10000", "some busy", "none busy"]
)
def test_versions_match_python(spark, block_days, busy_rows):
    rng = random.Random(5)
    rows = [
        (seq, rng.choice([None, *range(0, 2000, 7)]), rng.choice("aaaab"), rng.choice([None, "x", "y"]),
         rng.choice([None, None, "p", "q"]), rng.choice([None, None, "1", "2"]))
        for seq in range(300)
    ]
    expected = []
    for code in "ab":
        known, found = [None] * 3, []
        for _, hours, _, *values in sorted((r for r in rows if r[2] == code), key=lambda r: (-1 if r[1] is None else r[1], r[0])):
            now = [old if new is None else new for old, new in zip(known, values)]
            if not found or now != known:
                found.append([None if hours is None else at(hours), 0, now])
            found[-1][1] += 1
            known = now
        ends = [f[0] for f in found[1:]] + [None]
        for number, ((begin, count, (name, brand, sugars)), end) in enumerate(zip(found, ends), 1):
            expected.append((code, number, begin, end, count, name, brand, None if sugars is None else float(sugars)))
    got = {v[:2]: v for v in ((r["product_code"], r["version"], r["valid_from"], r["valid_to"], r["deliveries"], r["product_name"],
                               r["brand"], r["sugars_value"]) for r in product_history(feed(spark, rows), block_days, busy_rows).collect())}
    assert got == {v[:2]: v for v in expected}


def test_ordinary_products_are_shuffled_and_sorted_once(spark):
    found = product_history(feed(spark, [(1, 0, "a", "Bar", None, "10"), (2, 1, "b", "Bar", None, "10")]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_history_keeps_every_delivery(spark, small_dir):
    found = jobs.product_history(spark, small_dir)
    assert found.columns == ["product_code", "version", "valid_from", "valid_to", "deliveries", *FIELDS]
    assert found.agg({"deliveries": "sum"}).first()[0] == jobs.product_rows(spark, small_dir).where("product_code IS NOT NULL").count()


def test_accent_variants(spark):
    rows = feed(spark, [(n, n, "a", "x", brands, None) for n, brands in enumerate(
        ["Ünï", "uni ", "UNI,other", "café", "cafe\u0301", "straße", "strasse", "søt", "sot", None, ""])])
    labels = spark.createDataFrame([(1, START, "a", "ünï"), (2, START, "a", "uní"), (3, START, None, None)], schema.LABEL_ENTRIES_SCHEMA)
    assert sorted(tuple(r) for r in brand_accent_variants(rows, labels).collect()) == sorted([
        ("ünï", "uni", 3, 1, 1), ("uni", "uni", 3, 2, 0), ("uní", "uni", 3, 0, 1),
        ("café", "cafe", 2, 1, 0), ("cafe\u0301", "cafe", 2, 1, 0),
    ])
