"""Misspelt brands against a comparison of all pairs, and dashboard visits against their reference SQL. All rows are made up."""

import datetime
import os
import random
import unicodedata

import duckdb

from helpers import same_rows
from nutriframe import jobs, schema
from nutriframe.operators.prefix import ranks
from nutriframe.plans.label_brands import match_label_brands
from nutriframe.streaming.visits import DASHBOARD_VISITS_SQL

START = datetime.datetime(2026, 1, 1)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected_matches(known, typed):
    found = {}
    for brand in set(typed) - set(known) - {"", None}:
        text = unicodedata.normalize("NFC", brand)
        ways = [(distance(text, unicodedata.normalize("NFC", k)), -known.count(k), k) for k in set(known) - {"", None}]
        edits, _, best = min(ways)
        found[brand] = (best, edits) if edits <= min(2, len(text) // 4) else (None, None)
    return found


def misspelt(rng, text):
    for _ in range(rng.randint(0, 3)):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randint(0, 1) :]
    return text


def test_misspelt_brands(spark):
    rng = random.Random(8)
    brands = ["".join(rng.choices("abcdeé ", k=n)).strip() for n in (*range(1, 30), *range(3, 20), 60)]
    known = [rng.choice([*brands, None, ""]) for _ in range(120)]
    typed = [misspelt(rng, rng.choice(brands)).strip() for _ in range(400)] + ["", None, "é", unicodedata.normalize("NFD", "éaéaéaéa")]
    typed = [t if t is None else unicodedata.normalize(rng.choice(["NFC", "NFD"]), t) for t in typed]
    enriched = spark.createDataFrame([(k,) for k in known], "brand string")
    labels = spark.createDataFrame([(n, START, "1", t and f" {t.upper()} ,x") for n, t in enumerate(typed)], schema.LABEL_ENTRIES_SCHEMA)
    found = {r["brand"]: r for r in match_label_brands(enriched, labels).collect()}
    expected = expected_matches(known, typed)
    assert {b: (r["likely_brand"], r["edits"]) for b, r in found.items()} == expected
    assert all(r["label_rows"] == typed.count(b) for b, r in found.items())
    assert sum(edits == 2 for _, edits in expected.values()) > 20


def picks(spark, rows):
    return spark.createDataFrame(
        [(session, START + datetime.timedelta(hours=hours), "All", "All", "All", None) for session, hours in rows], schema.FILTER_PICKS_SCHEMA
    )


def test_visits_with_late_picks_and_a_restart(spark, scratch_dir):
    rng = random.Random(9)
    rows = [(rng.randint(1, 4), rng.choice([*range(0, 900, 12), 24.0, 47.99])) for _ in range(90)]
    source, root = (os.path.join(scratch_dir, name) for name in ("in", "out"))
    folder = os.path.join(source, "filter_picks.parquet")
    picks(spark, rows[:50]).coalesce(1).write.parquet(folder)
    first = jobs.stream_dashboard_visits(spark, source, root)
    assert first.agg({"picks": "sum"}).first()[0] == 50
    picks(spark, rows[50:]).coalesce(1).write.mode("append").parquet(folder)
    found = jobs.stream_dashboard_visits(spark, source, root).collect()
    con = duckdb.connect()
    con.sql(f"CREATE VIEW filter_picks AS SELECT * FROM '{folder}/*.parquet'")
    assert same_rows(found, con.sql(DASHBOARD_VISITS_SQL).fetchall())
    assert same_rows(jobs.stream_dashboard_visits(spark, source, root).collect(), found)


def test_ranks_without_a_window_over_a_whole_group(spark):
    values = [(group, f"{n:03}") for group, size in (("a", 70), ("b", 1), ("c", 30)) for n in range(size)]
    random.Random(1).shuffle(values)
    for ranges in (1, 4, 50):
        ranked = ranks(spark.createDataFrame(values, "g string, v string"), "g", "v", ranges=ranges).collect()
        assert sorted((r["g"], r["v"], r["rank"]) for r in ranked) == sorted((g, v, int(v) + 1) for g, v in values)
