"""Refreshes of a stored catalogue, checked against plain comparisons of full rebuilds. All bodies are made up for the test."""

import datetime
import json
import os

import pytest

from nutriframe import jobs, schema
from nutriframe.plans import refresh, upsert
from nutriframe.plans.pages import enriched_from_pages, parsed_landings
from nutriframe.sources import tables

T0 = datetime.datetime(2026, 1, 20)


def landings(spark, rows):
    """Pages from tuples (landing_id, days fetched after T0, days landed after T0, [(code, name, brands, kcal), ...])."""
    data = []
    for number, fetched, landed, products in rows:
        body = {"products": [
            {"code": c, "product_name": n, "brands": b, "nutriments": {"energy-kcal_value": kcal}} for c, n, b, kcal in products
        ]}
        data.append((number, 1, "chocolates", number, 200, T0 + datetime.timedelta(days=fetched), T0 + datetime.timedelta(days=landed), json.dumps(body)))
    return spark.createDataFrame(data, schema.API_PAGES_SCHEMA)


def test_every_kind_of_change(spark, scratch_dir):
    pages = landings(spark, [
        (1, 5, 5, [("same", "A", "x", 100), ("gone", "A", "x", 5), ("filled", "A", "x", None), ("new name", "A", "x", 200)]),
        # Lands late, but was fetched first: its copies come before those above.
        (2, 1, 20, [("gone", None, "x", 5), ("new name", "B", "x", 200), ("added", "A", "x", 900), ("more", "A", "x", 901)]),
    ])
    refresh.store_catalogue(refresh.landed_until(pages), scratch_dir)
    before = jobs.products_per_brand(spark, scratch_dir).collect()
    assert before[0]["product_count"] == 4
    report = {r["product_code"]: (r["change"], r["changed_columns"]) for r in refresh.refresh_stored_catalogue(pages, scratch_dir).collect()}
    assert report == {
        "added": ("added", None),
        "more": ("added", None),
        "gone": ("removed", None),
        "new name": ("changed", "product_name"),
        "filled": ("refilled", "energy_kcal_value,calorie_category"),
    }
    assert refresh.refresh_stored_catalogue(pages, scratch_dir).count() == 0
    assert jobs.products_per_brand(spark, scratch_dir).collect()[0]["product_count"] == 5


def test_report_equals_a_comparison_of_rebuilds(spark, small_dir, scratch_dir):
    pages = jobs.api_pages(spark, small_dir)
    report = {r["product_code"]: r for r in jobs.refresh_stored_catalog(spark, small_dir, scratch_dir).collect()}
    old, new = (
        {r["product_code"]: r.asDict() for r in enriched_from_pages(parsed_landings(p)).collect()}
        for p in (refresh.landed_until(pages), pages)
    )
    assert set(report) == {c for c in old.keys() | new.keys() if old.get(c) != new.get(c)}
    for code, row in report.items():
        if code in old and code in new:
            assert row["changed_columns"] == ",".join(c for c in schema.ENRICHED_COLUMNS if old[code][c] != new[code][c])
    assert {r["product_code"]: r.asDict() for r in upsert.stored_enriched(spark, scratch_dir).collect()} == new


def test_stopped_refresh_leaves_the_old_catalogue_and_can_be_rerun(spark, scratch_dir, monkeypatch):
    pages = landings(spark, [(1, 0, 0, [("a", "A", "x", 1)]), (2, 1, 9, [("b", "B", "x", 2)])])
    refresh.store_catalogue(refresh.landed_until(pages), scratch_dir)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(tables.time, "time", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_stored_catalogue(pages, scratch_dir)
    assert [r["product_code"] for r in tables.read_tables(spark, scratch_dir).p.collect()] == ["a"]
    assert [tuple(r)[:2] for r in refresh.refresh_stored_catalogue(pages, scratch_dir).collect()] == [("b", "added")]


def test_monthly_versions_keep_the_latest_and_nothing_else_goes(spark, scratch_dir):
    other = os.path.join(scratch_dir, "notes.txt")
    with open(other, "w") as file:
        file.write("not a table")
    pages = landings(spark, [(n, 30 * n, 30 * n, [(str(n), "A", "x", 100 * n)]) for n in range(5)])
    found = refresh.monthly_versions(pages, scratch_dir, keep=2).orderBy("version").collect()
    assert [(r["version"], r["landed_before"], r["total_products"], r["avg_calories"]) for r in found] == [
        (4, datetime.datetime(2026, 5, 1), 4, 150.0),
        (5, datetime.datetime(2026, 6, 1), 5, 200.0),
    ]
    assert tables.read_tables(spark, scratch_dir, version=4).p.count() == 4
    assert len(os.listdir(os.path.join(scratch_dir, "product_info"))) == 2 and os.path.exists(other)
    with pytest.raises(ValueError):
        refresh.monthly_versions(pages, scratch_dir, keep=1)
    assert refresh.monthly_versions(pages.limit(0), os.path.join(scratch_dir, "empty")).count() == 0
