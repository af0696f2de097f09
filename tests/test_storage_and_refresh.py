import os

import pytest

from helpers import same_rows
from nutriframe import jobs, schema
from nutriframe.plans import enrich, upsert
from nutriframe.sources.feed import read_product_rows, table_path
from nutriframe.sources import tables
from nutriframe.sources.tables import current_snapshot, read_tables, write_tables

METRICS = ("0.5D AS sugar_to_carb_ratio", "'Low' AS calorie_category", "'Low Sugar' AS sugar_category", "'No' AS is_ultra_processed")


def test_write_twice_replaces_and_keeps_one_code_set(spark, small_dir, scratch_dir):
    e = jobs.enriched_products(spark, small_dir)
    n = e.count()
    first = {r["table_name"]: r["row_count"] for r in write_tables(e, scratch_dir).collect()}
    assert first == {"product_info": n, "nutrient_info": n, "derived_metrics": n}
    write_tables(e, scratch_dir)
    assert current_snapshot(spark, scratch_dir) == 2
    t = read_tables(spark, scratch_dir)
    codes = [set(r[0] for r in x.select("product_code").collect()) for x in (t.p, t.n, t.d)]
    assert codes[0] == codes[1] == codes[2] and len(codes[0]) == n
    assert same_rows(upsert.stored_enriched(spark, scratch_dir).collect(), e.collect())


def test_upsert_batches_equal_full_rebuild_after_each_batch(spark, small_dir, scratch_dir):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    parts = upsert.split_by_arrival(rows, [0.4, 0.3, 0.3])
    assert sum(p.count() for p in parts) == rows.count()
    seen = None
    for part in parts:
        seen = part if seen is None else seen.unionByName(part)
        stored = upsert.merge_batch(part, scratch_dir).collect()
        assert same_rows(stored, enrich.enrich_products(seen).collect())
    snapshot = current_snapshot(spark, scratch_dir)
    again = upsert.merge_batch(parts[1], scratch_dir).collect()
    assert current_snapshot(spark, scratch_dir) == snapshot + 1
    assert same_rows(again, enrich.enrich_products(rows).collect())


def test_upsert_out_of_order_batch_replaces_later_first_row(spark, small_dir, scratch_dir):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    late, early = upsert.split_by_arrival(rows, [0.5, 0.5])[::-1]
    upsert.merge_batch(late, scratch_dir)
    stored = upsert.merge_batch(early, scratch_dir).collect()
    assert same_rows(stored, enrich.enrich_products(rows).collect())


def test_scratch_is_fresh(scratch_dir):
    assert os.listdir(scratch_dir) == []


def test_refresh_that_stops_before_its_commit(spark, small_dir, scratch_dir, monkeypatch):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    first, second = upsert.split_by_arrival(rows, [0.6, 0.4])
    stored = upsert.merge_batch(first, scratch_dir).collect()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(tables.time, "time", stop)
        with pytest.raises(InterruptedError):
            upsert.merge_batch(second, scratch_dir)
    assert same_rows(upsert.stored_enriched(spark, scratch_dir).collect(), stored)
    again = upsert.merge_batch(second, scratch_dir).collect()
    assert same_rows(again, enrich.enrich_products(rows).collect())


def test_categories_are_stored_as_exact_text(spark, scratch_dir):
    rows = [(c, f"{n}", "name", "brand") for n, c in enumerate(["007", "7", "", None, "a/b=c", " x"])]
    frame = spark.createDataFrame(rows, "category string, product_code string, product_name string, brand string")
    frame = frame.selectExpr("*", *[f"{n}D AS {c}" for n, c in enumerate(schema.NUTRIENTS)], *METRICS)
    write_tables(frame, scratch_dir, partition_by=("category",))
    stored = read_tables(spark, scratch_dir).p
    assert stored.columns[0] == "category"
    assert {(r["category"], r["product_code"]) for r in stored.collect()} == {r[:2] for r in rows}


def test_stored_catalogue_answers_without_the_feed(spark, small_dir, scratch_dir):
    jobs.write_product_tables(spark, small_dir, root=scratch_dir)
    for job in (jobs.top_high_calorie_brands, jobs.dashboard_view):
        assert same_rows(job(spark, scratch_dir).collect(), job(spark, small_dir).collect())


def test_rows_added_to_a_feed_are_seen(spark, small_dir, scratch_dir):
    feed = read_product_rows(spark, table_path(small_dir, "product_rows"))
    uri = f"file:{scratch_dir}"
    feed.limit(40).write.parquet(f"{uri}/product_rows.parquet")
    before = jobs.enriched_products(spark, uri).count()
    feed.write.mode("append").parquet(f"{uri}/product_rows.parquet")
    assert jobs.enriched_products(spark, uri).count() > before
