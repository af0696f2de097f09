"""Streams over a landing folder, stopped after the first files and restarted from the checkpoint."""

import os
import shutil

import pytest

from helpers import same_rows
from nutriframe import schema
from nutriframe.plans import enrich
from nutriframe.sources.api_pages import flatten_products
from nutriframe.sources.feed import read_api_pages, read_filter_picks, read_product_rows, table_path
from nutriframe.streaming import feed as feed_stream
from nutriframe.streaming import pages as pages_stream
from nutriframe.streaming import picks as picks_stream


def _land(df, folder, order_col, parts):
    """Write ``df`` into ``parts`` files in ``folder``, in ``order_col`` order; returns the file groups."""
    ordered = df.orderBy(order_col).collect()
    size = (len(ordered) + parts - 1) // parts
    chunks = [ordered[i : i + size] for i in range(0, len(ordered), size)]
    spark = df.sparkSession
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _staged(spark, scratch_dir, source_df, order_col, parts=3):
    staging = os.path.join(scratch_dir, "staging")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    groups = _land(source_df, staging, order_col, parts)
    return landing, groups


def _release(group, landing):
    # Copy one staged Parquet folder's data files into the watched landing folder.
    for name in sorted(os.listdir(group)):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(group, name), os.path.join(landing, f"{os.path.basename(group)}-{name}"))


def test_stream_ingest_pages_restart(spark, small_dir, scratch_dir):
    pages = read_api_pages(spark, table_path(small_dir, "api_pages"))
    landing, groups = _staged(spark, scratch_dir, pages, "landed_at")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _release(groups[0], landing)
    first = pages_stream.stream_ingest_pages(spark, landing, out, ck).count()
    for g in groups[1:]:
        _release(g, landing)
    final = pages_stream.stream_ingest_pages(spark, landing, out, ck)
    again = pages_stream.stream_ingest_pages(spark, landing, out, ck)
    expected = flatten_products(pages).collect()
    assert 0 < first < len(expected)
    assert same_rows(final.collect(), expected)
    assert again.count() == len(expected)


def test_stream_product_tables_restart(spark, small_dir, scratch_dir):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    landing, groups = _staged(spark, scratch_dir, rows, "ingest_seq")
    root, ck = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "ck")
    _release(groups[0], landing)
    feed_stream.stream_product_tables(spark, landing, root, ck)
    for g in groups[1:]:
        _release(g, landing)
    final = feed_stream.stream_product_tables(spark, landing, root, ck)
    assert same_rows(final.collect(), enrich.enrich_products(rows).collect())


@pytest.mark.parametrize("which", ["rows_per_hour", "pick_counts"])
def test_stream_hourly_counts_restart(spark, small_dir, scratch_dir, which):
    if which == "rows_per_hour":
        source = read_product_rows(spark, table_path(small_dir, "product_rows"))
        run, batch, order = feed_stream.stream_rows_per_hour, feed_stream.rows_per_hour, "ingest_seq"
    else:
        source = read_filter_picks(spark, table_path(small_dir, "filter_picks"))
        run, batch, order = picks_stream.stream_filter_pick_counts, picks_stream.filter_pick_counts, "picked_at"
    landing, groups = _staged(spark, scratch_dir, source, order)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _release(groups[0], landing)
    run(spark, landing, out, ck)
    for g in groups[1:]:
        _release(g, landing)
    final = run(spark, landing, out, ck)
    assert same_rows(final.collect(), batch(source).collect())


def test_schema_of_stream_outputs(spark):
    assert schema.FEED_SCHEMA.fieldNames()[0] == "ingest_seq"


def test_replayed_micro_batch_is_stored_once(spark, scratch_dir):
    from nutriframe.streaming.sinks import committed_rows, write_batch_once

    out = os.path.join(scratch_dir, "once")
    schema_ddl = "k string, n bigint"
    write = write_batch_once(out)
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema_ddl)
    second = spark.createDataFrame([("a", 5)], schema_ddl)
    write(first, 0)
    write(first, 0)  # the same batch again, as after a restart before the checkpoint was committed
    write(second, 1)
    got = sorted(tuple(r) for r in committed_rows(spark, out, schema_ddl).collect())
    assert got == [("a", 1), ("a", 5), ("b", 2)]
    assert committed_rows(spark, os.path.join(scratch_dir, "nothing"), schema_ddl).count() == 0
