import datetime

from pyspark.sql import functions as F

from helpers import feed_rows
from nutriframe import jobs, schema
from nutriframe.plans import quality
from nutriframe.sources.feed import read_product_rows, table_path


def test_rejects_and_kept_codes_cover_the_feed(spark, small_dir):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    rejects = quality.clean_rejects(rows).count()
    kept = jobs.enriched_products(spark, small_dir).count()
    assert rejects + kept == rows.count()


def test_raw_profile_counts_sum_to_rows(spark, small_dir):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    n = rows.count()
    for r in quality.raw_quality_profile(rows).collect():
        assert r["null_count"] + r["number_count"] + r["bad_count"] == n


def test_late_arrivals_match_brute_force(spark):
    base = datetime.datetime(2026, 2, 1)
    offsets_h = [0, 1, 5, 2.5, 6, 3.9, 4.1, 10, 7.9, 8.1, 0.5]
    # Made-up feed rows; ingest_seq has gaps and the rows are shuffled across partitions.
    rows = feed_rows(spark, [(i * 7 + 3, f"{i:04d}", "n", "b", {}) for i in range(len(offsets_h))])
    times = {i * 7 + 3: base + datetime.timedelta(hours=h) for i, h in enumerate(offsets_h)}
    mapping = spark.createDataFrame(list(times.items()), "ingest_seq long, t timestamp")
    rows = rows.join(mapping, "ingest_seq").withColumn("fetched_at", F.col("t")).drop("t").repartition(3)
    from nutriframe.operators import prefix

    got = {r["ingest_seq"]: (r["prior_max"], r["delay_seconds"]) for r in
           quality.late_arrivals_report(rows).collect()}
    expected = {}
    seqs = sorted(times)
    for k, s in enumerate(seqs):
        if k == 0:
            continue
        prior = max(times[x] for x in seqs[:k])
        if times[s] < prior - datetime.timedelta(hours=2):
            expected[s] = (prior, int((prior - times[s]).total_seconds()))
    assert got == expected
    assert prefix.prior_max(rows.select("ingest_seq", "fetched_at"), "ingest_seq", "fetched_at", ranges=4).count() == len(seqs)


def test_duplicate_report_versions(spark):
    nutrients = {c: "1" for c in schema.NUTRIENTS}
    rows = feed_rows(
        spark,
        [
            (1, "A", "x", "b", nutrients),
            (2, "A", "x", "b", nutrients),
            (3, "A", "x", "b", {**nutrients, "fat_value": None}),
            (4, "A", None, "b", nutrients),
            (5, "B", "x", "b", nutrients),
            (6, None, "x", "b", nutrients),
            (7, None, "x", "b", nutrients),
        ],
    )
    got = [tuple(r) for r in quality.duplicate_codes_report(rows).collect()]
    assert got == [("A", 4, 1, 4, 3)]
