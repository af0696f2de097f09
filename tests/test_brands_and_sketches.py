import random
from collections import Counter

import pytest

from helpers import feed_rows
from nutriframe import jobs
from nutriframe.plans import approximate, brands
from nutriframe.plans.catalog import brand_count, products_per_brand
from nutriframe.operators.sketches import heavy_hitters


def _union_find_families(lists):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for items in lists:
        for b in items:
            find(b)
        for b in items[1:]:
            ra, rb = find(items[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for b in parent:
        groups.setdefault(find(b), []).append(b)
    out = {}
    for members in groups.values():
        for b in members:
            out[b] = (min(members), len(members))
    return out


def test_brand_families_match_union_find(spark):
    # Made-up brand lists: a chain a-b, b-c, c-d spread over lists, a star, singletons and blank parts.
    texts = ["A, b", " B,c ", "c ,D", "x,y,z", "z", "solo", ", ,Lone", "q, q", "Ä, a"]
    rows = feed_rows(spark, [(i, f"{i:04d}", "n", t, {}) for i, t in enumerate(texts)] + [(99, "0099", "n", None, {})])
    got = {r["brand"]: (r["family"], r["family_size"]) for r in brands.brand_families(rows).collect()}
    lists = []
    for t in texts:
        parts = [p.strip().lower() for p in t.split(",")]
        lists.append(list(dict.fromkeys(p for p in parts if p)))
    assert got == _union_find_families([x for x in lists if x])


def test_brand_families_long_chain(spark):
    chain = [f"b{i:03d}, b{i + 1:03d}" for i in range(0, 60)]
    rows = feed_rows(spark, [(i, f"{i:04d}", "n", t, {}) for i, t in enumerate(chain)])
    got = brands.brand_families(rows).collect()
    assert {r["family"] for r in got} == {"b000"} and {r["family_size"] for r in got} == {61}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    items = ["hot"] * 3000 + ["warm"] * 400 + [f"cold{rng.randint(0, 5000)}" for _ in range(6600)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "brand string").repartition(7)
    counters = 50
    got = {r["item"]: r["count"] for r in heavy_hitters(df, "brand", counters).collect()}
    exact = Counter(items)
    bound = len(items) / (counters + 1)
    for item, count in exact.items():
        if count > bound:
            assert item in got
    for item, estimate in got.items():
        assert exact[item] - bound <= estimate <= exact[item]


def test_approx_distinct_counts_empty_text_and_skips_null(spark):
    from nutriframe.operators.sketches import approx_distinct

    rows = [("",), (None,), ("a",), ("a",), (" a",), ("B",), ("",)] + [(f"x{i}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "brand string").repartition(5)
    got = approx_distinct(df, "brand")
    assert got.schema["estimate"].dataType.simpleString() == "bigint"
    estimate = got.first()[0]
    exact = 20004
    assert abs(estimate - exact) <= 0.02 * exact
    small = approx_distinct(spark.createDataFrame(rows[:7], "brand string"), "brand").first()[0]
    assert small == 4


def test_approximate_brand_figures(spark, small_dir):
    p = jobs.catalogue(spark, small_dir).p
    exact = brand_count(p).first()[0]
    estimate = approximate.approx_brand_count(p).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact
    counts = {r["brand"]: r["product_count"] for r in products_per_brand(p).collect()}
    n = sum(counts.values())
    top = {r["brand"]: r["approx_count"] for r in approximate.approx_top_brands(p).collect()}
    for brand, count in counts.items():
        if count >= 0.01 * n:
            assert brand in top
        if brand in top:
            assert count >= 0.005 * n
            assert abs(top[brand] - count) <= 0.001 * n


def test_approximate_quantiles_rank_error(spark, small_dir):
    from pyspark.sql import functions as F

    e = jobs.enriched_products(spark, small_dir)
    for r in approximate.approx_calorie_quartiles(e).collect():
        values = sorted(
            x[0] for x in e.where(F.col("calorie_category") == r["calorie_category"]).select("energy_kcal_value").collect()
        )
        n = len(values)
        for p, v in ((0.25, r["approx_q1"]), (0.5, r["approx_median"]), (0.75, r["approx_q3"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_brand_profile_agrees_with_catalogue(spark, small_dir):
    profile = {r["brand"]: r for r in jobs.brand_nutrient_profile(spark, small_dir).collect()}
    per_brand = {r["brand"]: r["product_count"] for r in jobs.products_per_brand(spark, small_dir).collect()}
    assert {b: r["product_count"] for b, r in profile.items()} == per_brand
    ultra = {r["brand"]: r["product_count"] for r in jobs.ultra_processed_per_brand(spark, small_dir).collect()}
    assert {b: r["ultra_count"] for b, r in profile.items() if r["ultra_count"] > 0} == ultra


@pytest.mark.parametrize("share", [0.01])
def test_top_brands_share_parameter(spark, small_dir, share):
    p = jobs.catalogue(spark, small_dir).p
    assert approximate.approx_top_brands(p, share=share).count() >= 1
