"""Consistency checks against plain-Python versions of the same rules on small built rows."""

import math

from pyspark.sql import types as T

from nutriframe import schema
from nutriframe.plans import consistency

MASS = [
    "carbohydrates_value",
    "sugars_value",
    "fat_value",
    "saturated_fat_value",
    "proteins_value",
    "fiber_value",
    "salt_value",
    "sodium_value",
]


def _brute_outliers(rows):
    out = set()
    for r in rows:
        code = r["product_code"]

        def add(rule, nutrient, observed, bound):
            out.add((code, rule, nutrient, round(observed, 6), None if bound is None else round(bound, 6)))

        for n in MASS:
            v = r[n]
            if v is not None and v < 0:
                add("negative", n, v, 0.0)
            if v is not None and v > 100:
                add("above_100g", n, v, 100.0)
        for n, limit in (("energy_kcal_value", 900.0), ("energy_kj_value", 3766.0)):
            v = r[n]
            if v is not None and v < 0:
                add("negative", n, v, 0.0)
            if v is not None and v > limit:
                add("above_energy_of_fat", n, v, limit)
        for part, whole in (("sugars_value", "carbohydrates_value"), ("saturated_fat_value", "fat_value"),
                            ("sodium_value", "salt_value")):
            if r[part] is not None and r[whole] is not None and r[part] > r[whole]:
                add("part_above_whole", part, r[part], r[whole])
        known = [r[n] for n in ("carbohydrates_value", "fat_value", "proteins_value", "fiber_value", "salt_value")
                 if r[n] is not None]
        if len(known) >= 2 and sum(known) > 100:
            add("components_above_100g", "components", sum(known), 100.0)
        kcal, kj = r["energy_kcal_value"], r["energy_kj_value"]
        if kcal is not None and kj is not None and kcal > 0 and kj > 0 and abs(kj - 4.184 * kcal) > 0.1 * 4.184 * kcal:
            add("kj_kcal_mismatch", "energy_kj_value", kj, 4.184 * kcal)
        c, p, f = r["carbohydrates_value"], r["proteins_value"], r["fat_value"]
        if None not in (kcal, c, p, f):
            est = 4 * c + 4 * p + 9 * f + 2 * (r["fiber_value"] or 0.0)
            if abs(kcal - est) > max(50.0, 0.25 * est):
                add("energy_far_from_macros", "energy_kcal_value", kcal, est)
        for n, lo, hi in (("nova_group", 1, 4), ("nutrition_score_fr", -15, 40)):
            v = r[n]
            if v is not None and (v < lo or v > hi or v != math.floor(v)):
                add("out_of_range", n, v, None)
    return out


def _complete_rows():
    base = {n: None for n in schema.NUTRIENTS}
    # Made-up products for the test, each aimed at one rule or edge of a rule.
    cases = {
        "ok": dict(energy_kcal_value=250.0, energy_kj_value=1046.0, carbohydrates_value=30.0, sugars_value=10.0,
                   fat_value=10.0, saturated_fat_value=3.0, proteins_value=10.0, fiber_value=2.0, salt_value=1.0,
                   sodium_value=0.4, nova_group=4.0, nutrition_score_fr=5.0),
        "all_null": {},
        "sugar_gt_carbs": dict(carbohydrates_value=10.0, sugars_value=10.5),
        "sugar_eq_carbs": dict(carbohydrates_value=10.0, sugars_value=10.0),
        "negative_fat": dict(fat_value=-1.0),
        "over_100": dict(proteins_value=100.5),
        "exactly_100": dict(proteins_value=100.0),
        "fat_energy_edge": dict(energy_kcal_value=900.0, energy_kj_value=3766.0),
        "over_fat_energy": dict(energy_kcal_value=900.5, energy_kj_value=4000.0),
        "kj_mismatch": dict(energy_kcal_value=100.0, energy_kj_value=500.0),
        "components": dict(carbohydrates_value=60.0, fat_value=30.0, proteins_value=15.0),
        "one_component": dict(carbohydrates_value=60.0),
        "far_from_macros": dict(energy_kcal_value=600.0, carbohydrates_value=10.0, proteins_value=5.0, fat_value=1.0),
        "nova_fraction": dict(nova_group=2.5),
        "nova_high": dict(nova_group=5.0),
        "score_low": dict(nutrition_score_fr=-16.0),
        "zero_kcal": dict(energy_kcal_value=0.0, energy_kj_value=10.0),
    }
    rows = []
    for code, values in cases.items():
        row = dict(base, product_code=code, product_name="n", brand="b")
        row.update(values)
        rows.append(row)
    return rows


def test_nutrient_outliers_match_the_rules(spark):
    rows = _complete_rows()
    fields = [T.StructField(c, T.StringType()) for c in schema.IDENTITY]
    fields += [T.StructField(c, T.DoubleType()) for c in schema.NUTRIENTS]
    df = spark.createDataFrame([tuple(r[c] for c in schema.CLEAN_COLUMNS) for r in rows], T.StructType(fields))
    got = consistency.nutrient_outliers(df)
    assert got.columns == list(consistency.OUTLIER_COLUMNS)
    found = {
        (r["product_code"], r["rule"], r["nutrient"], round(r["observed"], 6),
         None if r["bound"] is None else round(r["bound"], 6))
        for r in got.collect()
    }
    assert found == _brute_outliers(rows)
    codes = {f[0] for f in found}
    assert {"ok", "all_null", "sugar_eq_carbs", "exactly_100", "fat_energy_edge", "one_component"}.isdisjoint(codes)


def _feed(spark, rows):
    cols = ["ingest_seq", "category", "product_code", "product_name", "brands"] + list(schema.NUTRIENTS)
    full = [tuple(r.get(c) for c in cols) for r in rows]
    ddl = "ingest_seq bigint, category string, product_code string, product_name string, brands string, " + ", ".join(
        f"{n} string" for n in schema.NUTRIENTS
    )
    return spark.createDataFrame(full, ddl)


def test_nutrient_outliers_check_first_delivered_values(spark):
    # Made-up feed rows: the first copy of a code decides, text is parsed by the number rule,
    # a code whose first copy has no name is dropped, and a missing value is not imputed.
    rows = [
        dict(ingest_seq=1, product_code="a", product_name="x", brands="B", sugars_value="12", carbohydrates_value="10"),
        dict(ingest_seq=2, product_code="a", product_name="x", brands="B", sugars_value="5", carbohydrates_value="10"),
        dict(ingest_seq=3, product_code="b", product_name=None, brands="B", fat_value="-3"),
        dict(ingest_seq=4, product_code="b", product_name="y", brands="B", fat_value="-3"),
        dict(ingest_seq=5, product_code="c", product_name="z", brands="B", fat_value="1,5", saturated_fat_value="2"),
        dict(ingest_seq=6, product_code=None, product_name="z", brands="B", fat_value="-9"),
    ]
    got = {(r["product_code"], r["rule"], r["nutrient"]) for r in consistency.nutrient_outliers_of_feed(
        _feed(spark, rows)).collect()}
    assert got == {("a", "part_above_whole", "sugars_value")}


def _normalise(brands):
    return brands.split(",")[0].strip().lower()


def test_brand_spelling_variants_match_python(spark):
    # Made-up brand texts with the white space, case and comma variants a feed delivers.
    texts = [" Acme", "ACME, Parent Co", "acme", "acme", "Acme　", "\tacme\n", None, ",Other", "", "  ",
             "Solo", "Solo", "Duo", "duo, x", "Ünï", "ünï"]
    df = _feed(spark, [dict(ingest_seq=i, product_code=str(i), brands=t) for i, t in enumerate(texts)])
    got = {(r["brand"], r["spelling"], r["row_count"], r["spelling_count"])
           for r in consistency.brand_spelling_variants(df).collect()}
    per_spelling = {}
    for t in texts:
        if t is None:
            continue
        key = (_normalise(t), t.split(",")[0])
        per_spelling[key] = per_spelling.get(key, 0) + 1
    spellings = {}
    for brand, _ in per_spelling:
        spellings[brand] = spellings.get(brand, 0) + 1
    expected = {(b, s, n, spellings[b]) for (b, s), n in per_spelling.items() if spellings[b] > 1}
    assert got == expected
    assert {r[0] for r in got} == {"acme", "", "duo", "ünï"}


def test_category_overlap(spark):
    # Made-up feed rows: code "same" differs between categories only in dirt the rules remove,
    # code "diff" has another sugar value in its first copy under "biscuits".
    rows = [
        dict(ingest_seq=1, category="chocolates", product_code="same", product_name="n", brands="Acme", sugars_value="1.5"),
        dict(ingest_seq=2, category="biscuits", product_code="same", product_name="n", brands=" ACME", sugars_value=" 1.5 "),
        dict(ingest_seq=3, category="biscuits", product_code="same", product_name="n", brands=" ACME", sugars_value="9"),
        dict(ingest_seq=4, category="chocolates", product_code="diff", product_name="n", brands="Acme", sugars_value="1"),
        dict(ingest_seq=5, category="chocolates", product_code="diff", product_name="n", brands="Acme", sugars_value="1"),
        dict(ingest_seq=7, category="biscuits", product_code="diff", product_name="n", brands="Acme", sugars_value="2"),
        dict(ingest_seq=6, category="biscuits", product_code="diff", product_name="n", brands="Acme", sugars_value="3"),
        dict(ingest_seq=8, category="chocolates", product_code="single", product_name="n", brands="Acme"),
        dict(ingest_seq=9, category="chocolates", product_code="single", product_name="n", brands="Acme"),
        dict(ingest_seq=10, category=None, product_code="single", product_name="n", brands="Acme"),
        dict(ingest_seq=11, category="biscuits", product_code=None, product_name="n", brands="Acme"),
    ]
    got = {r["product_code"]: (tuple(r["categories"]), r["category_count"], r["row_count"], r["versions_differ"])
           for r in consistency.category_overlap(_feed(spark, rows)).collect()}
    assert got == {
        "same": (("biscuits", "chocolates"), 2, 3, False),
        "diff": (("biscuits", "chocolates"), 2, 4, True),
    }


def test_page_products_vs_feed(spark):
    import datetime
    import json

    t0 = datetime.datetime(2026, 1, 1)

    def body(codes):
        return json.dumps({"products": [{"code": c, "product_name": "n", "brands": "b"} for c in codes]})

    # Made-up landings: one usable page per category, a 503 whose codes must not count,
    # a number code (not a text code, so left out) and a page landed twice.
    landings = [
        (1, 10, "chocolates", 1, 200, t0, t0, body(["a", "b", "p1"])),
        (2, 10, "chocolates", 1, 200, t0, t0, body(["a", "b", "p1"])),
        (3, 11, "biscuits", 1, 200, t0, t0, body(["a"])),
        (4, 12, "biscuits", 2, 503, t0, t0, body(["f1"])),
        (5, 12, "biscuits", 3, 200, t0, t0, '{"products": [{"code": 42}]}'),
    ]
    pages = spark.createDataFrame(landings, schema.API_PAGES_SCHEMA)
    feed = _feed(spark, [
        dict(ingest_seq=1, category="chocolates", product_code="a"),
        dict(ingest_seq=2, category="chocolates", product_code="b"),
        dict(ingest_seq=3, category="chocolates", product_code="f2"),
        dict(ingest_seq=4, category="chocolates", product_code="f2"),
        dict(ingest_seq=5, category="biscuits", product_code="f1"),
        dict(ingest_seq=6, category="biscuits", product_code="b"),
        dict(ingest_seq=7, category=None, product_code="p1"),
        dict(ingest_seq=8, category="biscuits", product_code=None),
    ])
    got = {tuple(r) for r in consistency.page_products_vs_feed(pages, feed).collect()}
    assert got == {
        ("chocolates", "p1", "pages", 2),
        ("chocolates", "f2", "feed", 2),
        ("biscuits", "a", "pages", 1),
        ("biscuits", "f1", "feed", 1),
        ("biscuits", "b", "feed", 1),
    }
