"""Landed API responses, including broken ones (all bodies are made up for the test)."""

import datetime

from nutriframe import schema
from nutriframe.plans import pages
from nutriframe.sources.api_pages import flatten_products, quarantine

T0 = datetime.datetime(2026, 3, 1, 12, 0)

BODIES = [
    (1, 200, '{"products": [{"code": "0001", "product_name": "A", "brands": " X , Y", '
     '"nutriments": {"energy-kcal_value": 510, "sugars_value": "41,5", "nova-group": "4", '
     '"fat_value": true, "proteins_value": null, "fiber_value": {"v": 1}, "salt_100g": 9, '
     '"fruits-vegetables-nuts-estimate-from-ingredients_100g": " 2.5 "}}, '
     '{"code": 123, "product_name": ["x"], "brands": "Z"}, {"nutriments": null}, {}]}'),
    (2, 503, '{"products": [{"code": "0002"}]}'),
    (3, 200, "<html><body>oops</body></html>"),
    (4, 200, '{"products": [{"code": "0003"'),
    (5, 200, "{}"),
    (6, 200, '{"products": null}'),
    (7, 200, '{"products": {"code": "0004"}}'),
    (8, 200, '{"products": []}'),
    (9, 200, ""),
    (10, 200, "[1, 2]"),
    (11, 200, '{"products": [{"code": "0001", "product_name": "A again", "brands": "X"}]}'),
]


def _pages(spark):
    rows = [
        (lid, 100 + lid % 2, "chocolates", lid, status, T0 + datetime.timedelta(minutes=lid), T0, body)
        for lid, status, body in BODIES
    ]
    return spark.createDataFrame(rows, schema.API_PAGES_SCHEMA)


def test_quarantine_reasons(spark):
    got = {r["landing_id"]: r["reason"] for r in quarantine(_pages(spark)).collect()}
    assert got == {
        2: "status",
        3: "unparsable",
        4: "unparsable",
        5: "no_products",
        6: "no_products",
        7: "no_products",
        9: "unparsable",
        10: "unparsable",
    }


def test_only_complete_objects_count_as_usable(spark):
    """Bodies with text around or behind the object, made up for the test."""
    complete = ['{"products":[]}', ' {"products":[],"end":1}\n', '{"products":[{"code":"]}"}]}']
    broken = [
        '{"products":[]}} trailing text', '{"products":[]},"x":{}', '{"products":[]} x', '{"products":[]},{}',
        '{"products":[]},{}],"end":1}', '[{"products":[]}]', '"products"', "null", "5", "",
    ]
    rows = [(n, 1, "chocolates", n, 200, T0, T0, body) for n, body in enumerate(complete + broken)]
    frame = spark.createDataFrame(rows, schema.API_PAGES_SCHEMA)
    assert {r["landing_id"]: r["reason"] for r in quarantine(frame).collect()} == {
        n: "unparsable" for n in range(len(complete), len(rows))
    }
    assert [r["product_code"] for r in flatten_products(frame).collect()] == ["]}"]


def test_flattening_keeps_every_element_and_types(spark):
    rows = flatten_products(_pages(spark)).orderBy("landing_id", "position").collect()
    assert [(r["landing_id"], r["position"]) for r in rows] == [(1, 0), (1, 1), (1, 2), (1, 3), (11, 0)]
    first = rows[0]
    assert (first["product_code"], first["product_name"], first["brands"]) == ("0001", "A", " X , Y")
    assert first["energy_kcal_value"] == 510.0
    assert first["sugars_value"] is None
    assert first["nova_group"] == 4.0
    assert first["fat_value"] is None and first["proteins_value"] is None and first["fiber_value"] is None
    assert first["fruits_veg_nuts"] == 2.5
    second = rows[1]
    assert second["product_code"] is None and second["product_name"] is None and second["brands"] == "Z"
    assert all(rows[2][c] is None for c in schema.NUTRIENTS)


def test_build_keeps_first_arrival_and_writes_snapshot(spark, scratch_dir):
    from nutriframe.plans.upsert import stored_enriched
    from nutriframe.sources.tables import read_table

    enriched = pages.build_product_tables(_pages(spark), scratch_dir)
    rows = enriched.collect()
    assert [r["product_code"] for r in rows] == ["0001"]
    assert rows[0]["product_name"] == "A" and rows[0]["brand"] == "x"
    assert stored_enriched(spark, scratch_dir).count() == 1
    assert read_table(spark, scratch_dir, "quarantine").count() == 8


def test_run_completeness(spark):
    got = {r["run_id"]: r.asDict() for r in pages.run_completeness(_pages(spark)).collect()}
    odd, even = got[101], got[100]
    assert odd["max_page"] == 11 and odd["usable_pages"] == 2 and odd["missing_pages"] == 9
    assert odd["product_count"] == 5 and odd["repeated_landings"] == 0
    assert even["max_page"] == 10 and even["usable_pages"] == 1 and even["product_count"] == 0
