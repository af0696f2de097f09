"""Hand-worked edge rows through cleaning, metrics and the catalogue (made-up products for the test)."""

import pytest

from helpers import feed_rows
from nutriframe.plans import catalog, dashboard, enrich, insights
from nutriframe.sources.tables import catalogue_tables


def _n(kcal, carbs, sugars, nova):
    return {"energy_kcal_value": kcal, "carbohydrates_value": carbs, "sugars_value": sugars, "nova_group": nova}


GOLDEN = [
    (1, "3001", "Dark", " Alpha , Parent", _n("300", "50", "20", "4")),
    (2, "3001", "Copy", "Alpha", _n("999", "99", "99", "1")),
    (3, "0042", None, "Beta", _n("900", "90", "90", "1")),
    (4, "0042", "Milk", "Beta", _n("450", "55", "45", "4")),
    (5, "3002", "", "ALPHA", _n("500", "0", "40", "3")),
    (6, "5003", "White", ",Gamma", _n("500.5", "40", "50", "4")),
    (7, "0004", "Nut", "Beta\t", _n("n/a", "50", "NaN", None)),
    (8, None, "Ghost", "Beta", _n("100", "10", "1", "2")),
    (9, "7005", "Bar", None, _n("100", "10", "1", "2")),
    (10, "7006", "Thin", "beta", _n("600", "50", "35", "1")),
]

EXPECTED = {
    "3001": ("alpha", 300.0, 20.0, 4.0, 0.4, "Low", "Low Sugar", "Yes"),
    "3002": ("alpha", 500.0, 40.0, 3.0, 0.0, "Moderate", "Moderate Sugar", "No"),
    "5003": ("", 500.5, 50.0, 4.0, 1.25, "High", "High Sugar", "Yes"),
    "0004": ("beta", 500.25, 37.5, 3.5, 0.75, "High", "Moderate Sugar", "No"),
    "7006": ("beta", 600.0, 35.0, 1.0, 0.7, "High", "Moderate Sugar", "No"),
}


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich.enrich_products(feed_rows(spark, GOLDEN))


def test_enriched_rows(enriched):
    rows = {
        r["product_code"]: (
            r["brand"],
            r["energy_kcal_value"],
            r["sugars_value"],
            r["nova_group"],
            r["sugar_to_carb_ratio"],
            r["calorie_category"],
            r["sugar_category"],
            r["is_ultra_processed"],
        )
        for r in enriched.collect()
    }
    assert rows.keys() == EXPECTED.keys()
    for code, expected in EXPECTED.items():
        got = rows[code]
        assert got[0] == expected[0] and got[5:] == expected[5:], code
        assert got[1:5] == pytest.approx(expected[1:5]), code


def test_untouched_nutrients_stay_null(enriched):
    row = enriched.where("product_code = '3001'").first()
    assert row["fat_value"] is None and row["fiber_value"] is None


def test_catalogue_answers(enriched):
    t = catalogue_tables(enriched)

    def codes(df):
        return sorted(r["product_code"] for r in df.collect())

    assert codes(catalog.missing_names(t.p)) == ["3002"]
    assert catalog.brand_count(t.p).first()[0] == 3
    assert codes(catalog.code_prefix(t.p)) == ["3001", "3002"]
    assert catalog.high_fat_count(t.n).first()[0] == 0
    assert codes(catalog.high_energy_products(t.n)) == ["0004", "5003", "7006"]
    assert catalog.high_sugar_count(t.d).first()[0] == 1
    assert catalog.high_calorie_ratio(t.d).first()[0] == pytest.approx(0.9)
    assert codes(catalog.high_calorie_high_sugar(t.d)) == ["5003"]
    assert catalog.ultra_processed_count(t.d).first()[0] == 2
    assert codes(catalog.high_ratio_products(t.d)) == ["0004", "5003"]
    assert [tuple(r) for r in catalog.top_high_calorie_brands(t.p, t.d).collect()] == [("beta", 2), ("", 1)]
    assert insights.high_sugar_share(enriched).first()[0] == 20.0
    view = dashboard.normalize_facets(dashboard.dashboard_view(t.p, t.n, t.d))
    kpis = dashboard.overview_kpis(view).first()
    assert tuple(kpis) == (5, 480.15, 36.5, 40.0)


def test_clean_output_does_not_depend_on_row_order(spark, enriched):
    shuffled = feed_rows(spark, list(reversed(GOLDEN))).repartition(3)
    again = enrich.enrich_products(shuffled)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, enriched.collect()))
