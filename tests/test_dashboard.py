import pytest
from pyspark.sql import functions as F

from nutriframe import jobs
from nutriframe.plans import dashboard


@pytest.fixture(scope="module")
def view(spark, small_dir):
    return jobs.view(spark, small_dir)


def test_no_band_is_null_after_normalising(view):
    assert view.where(F.col("calorie_category").isNull() | F.col("sugar_category").isNull()).count() == 0


@pytest.mark.parametrize(
    "brand,calorie,sugar",
    [("All", "All", "All"), ("All", "High", "All"), ("All", "Low", "Low Sugar")],
)
def test_filters_and_figures_agree(view, brand, calorie, sugar):
    if brand == "All":
        first = view.groupBy("brand").count().orderBy(F.desc("count"), "brand").first()
        brand = first["brand"] if calorie == "Low" else "All"
    selection = dashboard.apply_filters(view, brand, calorie, sugar)
    rows = selection.collect()
    for r in rows:
        assert brand in ("All", r["brand"]) and calorie in ("All", r["calorie_category"])
        assert sugar in ("All", r["sugar_category"])
    counts = dashboard.filtered_calorie_counts(selection).collect()
    assert sum(r["product_count"] for r in counts) == len(rows)
    cross = dashboard.calorie_processing_crosstab(selection).collect()
    assert sum(r["no_count"] + r["yes_count"] for r in cross) == len(rows)
    assert dashboard.has_rows(selection).first()[0] == (len(rows) > 0)


def test_selection_without_match(view):
    selection = dashboard.apply_filters(view, "no such brand ", "High", "All")
    assert dashboard.has_rows(selection).first()[0] is False
    assert tuple(dashboard.overview_kpis(selection).first()) == (0, None, None, None)
    assert dashboard.calorie_processing_crosstab(selection).count() == 0


def test_facet_options_start_with_all(view):
    options = dashboard.facet_options(view).collect()
    by_facet = {}
    for r in options:
        by_facet.setdefault(r["facet"], []).append((r["sort_order"], r["value"]))
    for facet, values in by_facet.items():
        values.sort()
        assert values[0] == (0, "All")
        names = [v for _, v in values[1:]]
        assert names == sorted(names, key=lambda s: s.encode("utf-8"))
        assert [o for o, _ in values] == list(range(len(values)))


def test_kpis_per_pick_match_single_selection(spark, small_dir, view):
    per_pick = jobs.kpis_per_filter_pick(spark, small_dir).collect()
    for r in per_pick[:15]:
        single = dashboard.overview_kpis(
            dashboard.apply_filters(view, r["brand"], r["calorie_category"], r["sugar_category"])
        ).first()
        assert r["total_products"] == single["total_products"]
        assert r["has_rows"] == (single["total_products"] > 0)
        for c in ("avg_calories", "avg_sugars", "ultra_processed_pct"):
            assert r[c] == pytest.approx(single[c], abs=0) if single[c] is not None else r[c] is None
