"""Every query with a reference SQL statement returns the same rows as DuckDB running that SQL."""

import duckdb
import pytest

from helpers import same_rows
from nutriframe import jobs, schema
from nutriframe.plans import brands, catalog, categories, dashboard, enrich, exploration, insights, pages, quality, usage
from nutriframe.sources import api_pages, tables
from nutriframe.streaming import feed as feed_stream
from nutriframe.streaming import picks as picks_stream

W = enrich.with_catalogue_ctes
VIEW = dashboard.filtered_view_sql()
HIGH_VIEW = dashboard.filtered_view_sql(calorie="High", sugar="High Sugar")

CASES = [
    (jobs.enrich_products, W(enrich.ENRICHED_PRODUCTS_SQL)),
    (jobs.clean_products, W(enrich.CLEAN_PRODUCTS_SQL)),
    (jobs.products_per_brand, W(catalog.PRODUCTS_PER_BRAND_SQL)),
    (jobs.unique_products_per_brand, W(catalog.UNIQUE_PRODUCTS_PER_BRAND_SQL)),
    (jobs.top_brands, W(catalog.TOP_BRANDS_SQL)),
    (jobs.missing_names, W(catalog.MISSING_NAMES_SQL)),
    (jobs.brand_count, W(catalog.BRAND_COUNT_SQL)),
    (jobs.code_prefix, W(catalog.CODE_PREFIX_SQL)),
    (jobs.top_calorie_products, W(catalog.TOP_CALORIE_PRODUCTS_SQL)),
    (jobs.sugar_by_nova, W(catalog.SUGAR_BY_NOVA_SQL)),
    (jobs.high_fat_count, W(catalog.HIGH_FAT_COUNT_SQL)),
    (jobs.carbs_per_product, W(catalog.CARBS_PER_PRODUCT_SQL)),
    (jobs.high_sodium_products, W(catalog.HIGH_SODIUM_PRODUCTS_SQL)),
    (jobs.fruit_veg_nut_count, W(catalog.FRUIT_VEG_NUT_COUNT_SQL)),
    (jobs.high_energy_products, W(catalog.HIGH_ENERGY_PRODUCTS_SQL)),
    (jobs.count_by_calorie_category, W(catalog.COUNT_BY_CALORIE_CATEGORY_SQL)),
    (jobs.high_sugar_count, W(catalog.HIGH_SUGAR_COUNT_SQL)),
    (jobs.high_calorie_ratio, W(catalog.HIGH_CALORIE_RATIO_SQL)),
    (jobs.high_calorie_high_sugar, W(catalog.HIGH_CALORIE_HIGH_SUGAR_SQL)),
    (jobs.ultra_processed_count, W(catalog.ULTRA_PROCESSED_COUNT_SQL)),
    (jobs.high_ratio_products, W(catalog.HIGH_RATIO_PRODUCTS_SQL)),
    (jobs.ratio_by_calorie_category, W(catalog.RATIO_BY_CALORIE_CATEGORY_SQL)),
    (jobs.top_high_calorie_brands, W(catalog.TOP_HIGH_CALORIE_BRANDS_SQL)),
    (jobs.calories_by_category, W(catalog.CALORIES_BY_CATEGORY_SQL)),
    (jobs.ultra_processed_per_brand, W(catalog.ULTRA_PROCESSED_PER_BRAND_SQL)),
    (jobs.high_calorie_high_sugar_brands, W(catalog.HIGH_CALORIE_HIGH_SUGAR_BRANDS_SQL)),
    (jobs.ultra_processed_sugar_by_brand, W(catalog.ULTRA_PROCESSED_SUGAR_BY_BRAND_SQL)),
    (jobs.fruit_veg_nut_by_category, W(catalog.FRUIT_VEG_NUT_BY_CATEGORY_SQL)),
    (jobs.top_ratio, W(catalog.TOP_RATIO_SQL)),
    (jobs.top_ratio_full, W(catalog.TOP_RATIO_FULL_SQL)),
    (jobs.dataset_shape, W(exploration.DATASET_SHAPE_SQL)),
    (jobs.null_profile, W(exploration.null_profile_sql(schema.ENRICHED_COLUMNS))),
    (jobs.nova_counts, W(exploration.NOVA_COUNTS_SQL)),
    (jobs.ultra_processed_counts, W(exploration.ULTRA_PROCESSED_COUNTS_SQL)),
    (jobs.top_brands_by_calories, W(exploration.TOP_BRANDS_BY_CALORIES_SQL)),
    (jobs.calorie_histogram, W(exploration.CALORIE_HISTOGRAM_SQL)),
    (jobs.ratio_histogram, W(exploration.RATIO_HISTOGRAM_SQL)),
    (jobs.nova_shares, W(exploration.NOVA_SHARES_SQL)),
    (jobs.top_brands_by_sugar, W(exploration.TOP_BRANDS_BY_SUGAR_SQL)),
    (jobs.calorie_box_stats, W(exploration.CALORIE_BOX_STATS_SQL)),
    (jobs.carbs_vs_sugars, W(exploration.CARBS_VS_SUGARS_SQL)),
    (jobs.nutrient_correlations, W(exploration.NUTRIENT_CORRELATIONS_SQL)),
    (jobs.high_sugar_share, W(insights.HIGH_SUGAR_SHARE_SQL)),
    (jobs.calories_by_processing, W(insights.CALORIES_BY_PROCESSING_SQL)),
    (jobs.highest_calorie_brands, W(insights.HIGHEST_CALORIE_BRANDS_SQL)),
    (jobs.high_ratio_count, W(insights.HIGH_RATIO_COUNT_SQL)),
    (jobs.calorie_distribution, W(insights.CALORIE_DISTRIBUTION_SQL)),
    (jobs.dashboard_view, W(dashboard.DASHBOARD_VIEW_SQL)),
    (jobs.normalize_facets, W(dashboard.NORMALIZED_VIEW_SQL)),
    (jobs.facet_options, W(dashboard.FACET_OPTIONS_SQL)),
    (jobs.apply_filters, W(VIEW)),
    (jobs.has_rows, W(dashboard.has_rows_sql(VIEW))),
    (jobs.overview_kpis, W(dashboard.OVERVIEW_KPIS_SQL_TEMPLATE.format(view=VIEW))),
    (jobs.filtered_calorie_counts, W(dashboard.filtered_calorie_counts_sql(VIEW))),
    (jobs.filtered_sugar_counts, W(dashboard.filtered_sugar_counts_sql(VIEW))),
    (jobs.calories_vs_sugars, W(dashboard.calories_vs_sugars_sql(VIEW))),
    (jobs.calorie_processing_crosstab, W(dashboard.crosstab_sql(VIEW))),
    (jobs.kpis_per_filter_pick, W(dashboard.KPIS_PER_FILTER_PICK_SQL)),
    (jobs.daily_filter_usage, usage.DAILY_FILTER_USAGE_SQL),
    (jobs.query_usage_by_day, usage.QUERY_USAGE_BY_DAY_SQL),
    (jobs.clean_rejects, quality.CLEAN_REJECTS_SQL),
    (jobs.duplicate_codes_report, quality.DUPLICATE_CODES_REPORT_SQL),
    (jobs.late_arrivals_report, quality.LATE_ARRIVALS_REPORT_SQL),
    (jobs.raw_quality_profile, quality.raw_quality_profile_sql()),
    (jobs.brand_nutrient_profile, W(brands.BRAND_NUTRIENT_PROFILE_SQL)),
    (jobs.ingest_api_pages, api_pages.INGESTED_PRODUCTS_SQL),
    (jobs.quarantine_bad_pages, api_pages.QUARANTINE_SQL),
    (jobs.build_product_tables, pages.build_product_tables_sql()),
    (jobs.run_completeness, pages.RUN_COMPLETENESS_SQL),
    (jobs.write_product_tables, W(tables.WRITTEN_ROW_COUNTS_SQL)),
    (jobs.upsert_product_tables, W(enrich.ENRICHED_PRODUCTS_SQL)),
    (jobs.build_tables_per_category, categories.ENRICHED_PER_CATEGORY_SQL),
    (jobs.category_band_distribution, categories.CATEGORY_BAND_DISTRIBUTION_SQL),
    (jobs.stream_ingest_pages, api_pages.INGESTED_PRODUCTS_SQL),
    (jobs.stream_product_tables, W(enrich.ENRICHED_PRODUCTS_SQL)),
    (jobs.stream_rows_per_hour, feed_stream.ROWS_PER_HOUR_SQL),
    (jobs.stream_filter_pick_counts, picks_stream.FILTER_PICK_COUNTS_SQL),
]


def _filtered(job):
    def run(spark, data_dir):
        return job(spark, data_dir, calorie="High", sugar="High Sugar")

    return run


CASES += [
    (_filtered(jobs.apply_filters), W(HIGH_VIEW)),
    (_filtered(jobs.overview_kpis), W(dashboard.OVERVIEW_KPIS_SQL_TEMPLATE.format(view=HIGH_VIEW))),
    (_filtered(jobs.calorie_processing_crosstab), W(dashboard.crosstab_sql(HIGH_VIEW))),
]


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("product_rows", "api_pages", "filter_picks"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(j, "__name__", "job") + f"_{i}" for i, (j, _) in enumerate(CASES)])
def test_query_matches_reference_sql(spark, small_dir, duck, job, sql):
    got = job(spark, small_dir)
    expected = duck.sql(sql)
    assert got.columns == expected.columns
    assert same_rows(got.collect(), expected.fetchall())
