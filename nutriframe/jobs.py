"""Runnable jobs over a folder of input tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet`` (``product_rows``, ``api_pages``,
``filter_picks``, ``label_entries``), and returns a DataFrame. Jobs on the catalogue build the
enriched product set once per session and input (a checkpointed frame) and
answer from the three catalogue tables projected from it, the way the batch
job stores them.

Jobs that store tables or run as streams take the folder they write to as
``root``; a later session passes it again to go on from there, and can give it
to the catalogue and dashboard jobs in place of ``data_dir``. Without it each
call writes to a new folder under the session's work folder.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from nutriframe.config import fresh_path
from nutriframe.plans import (
    alternatives,
    approximate,
    brands,
    catalog,
    categories,
    consistency,
    dashboard,
    enrich,
    exploration,
    history,
    insights,
    label_brands,
    merge,
    models,
    pages,
    quality,
    refresh,
    trends,
    upsert,
    usage,
)
from nutriframe.sources import tables as table_store
from nutriframe.sources.feed import (
    read_api_pages,
    read_filter_picks,
    read_label_entries,
    read_product_rows,
    stream_source,
    table_path,
)
from nutriframe.streaming import feed as feed_stream
from nutriframe.streaming import pages as pages_stream
from nutriframe.streaming import picks as picks_stream
from nutriframe.streaming import visits as visits_stream

_lock = threading.Lock()
_enriched_cache: dict[tuple, DataFrame] = {}


def _input_key(spark: SparkSession, path: str) -> tuple:
    """Identifies an input's present content by its files, their sizes and times, wherever it is stored."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return (spark.sparkContext.applicationId, *sorted(found))


def product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_product_rows(spark, table_path(data_dir, "product_rows"))


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_api_pages(spark, table_path(data_dir, "api_pages"))


def filter_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_filter_picks(spark, table_path(data_dir, "filter_picks"))


def label_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_label_entries(spark, table_path(data_dir, "label_entries"))


def enriched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched product set of ``product_rows``, built once per session and input file."""
    path = table_path(data_dir, "product_rows")
    key = _input_key(spark, path)
    with _lock:
        if key not in _enriched_cache:
            _enriched_cache[key] = enrich.enrich_products(read_product_rows(spark, path))
        return _enriched_cache[key]


def model_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched products with the delivered-NOVA flag, built once per session and input file."""
    path = table_path(data_dir, "product_rows")
    key = ("models",) + _input_key(spark, path)
    with _lock:
        if key not in _enriched_cache:
            _enriched_cache[key] = models.products_with_delivered_nova(read_product_rows(spark, path))
        return _enriched_cache[key]


def clear_cache() -> None:
    """Forget the enriched sets built so far (for example after the input changed in place)."""
    with _lock:
        _enriched_cache.clear()


def catalogue(spark: SparkSession, data_dir: str) -> table_store.CatalogueTables:
    """The catalogue tables stored under ``data_dir``, or else those of the product feed that lies there."""
    if table_store.current_snapshot(spark, data_dir) is not None:
        return table_store.read_tables(spark, data_dir)
    return table_store.catalogue_tables(enriched_products(spark, data_dir))


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = catalogue(spark, data_dir)
    return dashboard.normalize_facets(dashboard.dashboard_view(t.p, t.n, t.d))


# Pipeline
def clean_products(spark, data_dir):
    return enriched_products(spark, data_dir).select(*enrich.schema.CLEAN_COLUMNS)


def enrich_products(spark, data_dir):
    return enriched_products(spark, data_dir)


# Catalogue
def products_per_brand(spark, data_dir):
    return catalog.products_per_brand(catalogue(spark, data_dir).p)


def unique_products_per_brand(spark, data_dir):
    return catalog.unique_products_per_brand(catalogue(spark, data_dir).p)


def top_brands(spark, data_dir):
    return catalog.top_brands(catalogue(spark, data_dir).p)


def missing_names(spark, data_dir):
    return catalog.missing_names(catalogue(spark, data_dir).p)


def brand_count(spark, data_dir):
    return catalog.brand_count(catalogue(spark, data_dir).p)


def code_prefix(spark, data_dir):
    return catalog.code_prefix(catalogue(spark, data_dir).p)


def top_calorie_products(spark, data_dir):
    return catalog.top_calorie_products(catalogue(spark, data_dir).n)


def sugar_by_nova(spark, data_dir):
    return catalog.sugar_by_nova(catalogue(spark, data_dir).n)


def high_fat_count(spark, data_dir):
    return catalog.high_fat_count(catalogue(spark, data_dir).n)


def carbs_per_product(spark, data_dir):
    return catalog.carbs_per_product(catalogue(spark, data_dir).n)


def high_sodium_products(spark, data_dir):
    return catalog.high_sodium_products(catalogue(spark, data_dir).n)


def fruit_veg_nut_count(spark, data_dir):
    return catalog.fruit_veg_nut_count(catalogue(spark, data_dir).n)


def high_energy_products(spark, data_dir):
    return catalog.high_energy_products(catalogue(spark, data_dir).n)


def count_by_calorie_category(spark, data_dir):
    return catalog.count_by_calorie_category(catalogue(spark, data_dir).d)


def high_sugar_count(spark, data_dir):
    return catalog.high_sugar_count(catalogue(spark, data_dir).d)


def high_calorie_ratio(spark, data_dir):
    return catalog.high_calorie_ratio(catalogue(spark, data_dir).d)


def high_calorie_high_sugar(spark, data_dir):
    return catalog.high_calorie_high_sugar(catalogue(spark, data_dir).d)


def ultra_processed_count(spark, data_dir):
    return catalog.ultra_processed_count(catalogue(spark, data_dir).d)


def high_ratio_products(spark, data_dir):
    return catalog.high_ratio_products(catalogue(spark, data_dir).d)


def ratio_by_calorie_category(spark, data_dir):
    return catalog.ratio_by_calorie_category(catalogue(spark, data_dir).d)


def top_high_calorie_brands(spark, data_dir):
    t = catalogue(spark, data_dir)
    return catalog.top_high_calorie_brands(t.p, t.d)


def calories_by_category(spark, data_dir):
    t = catalogue(spark, data_dir)
    return catalog.calories_by_category(t.d, t.n)


def ultra_processed_per_brand(spark, data_dir):
    t = catalogue(spark, data_dir)
    return catalog.ultra_processed_per_brand(t.p, t.d)


def high_calorie_high_sugar_brands(spark, data_dir):
    t = catalogue(spark, data_dir)
    return catalog.high_calorie_high_sugar_brands(t.d, t.p)


def ultra_processed_sugar_by_brand(spark, data_dir):
    t = catalogue(spark, data_dir)
    return catalog.ultra_processed_sugar_by_brand(t.p, t.n, t.d)


def fruit_veg_nut_by_category(spark, data_dir):
    t = catalogue(spark, data_dir)
    return catalog.fruit_veg_nut_by_category(t.d, t.n)


def top_ratio(spark, data_dir):
    return catalog.top_ratio(catalogue(spark, data_dir).d)


def top_ratio_full(spark, data_dir):
    return catalog.top_ratio_full(catalogue(spark, data_dir).d)


def run_catalog_query(spark, data_dir, name: str = "q21", limit: int | None = None):
    return catalog.run_catalog_query(name, catalogue(spark, data_dir), limit)


def catalog_report(spark, data_dir):
    return catalog.catalog_report(catalogue(spark, data_dir))


# Exploration and insights
def dataset_shape(spark, data_dir):
    return exploration.dataset_shape(enriched_products(spark, data_dir))


def null_profile(spark, data_dir):
    return exploration.null_profile(enriched_products(spark, data_dir))


def nova_counts(spark, data_dir):
    return exploration.nova_counts(enriched_products(spark, data_dir))


def ultra_processed_counts(spark, data_dir):
    return exploration.ultra_processed_counts(enriched_products(spark, data_dir))


def top_brands_by_calories(spark, data_dir):
    return exploration.top_brands_by_calories(enriched_products(spark, data_dir))


def calorie_histogram(spark, data_dir):
    return exploration.calorie_histogram(enriched_products(spark, data_dir))


def ratio_histogram(spark, data_dir):
    return exploration.ratio_histogram(enriched_products(spark, data_dir))


def nova_shares(spark, data_dir):
    return exploration.nova_shares(enriched_products(spark, data_dir))


def top_brands_by_sugar(spark, data_dir):
    return exploration.top_brands_by_sugar(enriched_products(spark, data_dir))


def calorie_box_stats(spark, data_dir):
    return exploration.calorie_box_stats(enriched_products(spark, data_dir))


def carbs_vs_sugars(spark, data_dir):
    return exploration.carbs_vs_sugars(enriched_products(spark, data_dir))


def nutrient_correlations(spark, data_dir):
    return exploration.nutrient_correlations(enriched_products(spark, data_dir))


def high_sugar_share(spark, data_dir):
    return insights.high_sugar_share(enriched_products(spark, data_dir))


def calories_by_processing(spark, data_dir):
    return insights.calories_by_processing(enriched_products(spark, data_dir))


def highest_calorie_brands(spark, data_dir):
    return insights.highest_calorie_brands(enriched_products(spark, data_dir))


def high_ratio_count(spark, data_dir):
    return insights.high_ratio_count(enriched_products(spark, data_dir))


def calorie_distribution(spark, data_dir):
    return insights.calorie_distribution(enriched_products(spark, data_dir))


# Dashboard
def dashboard_view(spark, data_dir):
    t = catalogue(spark, data_dir)
    return dashboard.dashboard_view(t.p, t.n, t.d)


def normalize_facets(spark, data_dir):
    return view(spark, data_dir)


def facet_options(spark, data_dir):
    return dashboard.facet_options(view(spark, data_dir))


def apply_filters(spark, data_dir, brand="All", calorie="All", sugar="All"):
    return dashboard.apply_filters(view(spark, data_dir), brand, calorie, sugar)


def has_rows(spark, data_dir, brand="All", calorie="All", sugar="All"):
    return dashboard.has_rows(apply_filters(spark, data_dir, brand, calorie, sugar))


def overview_kpis(spark, data_dir, brand="All", calorie="All", sugar="All"):
    return dashboard.overview_kpis(apply_filters(spark, data_dir, brand, calorie, sugar))


def filtered_calorie_counts(spark, data_dir, brand="All", calorie="All", sugar="All"):
    return dashboard.filtered_calorie_counts(apply_filters(spark, data_dir, brand, calorie, sugar))


def filtered_sugar_counts(spark, data_dir, brand="All", calorie="All", sugar="All"):
    return dashboard.filtered_sugar_counts(apply_filters(spark, data_dir, brand, calorie, sugar))


def calories_vs_sugars(spark, data_dir, brand="All", calorie="All", sugar="All"):
    return dashboard.calories_vs_sugars(apply_filters(spark, data_dir, brand, calorie, sugar))


def calorie_processing_crosstab(spark, data_dir, brand="All", calorie="All", sugar="All"):
    return dashboard.calorie_processing_crosstab(apply_filters(spark, data_dir, brand, calorie, sugar))


def kpis_per_filter_pick(spark, data_dir):
    t = catalogue(spark, data_dir)
    return dashboard.kpis_per_filter_pick(dashboard.dashboard_view(t.p, t.n, t.d), filter_picks(spark, data_dir))


# Dashboard usage
def daily_filter_usage(spark, data_dir):
    return usage.daily_filter_usage(filter_picks(spark, data_dir))


def query_usage_by_day(spark, data_dir):
    return usage.query_usage_by_day(filter_picks(spark, data_dir))


# Landed API pages
def ingest_api_pages(spark, data_dir):
    return pages.ingest_api_pages(api_pages(spark, data_dir))


def quarantine_bad_pages(spark, data_dir):
    """Write the quarantine of unusable landings as its own table and return it as stored."""
    path = fresh_path(spark, "quarantine")
    pages.quarantine_bad_pages(api_pages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def build_product_tables(spark, data_dir, root: str | None = None):
    root = root or fresh_path(spark, "catalogue")
    pages.build_product_tables(api_pages(spark, data_dir), root)
    return upsert.stored_enriched(spark, root)


def refresh_stored_catalog(spark, data_dir, location: str | None = None, since=None):
    """Refresh the catalogue stored at ``location`` with all landed responses and report what changed.

    If none is stored there yet, one of the responses landed up to ``since`` (by
    default a week before the latest) is stored first.
    """
    location = location or fresh_path(spark, "catalogue")
    landed = api_pages(spark, data_dir)
    if table_store.current_snapshot(spark, location) is None:
        refresh.store_catalogue(refresh.landed_until(landed, since), location)
    return refresh.refresh_stored_catalogue(landed, location)


def catalog_versions(spark, data_dir, location: str | None = None, keep: int = 3):
    return refresh.monthly_versions(api_pages(spark, data_dir), location or fresh_path(spark, "catalogue"), keep)


def run_completeness(spark, data_dir):
    return pages.run_completeness(api_pages(spark, data_dir))


# Storage and refresh
def write_product_tables(spark, data_dir, root: str | None = None):
    return table_store.write_tables(enriched_products(spark, data_dir), root or fresh_path(spark, "catalogue"))


def upsert_product_tables(spark, data_dir, root: str | None = None):
    return upsert.upsert_product_tables(product_rows(spark, data_dir), root or fresh_path(spark, "catalogue"))


def build_tables_per_category(spark, data_dir, root: str | None = None):
    return categories.build_tables_per_category(product_rows(spark, data_dir), root or fresh_path(spark, "catalogue"))


def category_band_distribution(spark, data_dir):
    return categories.category_band_distribution(categories.enriched_per_category(product_rows(spark, data_dir)))


# Feed quality
def clean_rejects(spark, data_dir):
    """Write the rejected feed rows as a quarantine table and return it as stored."""
    path = fresh_path(spark, "clean_rejects")
    quality.clean_rejects(product_rows(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def raw_quality_profile(spark, data_dir):
    return quality.raw_quality_profile(product_rows(spark, data_dir))


def duplicate_codes_report(spark, data_dir):
    return quality.duplicate_codes_report(product_rows(spark, data_dir))


def late_arrivals_report(spark, data_dir):
    return quality.late_arrivals_report(product_rows(spark, data_dir))


# Brands
def brand_nutrient_profile(spark, data_dir):
    return brands.brand_nutrient_profile(enriched_products(spark, data_dir))


def brand_families(spark, data_dir):
    return brands.brand_families(product_rows(spark, data_dir))


def brand_accent_variants(spark, data_dir):
    return brands.brand_accent_variants(product_rows(spark, data_dir), label_entries(spark, data_dir))


def match_label_brands(spark, data_dir):
    return label_brands.match_label_brands(enriched_products(spark, data_dir), label_entries(spark, data_dir))


# History
def product_history(spark, data_dir):
    return history.product_history(product_rows(spark, data_dir))


def brand_reformulation(spark, data_dir):
    return history.brand_reformulation(product_history(spark, data_dir))


def weekly_nutrient_drift(spark, data_dir):
    return trends.weekly_nutrient_drift(product_rows(spark, data_dir))


def weekly_kpi_backfill(spark, data_dir):
    return trends.weekly_kpi_backfill(product_rows(spark, data_dir))


# Recommendations and merged records
def healthier_alternatives(spark, data_dir):
    return alternatives.healthier_alternatives(enriched_products(spark, data_dir), product_rows(spark, data_dir))


def healthiest_products(spark, data_dir):
    return alternatives.healthiest_products(enriched_products(spark, data_dir), product_rows(spark, data_dir))


def merge_product_sources(spark, data_dir):
    return merge.merge_product_sources(
        product_rows(spark, data_dir), api_pages(spark, data_dir), label_entries(spark, data_dir)
    )


# Approximations
def approx_brand_count(spark, data_dir):
    return approximate.approx_brand_count(catalogue(spark, data_dir).p)


def approx_top_brands(spark, data_dir):
    return approximate.approx_top_brands(catalogue(spark, data_dir).p)


def approx_nutrient_medians(spark, data_dir):
    return approximate.approx_nutrient_medians(enrich.complete_first_arrivals(enrich.feed_to_raw(product_rows(spark, data_dir))))


def approx_calorie_quartiles(spark, data_dir):
    return approximate.approx_calorie_quartiles(enriched_products(spark, data_dir))


# Models
def energy_from_macros_fit(spark, data_dir):
    return models.energy_from_macros_fit(enrich.complete_first_arrivals(enrich.feed_to_raw(product_rows(spark, data_dir))))


def ultra_processed_classifier(spark, data_dir):
    return models.ultra_processed_classifier(model_products(spark, data_dir))


def nova_group_imputer(spark, data_dir):
    return models.nova_group_imputer(model_products(spark, data_dir))


# Streaming
def stream_ingest_pages(spark, data_dir, root: str | None = None):
    out = root or fresh_path(spark, "stream_pages")
    return pages_stream.stream_ingest_pages(spark, stream_source(data_dir, "api_pages"), out, f"{out}/_checkpoints")


def stream_product_tables(spark, data_dir, root: str | None = None):
    out = root or fresh_path(spark, "stream_catalogue")
    return feed_stream.stream_product_tables(
        spark, stream_source(data_dir, "product_rows"), out, f"{out}/_checkpoint"
    )


def stream_rows_per_hour(spark, data_dir, root: str | None = None):
    out = root or fresh_path(spark, "stream_rows_per_hour")
    return feed_stream.stream_rows_per_hour(
        spark, stream_source(data_dir, "product_rows"), f"{out}/updates", f"{out}/_checkpoint"
    )


def stream_filter_pick_counts(spark, data_dir, root: str | None = None):
    out = root or fresh_path(spark, "stream_pick_counts")
    return picks_stream.stream_filter_pick_counts(
        spark, stream_source(data_dir, "filter_picks"), f"{out}/updates", f"{out}/_checkpoint"
    )


def stream_dashboard_visits(spark, data_dir, root: str | None = None, gap_hours: float = 24):
    out = root or fresh_path(spark, "stream_visits")
    return visits_stream.stream_dashboard_visits(
        spark, stream_source(data_dir, "filter_picks"), f"{out}/parts", f"{out}/_checkpoint", gap_hours
    )


# Consistency checks of the delivered data
def nutrient_outliers(spark, data_dir):
    return consistency.nutrient_outliers_of_feed(product_rows(spark, data_dir))


def brand_spelling_variants(spark, data_dir):
    return consistency.brand_spelling_variants(product_rows(spark, data_dir))


def category_overlap(spark, data_dir):
    return consistency.category_overlap(product_rows(spark, data_dir))


def page_products_vs_feed(spark, data_dir):
    return consistency.page_products_vs_feed(api_pages(spark, data_dir), product_rows(spark, data_dir))
