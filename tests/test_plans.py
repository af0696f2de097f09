"""Physical-plan properties the pipeline relies on at scale."""

from pyspark.sql import functions as F

from nutriframe import jobs
from nutriframe.operators.dedup import first_arrivals
from nutriframe.plans import catalog, categories, enrich, history
from nutriframe.sources.feed import read_product_rows, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_enrichment_plan(spark, small_dir):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    plan = _plan(enrich.enrich_products(rows))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_arrival_limits_each_key_before_the_shuffle(spark, small_dir):
    rows = enrich.feed_to_raw(read_product_rows(spark, table_path(small_dir, "product_rows")))
    plan = first_arrivals(rows)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_is_a_per_partition_top_k(spark, small_dir):
    d = jobs.catalogue(spark, small_dir).d
    assert "TakeOrderedAndProject" in catalog.top_ratio_full(d)._jdf.queryExecution().sparkPlan().toString()


def test_code_prefix_filter_reaches_the_scan(spark, small_dir):
    p = read_product_rows(spark, table_path(small_dir, "product_rows")).select("product_code")
    plan = _plan(catalog.code_prefix(p))
    assert "StringStartsWith(product_code,3)" in plan


def test_catalogue_joins_reuse_the_code_partitioning(spark, small_dir):
    t = jobs.catalogue(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = catalog.calories_by_category(t.d, t.n)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning(product_code") == 0


def test_prefix_filter_on_stored_column(spark, small_dir):
    p = jobs.catalogue(spark, small_dir).p
    assert catalog.code_prefix(p).where(~F.col("product_code").startswith("3")).count() == 0


def test_landed_bodies_are_parsed_once(spark, small_dir):
    from nutriframe.sources.api_pages import flatten_products, quarantine
    from nutriframe.sources.feed import read_api_pages

    pages = read_api_pages(spark, table_path(small_dir, "api_pages"))
    for df in (flatten_products(pages), quarantine(pages)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        # One struct-layout parse per body, and no filter holding a parse that could run in the scan.
        assert plan.count("from_json(StructField(all,ArrayType(StructType(StructField(products,ArrayType") == 1
        assert not any("Filter" in line and "from_json" in line for line in plan.splitlines())


def test_rows_of_a_category_stay_spread(spark, small_dir):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(categories.enriched_per_category(rows))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reformulation_shuffles_the_feed_once(spark, small_dir):
    rows = read_product_rows(spark, table_path(small_dir, "product_rows"))
    plan = _plan(history.brand_reformulation(history.product_history(rows)))
    assert plan.count("Exchange hashpartitioning(product_code") == 1 and plan.count("Exchange") == 2
