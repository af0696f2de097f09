"""Healthier choices: similar products with less sugar, and the products that no other beats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriframe import schema
from nutriframe.config import materialize
from nutriframe.operators.dedup import first_arrivals

# Names of up to this many words are found through the sets of words they share.
SHORT_NAME = 8

_SPACE = r"(?U)[\s\x1c-\x1f]+"


def _subsets(words: str) -> Column:
    """All non-empty subsets of an array of 1 to SHORT_NAME words, one bit of the number per word."""
    return F.expr(
        f"transform(sequence(1, shiftleft(1, size({words})) - 1), "
        f"number -> filter({words}, (word, place) -> getbit(number, place) = 1))"
    )


def _categories(rows: DataFrame) -> DataFrame:
    """The category of each code's first feed row."""
    return first_arrivals(rows.select("product_code", "ingest_seq", "category")).drop("ingest_seq")


def healthier_alternatives(enriched: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per product high in both calories and sugar, with its best alternative.

    An alternative is low in sugar, not ultra-processed and of the same
    category, and shares at least one word of its name. The one with the
    greatest share of common words wins, then the one with less sugar, then the
    smaller code. Products without one get nulls. ``enriched`` is the enriched
    product set of the feed ``rows``, which give the categories.

    Products are never compared pair by pair. Every candidate is entered under
    each set of words in its name, and of a set only the best entry is kept: the
    shortest name, then less sugar. The greatest similarity over a product's own
    sets is then exact, since the set of all common words is one of them. However
    frequent a word is, a join finds one entry for it. Longer names would have
    too many sets. They are rare, and are matched word by word instead.
    """
    words = F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower("product_name"), _SPACE), "")))
    # A name without words has nothing in common with any other.
    products = materialize(
        enriched.where(F.col("sugar_category").isin(schema.SUGAR_LABELS[0], schema.SUGAR_LABELS[-1]))
        .join(_categories(rows), "product_code")
        .select("category", "product_code", words.alias("words"), "sugars_value", *schema.METRICS[1:])
    )
    wanted = products.where(
        (F.col("calorie_category") == schema.CALORIE_LABELS[-1]) & (F.col("sugar_category") == schema.SUGAR_LABELS[-1])
    )
    offered = (
        products.where((F.col("sugar_category") == schema.SUGAR_LABELS[0]) & (F.col("is_ultra_processed") == schema.FLAG_NO))
        .where(F.size("words") > 0)
        .groupBy("category", F.col("words").alias("other"))
        .agg(F.min(F.struct("sugars_value", "product_code")).alias("best"))
    )
    names = wanted.where(F.size("words") > 0).select("category", "words").distinct()
    short, long = F.size("words") <= SHORT_NAME, F.size("words") > SHORT_NAME

    entries = (
        offered.where(F.size("other") <= SHORT_NAME)
        .select("category", F.explode(_subsets("other")).alias("shared"), F.size("other").alias("length"), "best")
        .groupBy("category", "shared")
        .agg(F.min(F.struct("length", "best")).alias("entry"))
    )
    by_set = (
        names.where(short)
        .select("category", "words", F.explode(_subsets("words")).alias("shared"))
        .join(entries, ["category", "shared"])
        .select("category", "words", F.size("shared").alias("common"), "entry.length", "entry.best")
    )
    long_offer = F.size("other") > SHORT_NAME
    by_word = [
        mine.select("category", "words", F.explode("words").alias("word"))
        .join(theirs.select("category", "other", "best", F.explode("other").alias("word")), ["category", "word"])
        .groupBy("category", "words", "other")
        .agg(F.count("*").cast("int").alias("common"), F.first("best").alias("best"))
        .select("category", "words", "common", F.size("other").alias("length"), "best")
        for mine, theirs in ((names.where(long), offered), (names.where(short), offered.where(long_offer)))
    ]
    similarity = F.col("common") / (F.size("words") + F.col("length") - F.col("common"))
    found = (
        by_set.unionByName(by_word[0])
        .unionByName(by_word[1])
        .groupBy("category", "words")
        .agg(F.min(F.struct((-similarity).alias("distance"), "best")).alias("found"))
    )
    return wanted.join(found, ["category", "words"], "left").select(
        "product_code",
        F.col("found.best.product_code").alias("alternative_code"),
        (-F.col("found.distance")).alias("similarity"),
        (F.col("sugars_value") - F.col("found.best.sugars_value")).alias("sugars_saved"),
    )


# Reference SQL (DuckDB) over the catalogue CTEs: every product against every alternative of its category.
HEALTHIER_ALTERNATIVES_SQL = r"""
WITH products AS (
    SELECT category, e.*, list_distinct(regexp_extract_all(
        lower(product_name), '[^\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+')) AS words
    FROM enriched_products e JOIN (SELECT product_code, arg_min(category, ingest_seq) AS category FROM product_rows
    WHERE product_code IS NOT NULL GROUP BY product_code) USING (product_code)
), pairs AS (
    SELECT a.product_code, b.product_code AS alternative_code, a.sugars_value - b.sugars_value AS sugars_saved, b.sugars_value,
           len(list_intersect(a.words, b.words)) AS common,
           common / (len(a.words) + len(b.words) - common) AS similarity
    FROM products a JOIN products b USING (category)
    WHERE a.calorie_category = 'High' AND a.sugar_category = 'High Sugar'
      AND b.sugar_category = 'Low Sugar' AND b.is_ultra_processed = 'No' AND list_has_any(a.words, b.words)
), best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (
        PARTITION BY product_code ORDER BY similarity DESC, sugars_value, alternative_code) = 1
)
SELECT product_code, alternative_code, similarity, sugars_saved
FROM products LEFT JOIN best USING (product_code)
WHERE calorie_category = 'High' AND sugar_category = 'High Sugar'
"""


def healthiest_products(enriched: DataFrame, rows: DataFrame) -> DataFrame:
    """Per category, the products that no other beats on energy, sugars and processing (NOVA group) together.

    One product beats another if none of the three values is higher and at least
    one is lower. Products without one of them, or with a negative one, are left
    out. ``rows`` is the feed, which gives the categories.

    Only the least sugars of each energy and NOVA group can stand, so products
    are reduced to those first. Their number follows the distinct values, not the
    products, and one pass in order of energy finds what is beaten.
    """
    measured = materialize(
        enriched.where("energy_kcal_value >= 0 AND sugars_value >= 0 AND nova_group >= 0")
        .join(_categories(rows), "product_code")
        .select("category", "product_code", "product_name", "energy_kcal_value", "sugars_value", "nova_group")
    )
    place = ["category", "nova_group", "energy_kcal_value"]
    least = measured.groupBy(place).agg(F.min("sugars_value").alias("sugars_value"))
    groups = least.select("category", F.col("nova_group").alias("level")).distinct()
    # A product competes with those of its own NOVA group and of all lower ones.
    rivals = (
        least.join(groups, "category")
        .where("nova_group <= level")
        .groupBy("category", "level", "energy_kcal_value")
        .agg(
            F.min("sugars_value").alias("any"),
            F.min(F.when(F.col("nova_group") < F.col("level"), F.col("sugars_value"))).alias("lower_group"),
            F.min(F.when(F.col("nova_group") == F.col("level"), F.col("sugars_value"))).alias("sugars_value"),
        )
    )
    less_energy = Window.partitionBy("category", "level").orderBy("energy_kcal_value").rowsBetween(Window.unboundedPreceding, -1)
    unbeaten = (
        rivals.withColumn("less_energy", F.min("any").over(less_energy))
        .where("sugars_value < coalesce(less_energy, double('Infinity')) AND sugars_value < coalesce(lower_group, double('Infinity'))")
        .select("category", F.col("level").alias("nova_group"), "energy_kcal_value", "sugars_value")
    )
    return measured.join(unbeaten, [*place, "sugars_value"], "left_semi").select(
        "category", "product_code", "product_name", "energy_kcal_value", "sugars_value", "nova_group"
    )


# Reference SQL (DuckDB) over the catalogue CTEs: every product against every other one of its category.
HEALTHIEST_PRODUCTS_SQL = """
WITH measured AS (
    SELECT category, product_code, product_name, energy_kcal_value, sugars_value, nova_group
    FROM enriched_products JOIN (SELECT product_code, arg_min(category, ingest_seq) AS category FROM product_rows
    WHERE product_code IS NOT NULL GROUP BY product_code) USING (product_code)
    WHERE energy_kcal_value >= 0 AND sugars_value >= 0 AND nova_group >= 0
)
SELECT * FROM measured a WHERE NOT EXISTS (
    FROM measured b WHERE b.category = a.category AND b.energy_kcal_value <= a.energy_kcal_value
    AND b.sugars_value <= a.sugars_value AND b.nova_group <= a.nova_group
    AND (b.energy_kcal_value < a.energy_kcal_value OR b.sugars_value < a.sugars_value OR b.nova_group < a.nova_group))
"""
