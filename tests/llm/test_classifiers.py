import random

from pyspark.sql import functions as F

from corpus import ODD_TEXTS, documents, prose
from nutriframe.llm.language_id import languages
from nutriframe.llm.toxicity import toxicity

# Made up for the tests: frequent words of three languages, mixed at random.
WORDS = {
    "en": "the of and to in that with for was this from which there would their".split(),
    "de": "der die und das nicht mit auch eine werden durch über sich noch wäre".split(),
    "fr": "le les des est une dans qui pour pas sur plus être avec où très même".split(),
}


def labelled(spark):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices(WORDS[lang], k=25)), lang) for n, lang in enumerate(list(WORDS) * 60)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_texts_not_learned_from(spark):
    docs = labelled(spark)
    got = languages(docs, F.col("doc_id") % 4 != 2).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 4 = 2").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.97 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_undetermined_languages(spark):
    docs = labelled(spark).unionByName(documents(spark, ODD_TEXTS).selectExpr("doc_id + 1000 doc_id", "text", "string(null) lang"))
    got = {r["doc_id"] - 1000: r["lang_pred"] for r in languages(docs, F.lit(True)).collect()}
    assert [n for n in range(len(ODD_TEXTS)) if got[n] == "und"] == [0, 1, 2, 8, 9]
    assert {r["lang_pred"] for r in languages(docs, F.lit(False)).collect()} == {"und"}
    numbers = docs.unionByName(documents(spark, ["½ 5²", "① Ⅷ", "5 m²"]).selectExpr("doc_id + 9000 doc_id", "text", "string(null) lang"))
    got = {r["doc_id"]: r["lang_pred"] for r in languages(numbers, F.lit(True)).where("doc_id >= 9000").collect()}
    assert got[9000] == got[9001] == "und" != got[9002]


def test_toxicity_of_texts_without_a_label(spark):
    # Made up for the test: every second text holds two abusive words.
    texts = [prose(n, 60) + (" you idiot, pathetic!" if n % 2 else "") for n in range(400)]
    docs = documents(spark, [*texts, *ODD_TEXTS], extra=True)
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)] + [(300, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity(docs, labels).collect()}
    assert len(got) == len(texts) + len(ODD_TEXTS)
    wrong = [n for n in range(300, 400) if got[n]["toxic"] != bool(n % 2)]
    assert len(wrong) <= 2
    assert not any(r["toxic"] for r in toxicity(docs, labels.limit(0)).collect())


def test_empty_tables(spark):
    none = documents(spark, [])
    assert languages(none.withColumn("lang", F.lit("en")), F.lit(True)).count() == 0
    assert toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
