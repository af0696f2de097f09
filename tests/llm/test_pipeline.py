from corpus import prose
from corpus_pipeline import keep_one_of_each_group


def test_one_row_of_each_group_stays(spark):
    base = prose(500, 104)
    # 100 shingles each, 90 of them shared: 90 / 110 = 82 % similar.
    similar = " ".join(base.split()[:94]) + " " + prose(501, 10)
    rows = [(1, base, "a"), (2, similar, "a"), (3, prose(502, 50), "b"), (3, prose(502, 50), "b"), (4, prose(503, 50), "c")]
    rows += [(None, base, "a"), (None, prose(504, 50), "d"), (None, prose(504, 50), "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted({rows[0], rows[2], rows[4], rows[6]}, key=str)
