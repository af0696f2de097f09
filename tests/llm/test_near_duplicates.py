import itertools

from corpus import ODD_TEXTS, documents, prose
from nutriframe.llm.near_duplicates import near_duplicates


def edited(text, *places):
    words = text.split(" ")
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def expected(texts):
    """Groups by comparing all pairs of full shingle sets."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def check(spark, texts, extra=False):
    got = sorted(tuple(row) for row in near_duplicates(documents(spark, texts, extra)).collect())
    assert got == expected(texts)


def test_groups_equal_those_of_all_pairs(spark):
    base, other = prose(10, 150), prose(11, 400)
    family = [edited(base, *range(3, 3 + 40 * n, 40)) for n in range(4)]
    chain = [edited(base, *range(5 * n, 5 * n + 8)) for n in range(12)]
    shared = [prose(100 + n, 80) + " " + prose(12, 60) for n in range(30)]
    check(spark, family + chain + [other, edited(other, 200), other.upper()] + shared + family[:2])


def test_family_larger_than_its_centres(spark):
    base = prose(20, 120)
    check(spark, [edited(base, n, (7 * n + 40) % 120, *([(11 * n + 70) % 120] if n % 2 else [])) for n in range(60)])


def test_odd_texts_and_clashing_columns(spark):
    check(spark, ODD_TEXTS, extra=True)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (None, None)], "doc_id long, text string")
    got = {tuple(row) for row in near_duplicates(rows).collect()}
    assert got == {(None, 1, 3, False), (3, 1, 3, True), (None, 0, None, False)}
