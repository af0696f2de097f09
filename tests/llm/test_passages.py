import random
import re

import pytest

from corpus import ODD_TEXTS, documents, prose
from nutriframe.llm.decontamination import benchmark_matches
from nutriframe.llm.substring_dedup import deduplicated_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def matches(text, items):
    found, hit, own = set(), set(), words(text)
    for item_id, item in items:
        wanted = words(item)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for start in range(len(own) - size + 1 if size else 0):
            if tuple(own[start : start + size]) in windows:
                found.add(str(item_id))
                hit.update(range(start, start + size))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("bytes_per_pass", [1_000_000, 400])
def test_benchmark_passages_equal_a_plain_search(spark, bytes_per_pass):
    items = [(n, prose(200 + n, 30)) for n in range(12)] + [(10, prose(210, 30)), (20, "zum Beispiel"), (21, None), (None, "one"), (22, "?!")]
    part = " ".join(items[3][1].split()[5:20])
    texts = [*ODD_TEXTS, f"{prose(5, 40)} {items[1][1]}, {items[2][1].upper()}", f"a {part} b", part[:-3], "so Zum-beispiel: x", items[10][1]]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_matches(documents(spark, texts, extra=True), table, bytes_per_pass).collect()
    assert len(got) == len(texts)
    for row in got:
        hit = sum(span["length"] for span in row["spans"])
        assert (row["n_words"], hit, row["item_ids"]) == matches(texts[row["doc_id"]], [i for i in items if i[0] is not None])


def test_no_items_or_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_matches(documents(spark, ["a b"]), none).collect()] == [(0, 2, [], [])]
    assert benchmark_matches(documents(spark, []), none).count() == 0


def test_later_copies_of_long_passages_go(spark):
    passage, short = prose(300, 80), "Made up for this test, all rights kept."
    texts = [f"{prose(301 + n, 50)}\n{passage} {prose(330 + n, 50)} {short}" for n in range(20)] + [prose(400, 90)]
    got = {r["doc_id"]: r for r in deduplicated_passages(documents(spark, texts, extra=True)).collect()}
    assert got[0]["text"] == texts[0] and got[20]["text"] == texts[20]
    for n in range(1, 20):
        text = got[n]["text"]
        left = len(set(passage.split()) & set(text.split()))
        assert left < 40 and short in text
        assert prose(301 + n, 50) in text
        assert len(text.split()) + sum(run["words"] for run in got[n]["removed"]) == len(texts[n].split())
        assert got[n]["others"]["value"] == "y"


def test_only_passages_of_over_fifty_words_go(spark):
    """Against a search over all runs of 51 words; passages stand at any place, once or more, and in one document twice."""
    rng = random.Random(7)
    passages = {size: prose(700 + size, size).split() for size in (20, 35, 49, 50, 51, 52, 60, 90, 150)}
    docs = []
    for n in range(60):
        parts = [prose(800 + 10 * n + k, rng.randint(1, 30)).split() for k in range(4)]
        chosen = rng.choices(list(passages), k=3)
        docs.append([*parts[0], *passages[chosen[0]], *parts[1], *passages[chosen[1]], *parts[2], *passages[chosen[2]], *parts[3]])
    found = deduplicated_passages(documents(spark, [" ".join(words) for words in docs])).collect()
    removed = {r["doc_id"]: {n for run in r["removed"] for n in range(run["first"], run["first"] + run["words"])} for r in found}
    seen = set()
    for number, words in enumerate(docs):
        repeated = set()
        for start in range(len(words) - 50):
            window = tuple(words[start : start + 51])
            if window in seen:
                repeated.update(range(start, start + 51))
            seen.add(window)
        assert removed[number] <= repeated
        # A word beside a passage may equal that beside a copy in another document than the first.
        assert len(repeated - removed[number]) <= 2
    assert sum(map(len, removed.values())) > 5_000


def test_passages_wrapped_at_another_width_go(spark):
    passage = prose(600, 200).split()
    lines = lambda width: "\n  ".join(" ".join(passage[n : n + width]) for n in range(0, 200, width))
    texts = [f"{prose(601, 30)}\n{lines(9)}", f"{prose(602, 30)}\n{lines(7)}\n\n{prose(603, 30)}"]
    got = {r["doc_id"]: r["text"] for r in deduplicated_passages(documents(spark, texts)).collect()}
    assert got[0] == texts[0]
    assert len(set(passage) & set(got[1].split())) < 40
    assert prose(602, 30) in got[1] and prose(603, 30) in got[1]


def test_odd_texts_keep_their_rows(spark):
    got = {r["doc_id"]: r["text"] for r in deduplicated_passages(documents(spark, ODD_TEXTS)).collect()}
    assert len(got) == len(ODD_TEXTS) and got[0] is None and got[1] == ""
    assert got[11] == ODD_TEXTS[11] and len(got[14].split()) < 30
    rows = spark.createDataFrame([(None, prose(1, 60)), (None, prose(1, 60)), (5, prose(1, 60))], "doc_id long, text string")
    assert {r["text"] for r in deduplicated_passages(rows).collect()} == {prose(1, 60)}
    assert deduplicated_passages(documents(spark, [])).count() == 0
