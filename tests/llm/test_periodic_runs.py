"""Runs against a search that tries every start and period."""

import itertools
import random

import pytest

from corpus import ODD_TEXTS, documents
from nutriframe.llm.periodic_runs import collapse_runs, find_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        start = 0
        for equal, stretch in itertools.groupby(same):
            length = len(list(stretch))
            if equal and length + period >= max(6, 4 * period):
                found.setdefault((start, length + period), period)
            start += length
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(6))
def test_runs_match_a_full_search(seed):
    rng = random.Random(seed)
    for _ in range(300):
        words = []
        while len(words) < rng.randint(0, 60):
            words += [rng.choice(b"abc"[: 1 + seed % 3 + 1]) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 2, 4, 5, 9])
        words = [bytes([w]) for w in words]
        assert find_runs(words) == every_run(words)


def test_long_repetitions():
    assert find_runs([b"a"] * 50_000) == [(0, 50_000, 1)]
    words = [b"%d" % (i % 5_000) for i in range(30_000)]
    assert find_runs([b"x", *words, b"y"]) == [(1, 30_000, 5_000)]


def test_collapsed_texts(spark):
    texts = [*ODD_TEXTS, "start " + "one  two\n" * 5 + "end", "la " * 6 + "la", "la la la la la", "a b a b a b a c"]
    rows = {r["doc_id"]: r for r in collapse_runs(documents(spark, texts, extra=True)).collect()}
    assert len(rows) == len(texts)
    end = len(ODD_TEXTS)
    assert [rows[end + n]["text"] for n in range(4)] == ["start one two end", "la", "la la la la la", "a b a b a b a c"]
    assert [tuple(r) for r in rows[end]["runs"]] == [(1, 10, 2)]
    for n, text in enumerate(ODD_TEXTS):
        if n != 10:
            assert rows[n]["text"].encode() == b" ".join((text or "").encode().split()) and rows[n]["runs"] == []
    assert collapse_runs(documents(spark, [])).count() == 0
