"""Personal data, all of it made up for the test: strict rules against plain patterns, the model on held-out examples."""

import random
import re

import numpy as np
import pytest

from corpus import ODD_TEXTS, documents, prose
from nutriframe.llm import personal_data
from nutriframe.llm.personal_data import CARD, EMAIL, IP, KINDS, PHONE, found_spans, passes_luhn, personal_data as find, ruled_spans, train
from nutriframe.llm.span_model import Lattice, SpanModel

PATTERNS = {
    EMAIL: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    IP: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(n) <= 255 for n in s.split("."))),
    CARD: (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(d := re.sub("[ -]", "", s)) <= 19 and passes_luhn(d)),
    PHONE: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def test_rules_match_plain_patterns():
    rng = random.Random(2)
    pieces = ["a", "é", "@", "@x.y", ".", "-", " ", "+", "1", "25", "4111 1111 1111 1111", "(", "%", "1.2.3.4", "0", "300", "\n", "+1 (663) 555-6869"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        plain = [(kind, *m.span()) for kind, (pattern, ok) in PATTERNS.items() for m in re.finditer(pattern, text) if ok(m[0])]
        assert ruled_spans(text) == plain, text


def test_check_digits():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112") and passes_luhn("378282246310005")


def test_best_spans_match_a_full_search():
    rng = np.random.default_rng(0)
    model = SpanModel(30, 2)
    for _ in range(50):
        model.weights[:], model.follows[:] = rng.normal(size=(30, 3)), rng.normal(size=(3, 3))
        spans = [(a, b) for a in range(6) for b in range(a + 1, 7) if rng.random() < 0.5]
        features = rng.integers(0, 30, (len(spans), 2)).tolist()
        score = {span: model.weights[row].sum(axis=0) for span, row in zip(spans, features)}

        def best(at, last):
            if at == 6:
                return 0, []
            total, rest = best(at + 1, 0)
            ways = [(total + model.follows[last, 0], rest)]
            for (a, b), gain in score.items():
                if a == at:
                    for label in (1, 2):
                        total, rest = best(b, label)
                        ways.append((total + gain[label] + model.follows[last, label], [(a, b, label), *rest]))
            return max(ways, key=lambda way: way[0])

        assert model.best(Lattice.of(6, [s for s in spans if s[1] <= 6], [f for s, f in zip(spans, features) if s[1] <= 6])) == best(0, 0)[1]


@pytest.fixture(scope="module")
def model():
    return train(prose(5, 400).split())


def test_held_out_examples(model, monkeypatch):
    """Examples with other numbers and words: nearly all data is found, nearly nothing else."""
    class Other(random.Random):
        def __init__(self, _):
            super().__init__(99)

    monkeypatch.setattr(personal_data.random, "Random", Other)
    found = right = true = 0
    for text, spans in personal_data._examples(prose(6, 400).split()):
        got = {(k, s, e) for part in found_spans(text, model) for k, s, e in part}
        expected = {(KINDS[label - 1], s, e) for s, e, label in spans}
        found, right, true = found + len(got), right + len(got & expected), true + len(expected)
    assert right / true > 0.9 and right / found > 0.9


def test_documents(spark, model, monkeypatch):
    monkeypatch.setattr(personal_data, "train", lambda words: model)
    texts = [*ODD_TEXTS, "Ring (212) 555-0199 or mail ann.lee@example.org, not 12:30 or 1,234.50.", "9" * 200_000, "@" * 50_000]
    rows = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find(documents(spark, texts, extra=True)).collect()}
    assert len(rows) == len(texts)
    assert all(not rows[n] for n in range(len(ODD_TEXTS)))
    assert rows[len(ODD_TEXTS)] == [("email", 28, 47, True), ("phone", 5, 19, False)]
    assert find(documents(spark, [])).count() == 0
