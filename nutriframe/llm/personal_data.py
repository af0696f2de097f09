"""Finds personal data in texts: by strict rules, and by a span model for what the rules miss.

The rules know mail addresses, IP addresses, card and phone numbers in their
usual form. People also write them in other ways: without the country code, with
the ``@`` spelt out, in unusual groups. The model sees each candidate as a whole
(its shape, digits and check digit, its surroundings) and picks the spans of a
stretch of text together, so that they don't overlap and each gets one kind.

It is trained on made-up data of every kind and on numbers that look similar
but are none (dates, prices, versions, failed check digits), set between words of
a sample of the texts.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.llm.span_model import Lattice, SpanModel

EMAIL, IP, CARD, PHONE, SECRET, IDENTITY = KINDS = ("email", "ip", "card", "phone", "secret", "identity")
RULED = KINDS[:4]

# Texts whose words surround the training examples, and the number of examples.
SAMPLE_TEXTS = 200
EXAMPLES = 1_000

# Longest span in tokens: words, numbers, single signs and white space.
MAX_TOKENS = 24
# A candidate without the sign of an address has four numbers, is a long word with digits, or holds
# at least this many digits in at most this many numbers.
MIN_DIGITS = 7
MAX_NUMBERS = 8
MIN_SECRET = 16
FEATURES = 1 << 12

LAYOUT = "doc_id long, spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>"

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def _mail_addresses(text: str) -> Iterator[Span]:
    # From each sign backwards: trying every letter as a start takes too long in texts without spaces.
    passed = 0
    sign = text.find("@")
    while sign >= 0:
        before = text[passed:sign]
        start = passed + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield EMAIL, start, domain.end()
        passed = domain.end() if domain else sign + 1
        sign = text.find("@", passed)


def ruled_spans(text: str) -> list[Span]:
    """What the strict rules find: kind, start and end (exclusive) in code points, by kind, then start."""
    found = list(_mail_addresses(text))
    if any(d in text for d in "0123456789"):
        found += [(IP, *m.span()) for m in _NUMBERS.finditer(text) if all(_is_byte(n) for n in m[0].split("."))]
        found += [(CARD, *m.span()) for m in _DIGITS.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        found += [(PHONE, *m.span()) for m in _DIALLED.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


_TOKEN = re.compile(r"\w+|\s|[^\w\s]")
# What a candidate holds: a digit, the sign of an address, or that sign in words.
_SPELT_AT = re.compile(r"[\[({<]\s?at\s?[\])}>]|\bat\b(?=\s\S+\s(?:dot\b|\.))", re.I)
_TRIGGER = re.compile(rf"[0-9]+|@|{_SPELT_AT.pattern}", re.I)
# Text between triggers that may belong to one span.
_REACH = 40


def _stretches(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a text around triggers, without the spans already taken."""
    # Latest first, so that those passed can be taken off the end.
    edges = sorted(((start, end) for _, start, end in taken), reverse=True)
    first, last = 0, 0
    for match in _TRIGGER.finditer(text):
        if match.start() > last + _REACH or not last:
            yield from _without(first, last, edges)
            first = max(last, match.start() - _REACH)
            while first > last and text[first - 1].isalnum():
                first -= 1
        if match.end() + _REACH > last:
            last = min(len(text), match.end() + _REACH)
            while last < len(text) and text[last].isalnum():
                last += 1
    yield from _without(first, last, edges)


def _without(first: int, last: int, edges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    while edges and edges[-1][0] < last:
        start, end = edges.pop()
        if end > first:
            if start > first:
                yield first, start
            first = end
            if end > last:
                edges.append((start, end))
                return
    if first < last:
        yield first, last


def _bucket(number: int) -> int:
    return number if number < 20 else 20 + number // 10


def _shape(span: str) -> str:
    """The span with its numbers and words replaced by their kind and, for short numbers, their length."""
    def kind(token: re.Match) -> str:
        word = token[0]
        if word.isdigit():
            return f"{len(word)}" if len(word) < 6 else "n"
        if word.isalpha():
            return word.lower() if word.lower() in ("at", "dot") else "a"
        return "m" if word.isalnum() else word

    return _TOKEN.sub(kind, span)[:24]


def _around(text: str, place: int, step: int) -> str:
    at = place if step > 0 else place - 1
    if not 0 <= at < len(text):
        return ""
    sign = text[at]
    return "9" if sign.isdigit() else "a" if sign.isalpha() else " " if sign.isspace() else sign


def _features(text: str, start: int, end: int) -> list[int]:
    span = text[start:end]
    digits = _digits(span)
    words = [w for w in re.split(r"\W+", span) if w]
    longest = max(words, key=len, default="")
    numbers = [int(n) if len(n) < 4 else 999 for n in re.findall("[0-9]+", span)]
    shape = _shape(span)
    named = [
        f"shape {shape}",
        f"signs {re.sub('[0-9a-z]+', 'x', shape)}",
        f"digits {_bucket(len(digits))} {span[:1] == '+'}",
        f"luhn {13 <= len(digits) <= 19 and passes_luhn(digits)} {len(digits) == sum(map(len, words))}",
        f"parts {len(numbers)} {max(numbers, default=0) < 256}",
        f"longest {_bucket(len(longest))} {longest.isdigit()} {longest.isalpha()}",
        f"sign {'@' in span} {bool(_SPELT_AT.search(span))} {' ' in span}",
        f"before {_around(text, start, -1)}",
        f"behind {_around(text, end, 1)}",
        f"before number {_around(text, start, -1)} {text[start - 2 : start - 1].isdigit()} {bool(digits)}",
        f"behind number {_around(text, end, 1)} {text[end + 1 : end + 2].isdigit()} {bool(digits)}",
        "any",
    ]
    return [crc32(name.encode()) % FEATURES for name in named]


def _lattice(text: str, first: int, last: int) -> tuple[Lattice, list[int]]:
    """The candidates in a part of a text, and where its tokens start and end."""
    tokens = [m.span() for m in _TOKEN.finditer(text, first, last)]
    edges = [start for start, _ in tokens] + [last]
    # An address neither begins nor ends with its sign in words.
    inner = [text[start:end].lower() in ("at", "dot") for start, end in tokens]
    closes = [text[start].isalnum() and not within for (start, _), within in zip(tokens, inner)]
    opens = [closed or text[start] in "+(" for (start, _), closed in zip(tokens, closes)]
    marks = [m.start() for m in _TRIGGER.finditer(text, first, last) if not m[0].isdigit()]
    # Up to each token: signs of addresses, tokens with digits, and digits.
    passed = [(0, 0, 0)]
    for start, end in tokens:
        digits = len(_digits(text[start:end]))
        passed.append((bisect_left(marks, end), passed[-1][1] + (digits > 0), passed[-1][2] + digits))

    def may_be_personal(a: int, b: int) -> bool:
        signs, numbers, digits = (after - before for before, after in zip(passed[a], passed[b]))
        long_word = b == a + 1 and tokens[a][1] - tokens[a][0] >= MIN_SECRET and digits > 0
        return signs > 0 or numbers == 4 or (numbers <= MAX_NUMBERS and digits >= MIN_DIGITS) or long_word

    spans = [
        (a, b)
        for a in range(len(tokens)) if opens[a]
        for b in range(a + 1, min(a + MAX_TOKENS, len(tokens)) + 1) if closes[b - 1] and may_be_personal(a, b)
    ]
    return Lattice.of(len(tokens), spans, [_features(text, edges[a], tokens[b - 1][1]) for a, b in spans]), edges


def _examples(words: list[str]) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up texts with the spans and kinds of the personal data in them."""
    rng = random.Random(0)

    def digits(pattern: str) -> str:
        return re.sub("9", lambda _: rng.choice("0123456789"), pattern)

    def word() -> str:
        return rng.choice(words)

    def card(pattern: str, valid=True) -> str:
        while passes_luhn(_digits(number := digits(pattern))) != valid:
            pass
        return number

    def mail() -> str:
        at = rng.choice(["@", " @ ", " at ", "(at)", " (at) ", "[at]", " [at] "])
        dot = rng.choice([" dot ", " [dot] ", "(dot)", " . "] if "@" in at or at == " at " else [".", " dot ", " [dot] ", "(dot)"])
        name = rng.choice([word(), f"{word()}.{word()}", f"{word()}{digits('99')}"])
        return f"{name}{at}{word()}{dot}{rng.choice(['com', 'org', 'de', 'fr', 'net', 'es'])}"

    def secret() -> str:
        alphabet = rng.choice(["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"])
        return "".join(rng.choices(alphabet, k=rng.choice([20, 24, 32, 40, 40, 64])))

    phones = ["(999) 999-9999", "999-999-9999", "999.999.9999", "0999 9999999", "0999/999999", "00 99 999 999999", "09 99 99 99 99", "1-999-999-9999", "(0999) 999 999"]
    personal: list[tuple[int, Callable[[], str]]] = [
        (EMAIL, mail),
        (IP, lambda: ".".join(str(rng.randrange(256)) for _ in range(4)).replace(".", rng.choice(["[.]", " . ", "(.)"]))),
        (IP, lambda: ":".join("".join(rng.choices("0123456789abcdef", k=4)) for _ in range(8))),
        (CARD, lambda: card(rng.choice(["3999 999999 99999", "399999999999999", "4999.9999.9999.9999", "5999  9999  9999  9999", "4999/9999/9999/9999"]))),
        (PHONE, lambda: digits(rng.choice(phones))),
        (PHONE, lambda: digits(rng.choice(phones))),
        (SECRET, secret),
        (IDENTITY, lambda: digits("999-99-9999")),
        (IDENTITY, lambda: digits(rng.choice(["DE99 9999 9999 9999 9999 99", "FR9999999999999999999999999", "ES99 9999 9999 9999 9999 9999"]))),
    ]
    harmless = [
        "2099-01-99", "99.09.2099", "99/99/1999", "99:99", "9,999.99", "99.99", "9.9.9", "2.0", "1999", "2099", "9", "99", "999", "99 999 999",
        "9999-9999", "9-99", "999999", "9999999999", "99999 999", "1999-2099", "978-9-99-999999-9", "10.9999/999999", "99 x 99", "999.999.999",
        "9999 9999 99", "+99 %", "99999", "999 999",
    ]
    for _ in range(EXAMPLES):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += " ".join(word() for _ in range(rng.randint(0, 4))) + rng.choice([" ", " ", " ", "\n", ": ", " (", ' "', '="'])
            if rng.random() < 0.5:
                kind, make = rng.choice(personal)
                found = make()
                spans.append((len(text), len(text) + len(found), KINDS.index(kind) + 1))
                text += found
            elif rng.random() < 0.25:
                text += card(rng.choice(["4999999999999999", "9999 9999 9999 9999", "399999999999999"]), valid=False)
            elif rng.random() < 0.1:
                text += digits("399.999.999.999")
            else:
                text += digits(rng.choice(harmless))
            text += rng.choice(["", "", " ", ". ", ", ", ") ", '" ', "###"]) + " "
        yield text + word(), spans


def train(words: list[str]) -> SpanModel:
    """Fit the span model on made-up data between the given words."""
    known = []
    for text, spans in _examples(words or ["word"]):
        lattice, edges = _lattice(text, 0, len(text))
        place = {at: n for n, at in enumerate(edges)}
        truth = {(place[start], place[end]): kind for start, end, kind in spans if start in place and end in place}
        if len(truth) == len(spans) and truth.keys() <= lattice.places().keys():
            known.append((lattice, truth))
    return SpanModel(FEATURES, len(KINDS)).fit(known, passes=3)


def found_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The spans of the rules, and those that the model adds between them."""
    ruled = ruled_spans(text)
    added = []
    for first, last in _stretches(text, ruled):
        lattice, edges = _lattice(text, first, last)
        if len(lattice.starts):
            added += [(KINDS[label - 1], edges[a], edges[b]) for a, b, label in model.best(lattice)]
    return ruled, added


def personal_data(docs: DataFrame) -> DataFrame:
    """Every document with its spans of personal data: kind, start and end (exclusive) in code points.

    Spans come by kind, in the order of ``KINDS``, then start; ``by_rule`` tells
    whether a strict rule found them. Those of the rules may overlap between
    kinds; those of the model overlap nothing. Null and empty texts have none.
    Repeated rows each give a row; other columns are ignored.

    The words around the training examples come from SAMPLE_TEXTS texts, chosen
    by a hash of their ids. Nothing else depends on other documents, so nothing
    is shuffled and any text can be worked on again by itself.
    """
    named = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    # Only ids and a few words of each text reach the driver.
    order = named.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [row["doc_id"] for row in order.limit(SAMPLE_TEXTS).collect()]
    pure = F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?U)\b\p{Alpha}{1,20}\b"), 0))
    sample = named.where(F.col("doc_id").isin(chosen)).select(F.slice(pure, 1, 100).alias("words")).limit(SAMPLE_TEXTS)
    words = sorted({word for row in sample.collect() for word in row["words"] or []})
    model = train(words)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ruled, added = found_spans(text.as_py() or "", model)
                spans = [(*span, True) for span in ruled] + [(*span, False) for span in added]
                spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
                rows.append([{"kind": k, "start": s, "end": e, "by_rule": r} for k, s, e, r in spans])
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return named.mapInArrow(find, LAYOUT)
