"""Benchmark passages inside documents, by a prefix-filtered containment join.

A benchmark item is looked for as its windows of consecutive words. A window
can only occur where all of its shingles occur, so it is enough to look for one
of them: the rarest over all documents. A document position that holds such a
shingle fixes where the window would begin; windows that would stick out of the
document are dropped and the others compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.llm.words import WordHashes, shingle_hashes, texts

WINDOW_WORDS = 13
SHINGLE_WORDS = 5

# Benchmark text that is searched for in one pass over the documents; a larger benchmark takes more passes.
BYTES_PER_PASS = 32_000_000

# Everything but ASCII digits, letters and bytes of non-ASCII characters separates words.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

MATCHES = "doc_id long, digest binary, n_words long, spans array<struct<start:long,length:long>>, item_ids array<string>"


def item_words(text: bytes | None) -> list[bytes]:
    return text.lower().translate(_TO_SPACE).split() if text else []


class Windows:
    """Distinct windows of a group of items and the items each belongs to."""

    def __init__(self, items: list[tuple[str, str | None]]):
        hashes = WordHashes()
        owners = defaultdict(set)
        for item_id, text in items:
            words = hashes.of(item_words(text.encode() if text else None))
            length = min(WINDOW_WORDS, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                owners[words[start : start + length].tobytes()].add(item_id)
        self.words = [np.frombuffer(key, np.uint64) for key in owners]
        self.items = list(owners.values())

    def shingles(self) -> dict[int, np.ndarray]:
        """All shingles of the windows by size; short windows are one shingle."""
        found = defaultdict(list)
        for words in self.words:
            size = min(SHINGLE_WORDS, len(words))
            found[size].append(shingle_hashes(words, size))
        return {size: np.unique(np.concatenate(values)) for size, values in found.items()}

    def by_rarest(self, counts: dict[tuple[int, int], int]) -> dict[int, dict[int, list[tuple[int, int]]]]:
        """Per shingle size: the chosen shingle -> windows and the shingle's place in them."""
        chosen = defaultdict(lambda: defaultdict(list))
        for number, words in enumerate(self.words):
            size = min(SHINGLE_WORDS, len(words))
            rarity = [(counts.get((size, value), 0), value, place) for place, value in enumerate(shingle_hashes(words, size).tolist())]
            _, value, place = min(rarity)
            chosen[size][value].append((number, place))
        return {size: dict(values) for size, values in chosen.items()}


class _Lookup:
    """Positions of wanted shingles in a text: a bit table rejects most, a sorted search decides."""

    BITS = 22

    def __init__(self, wanted: np.ndarray):
        self.wanted = np.sort(wanted)
        self.table = np.zeros(1 << self.BITS, bool)
        self.table[self.wanted >> np.uint64(64 - self.BITS)] = True

    def positions(self, shingles: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.table[shingles >> np.uint64(64 - self.BITS)])
        values = shingles[maybe]
        place = np.minimum(np.searchsorted(self.wanted, values), len(self.wanted) - 1)
        return maybe[self.wanted[place] == values]


def _count_shingles(wanted: dict[int, np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        lookups = {size: _Lookup(values) for size, values in wanted.items()}
        totals = {size: np.zeros(len(values), np.int64) for size, values in wanted.items()}
        for batch in batches:
            for text in texts(batch):
                words = hashes.of(item_words(text))
                for size, lookup in lookups.items():
                    shingles = shingle_hashes(words, size)
                    found = shingles[lookup.positions(shingles)]
                    np.add.at(totals[size], np.searchsorted(lookup.wanted, found), 1)
        for size, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(some), size, np.int32)),
                    pa.array(lookups[size].wanted[some].view(np.int64)),
                    pa.array(counts[some]),
                ],
                ["size", "shingle", "n"],
            )

    return run


def _find_windows(windows, chosen):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        searched = windows.value
        lookups = {size: _Lookup(np.fromiter(values, np.uint64, len(values))) for size, values in chosen.value.items()}
        for batch in batches:
            digests, lengths, spans, items = [], [], [], []
            for text in texts(batch):
                words = hashes.of(item_words(text))
                hit, found = np.zeros(len(words) + 1, np.int64), set()
                for size, lookup in lookups.items():
                    shingles = shingle_hashes(words, size)
                    for position in lookup.positions(shingles).tolist():
                        for number, place in chosen.value[size][int(shingles[position])]:
                            window, start = searched.words[number], position - place
                            end = start + len(window)
                            if start >= 0 and end <= len(words) and np.array_equal(words[start:end], window):
                                hit[start] += 1
                                hit[end] -= 1
                                found |= searched.items[number]
                digests.append(xxhash.xxh3_128_digest(text or b""))
                lengths.append(len(words))
                spans.append(_spans(hit))
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(digests, pa.binary()),
                    pa.array(lengths, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["doc_id", "digest", "n_words", "spans", "item_ids"],
            )

    return run


def _spans(changes: np.ndarray) -> list[dict[str, int]]:
    """Runs of covered words, from +1 where a window begins and -1 behind its end."""
    if not changes.any():
        return []
    covered = np.concatenate([[0], (np.cumsum(changes) > 0).view(np.int8), [0]])
    edges = np.flatnonzero(np.diff(covered))
    return [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]


def _merged(passes: list[DataFrame]) -> DataFrame:
    """One result from passes that each searched for other items."""
    if len(passes) == 1:
        return passes[0]
    every = passes[0]
    for other in passes[1:]:
        every = every.unionByName(other)
    join_spans = F.udf(_join_spans, "array<struct<start:long,length:long>>")
    return (
        every.groupBy("doc_id", "digest", "n_words")
        .agg(
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
            (F.count("*") / len(passes)).cast("int").alias("copies"),
        )
        .withColumn("spans", join_spans("spans"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .drop("copies", "copy")
    )


def _join_spans(spans):
    joined: list[list[int]] = []
    for start, length in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], start + length)
        else:
            joined.append([start, start + length])
    return [(start, end - start) for start, end in joined]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Find where documents hold windows of benchmark items.

    A window is 13 consecutive words of an item, or the whole item if it is
    shorter. Words are runs of ASCII letters and digits and of non-ASCII
    characters, A-Z in lower case. Returns one row per document: ``doc_id``,
    ``n_words``, ``spans`` (runs of words inside occurring windows, first word
    and length) and ``item_ids`` (items with an occurring window, sorted as
    strings). A null text has no words. Items without text or id are not looked
    for; repeated items count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // bytes_per_pass + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passes = []
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        windows = Windows([tuple(row) for row in part.collect()])
        counted = (
            rows.mapInArrow(_count_shingles(windows.shingles()), "size int, shingle long, n long")
            .groupBy("size", "shingle").agg(F.sum("n").alias("n"))
        )
        counts = {(row["size"], row["shingle"] % (1 << 64)): row["n"] for row in counted.collect()}
        sent = spark.sparkContext.broadcast(windows), spark.sparkContext.broadcast(windows.by_rarest(counts))
        passes.append(rows.mapInArrow(_find_windows(*sent), MATCHES))
    return _merged(passes).drop("digest")
