"""Finds words that repeat periodically inside a text, and keeps one period of them.

Generated and scraped text can fall into a loop: the same sentence, table row or
menu over and over. Such a stretch is a run: consecutive words in which words
``period`` apart are identical.

The runs of a text come from the suffix automaton of its words. Each state holds
strings that end at the same places, and links lead from a string to its shorter
endings. Words are then appended one after another. The endings of the text so
far lie on one path of links; an access, as in a link-cut tree, colours that path
with the new end and tells where each part of it ended before. If a part's longest
string ended ``distance`` words earlier and is at least as long as that, it meets
its earlier copy: a repetition with that period, which can't be extended to the
left. The last word up to which it stays true is its end. As the tree is complete
before the first access, no links are cut; the coloured parts lie on heavy paths,
one stack for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nutriframe.llm.words import texts

# A run holds at least this many periods and words.
MIN_PERIODS = 4
MIN_WORDS = 6

LAYOUT = "doc_id long, text string, runs array<struct<start: long, length: long, period: long>>"
_ARROW = pa.schema([
    ("doc_id", pa.int64()),
    ("text", pa.string()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs and its text without their repetitions.

    ``runs`` lists start (number of the first word, from 0), length in words and
    smallest period, ordered by start and period. Runs are as long as possible
    and may overlap. In ``text``, words stand one space apart, and words that any
    run holds behind its first period are gone. Null and empty texts give no runs
    and an empty text. Repeated rows each give a row; other columns are ignored.

    Each text is worked on by itself, so nothing is shuffled. Memory grows with
    the longest stretch of frequent words, by about a kilobyte per word.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(_collapse, LAYOUT)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, kept = [], []
        for text in texts(batch):
            words = text.split() if text else []
            runs = find_runs(words)
            if runs:
                dropped = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                words = [word for word, times in zip(words, np.cumsum(dropped)) if not times]
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            kept.append(b" ".join(words).decode())
        yield pa.record_batch([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(found, _ARROW.field("runs").type)], schema=_ARROW)


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, ordered by start and period."""
    if len(words) < MIN_WORDS:
        return []
    numbers = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    runs = []
    for first, last in _dense_stretches(ids):
        found = _runs_of_stretch(ids[first:last].tolist())
        runs += [(first + s, n, p) for s, n, p in found if n >= MIN_WORDS]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _dense_stretches(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """The stretches that can hold runs: every word of a run occurs MIN_PERIODS times in it, so rarer words part them."""
    waiting = [(0, len(ids))]
    while waiting:
        first, last = waiting.pop()
        part = ids[first:last]
        rare = np.flatnonzero(np.bincount(part - part.min())[part - part.min()] < MIN_PERIODS)
        if not len(rare):
            yield first, last
            continue
        edges = np.concatenate(([-1], rare, [len(part)]))
        wide = np.flatnonzero(np.diff(edges) > MIN_WORDS)
        waiting += [(first + int(edges[k]) + 1, first + int(edges[k + 1])) for k in wide]


def _suffix_automaton(ids: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest string and link of every state, and the state of every prefix."""
    longest, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for word in ids:
        state = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        moves.append({})
        before = last
        while before >= 0 and word not in moves[before]:
            moves[before][word] = state
            before = link[before]
        if before >= 0:
            target = moves[before][word]
            if longest[before] + 1 < longest[target]:
                copy = len(longest)
                longest.append(longest[before] + 1)
                link.append(link[target])
                moves.append(moves[target].copy())
                link[target] = copy
                while before >= 0 and moves[before].get(word) == target:
                    moves[before][word] = copy
                    before = link[before]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return longest, link, prefixes


def _heavy_paths(longest: list[int], link: list[int]) -> list[int]:
    """The top state of every state's heavy path: any way to the root crosses few of them."""
    order = np.argsort(longest, kind="stable").tolist()
    sizes = [1] * len(link)
    heavy = [-1] * len(link)
    for state in reversed(order[1:]):
        parent = link[state]
        sizes[parent] += sizes[state]
        if heavy[parent] < 0 or sizes[state] > sizes[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state and link[state]:
            top[state] = top[link[state]]
    return top


def _runs_of_stretch(ids: list[int]) -> list[tuple[int, int, int]]:
    longest, link, prefixes = _suffix_automaton(ids)
    top = _heavy_paths(longest, link)
    # Per heavy path, its coloured parts from the longest strings to the shortest: longest string, last end.
    parts = [[] for _ in link]
    ends = {}
    for end, state in enumerate(prefixes):
        seen = -1
        while state:
            head, length = top[state], longest[state]
            stack = parts[head]
            while stack:
                reach, before = stack[-1]
                distance = end - before
                shared = min(reach, length)
                # Of parts with one last end, the first has the longest string.
                if before != seen and shared >= (MIN_PERIODS - 1) * distance:
                    ends[before - shared + 1, distance] = end
                seen = before
                if reach <= length:
                    stack.pop()
                if reach >= length:
                    break
            stack.append((length, end))
            state = link[head]
    return [(start, end - start + 1, period) for (start, period), end in ends.items()]
