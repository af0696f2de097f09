"""Packing of tokenized documents into training sequences of equal cost.

A document costs time linear in its tokens plus attention over itself, which is
quadratic. Within a pool of documents, the longest are placed first, each in the
sequence that has cost least so far and still has room for it; a document for
which no sequence has room is cut. Every task packs what it reads, so nothing is
shuffled, and only the rest of its last pool leaves sequences shorter than full.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Full sequences that are packed together; bounds the tokens a task holds.
POOL_SEQUENCES = 256

# Words whose ids are remembered before a worker starts over; about 0.2 KB each.
CACHE_SIZE = 800_000

# Text that is tokenized at a time; bounds the memory for its words.
SLICE_BYTES = 8 << 20

# Not behind a capital I with dot: in lower case it ends in a combining mark, which stays with the sign.
_WORD_END = r"([^\PL\x{0130}]|\pN)([.,;:!?])"

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Part of a document; ``ids`` are unsigned little-endian 32-bit integers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * length]), self._replace(
            start=self.start + length, ids=self.ids[4 * length :]
        )


class WordIds:
    """Token ids of texts, joined from the ids of their words.

    The tokenizer splits at white space, and between letters or digits and
    punctuation, before it merges anything. So a text's ids are those of its
    words in order, with punctuation behind a word as a word of its own. Only
    distinct words are looked up.
    """

    def __init__(self, tokenizer: str, cache_size: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._cache_size = cache_size
        self._known: dict[str, bytes] = {}

    def _encoded(self, words: list[str]) -> list[bytes]:
        if len(self._known) > self._cache_size:
            self._known.clear()
        # Case makes no difference to the tokenizer, except in its special strings, which begin with "<".
        words = [word.lower() if word.isascii() and "<" not in word else word for word in words]
        missing = [word for word in dict.fromkeys(words) if word not in self._known]
        for word, encoding in zip(missing, self._tokenizer.encode_batch_fast(missing, add_special_tokens=False)):
            self._known[word] = array("I", encoding.ids).tobytes()
        return [self._known[word] for word in words]

    def of(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts.fill_null(""), _WORD_END, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        if not len(words):
            return [b""] * len(texts)
        ids = self._encoded(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        begins = np.cumsum(sizes, dtype=np.int32) - sizes
        order = words.indices.to_numpy()
        sizes = sizes[order]
        ends = np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))
        # Place of every token in the joined ids: where its word begins there, plus its place in the word.
        places = np.repeat(begins[order] - ends[:-1], sizes) + np.arange(ends[-1], dtype=np.int32)
        tokens = np.frombuffer(b"".join(ids), np.uint32)[places]
        bounds = ends[split.offsets.to_numpy()].tolist()
        return [tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _worker_ids(tokenizer: str, cache_size: int) -> WordIds:
    """The word ids of a worker process, which its later tasks go on using."""
    return WordIds(tokenizer, cache_size)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about SLICE_BYTES; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield texts.slice(first, last - first)
        first = last


def pack(pieces: list[Piece], count: int, size: int, width: int) -> tuple[list[tuple[Piece, int, int]], list[Piece]]:
    """Fill ``count`` sequences of ``size`` tokens; returns (piece, sequence, offset) and what is left.

    ``width`` is the model's hidden width: it sets how long a document must be
    for its attention to cost as much as everything else.
    """
    placed, left = [], []
    room, cost = np.full(count, size), np.zeros(count)
    whole = []
    for piece in pieces:
        while piece.length > size:
            part, piece = piece.cut(size)
            whole.append(part)
        whole.append(piece)
    stack = sorted(whole, key=lambda piece: piece.length)
    while stack:
        piece = stack.pop()
        fits = np.flatnonzero(room >= piece.length)
        if not len(fits):
            fits = np.flatnonzero(room)
            if not len(fits):
                left.append(piece)
                continue
        sequence = fits[np.argmin(cost[fits])]
        if piece.length > room[sequence]:
            piece, rest = piece.cut(int(room[sequence]))
            stack.append(rest)
        placed.append((piece, int(sequence), int(size - room[sequence])))
        room[sequence] -= piece.length
        cost[sequence] += piece.length * (6 * width + piece.length)
    return placed, left


def _rows(placed: list[tuple[Piece, int, int]], first: int) -> pa.RecordBatch:
    columns = {
        "doc_id": pa.array([p.doc_id for p, _, _ in placed], pa.int64()),
        "start": pa.array([p.start for p, _, _ in placed], pa.int64()),
        "length": pa.array([p.length for p, _, _ in placed], pa.int64()),
        "ids": pa.array([p.ids for p, _, _ in placed], pa.binary()),
        "doc_tokens": pa.array([p.doc_tokens for p, _, _ in placed], pa.int64()),
        "sequence_id": pa.array([first + s for _, s, _ in placed], pa.int64()),
        "offset": pa.array([o for _, _, o in placed], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    size: int = 4096,
    width: int = 1024,
    cache_size: int = CACHE_SIZE,
    keep_cache: bool = True,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of ``size`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``ids`` (its token ids as unsigned
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place there). Every document ends with ``end_id``; a null
    or empty text is that id alone. Each token lies in exactly one piece.

    All sequences are full except for the last few of each task, whose lengths
    are powers of two, so that no sequence needs padding. Repeated rows are
    packed as often as they occur; other columns are ignored.

    ``cache_size`` is how many words' ids are remembered. With ``keep_cache``
    a worker keeps them for its later tasks, which saves time when packing is
    all it does; without, their memory is free for the steps that follow.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_ids(tokenizer, cache_size) if keep_cache else WordIds(tokenizer, cache_size)
        next_sequence = TaskContext.get().partitionId() << 33
        pool, tokens = [], 0
        for batch in batches:
            found = chain.from_iterable(map(words.of, _slices(batch.column("text"))))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), found):
                ids += end
                pool.append(Piece(doc_id, 0, ids, len(ids) // 4))
                tokens += len(ids) // 4
                if tokens >= POOL_SEQUENCES * size:
                    placed, pool = pack(pool, tokens // size, size, width)
                    yield _rows(placed, next_sequence)
                    next_sequence += tokens // size
                    tokens %= size
        placed, pool = pack(pool, tokens // size, size, width)
        next_sequence += tokens // size
        if placed:
            yield _rows(placed, next_sequence - tokens // size)
        tokens %= size
        while tokens:
            short = 1 << (tokens.bit_length() - 1)
            placed, pool = pack(pool, 1, short, width)
            yield _rows(placed, next_sequence)
            next_sequence += 1
            tokens -= short

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
