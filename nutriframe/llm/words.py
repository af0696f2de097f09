"""Word splitting and word hashing inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Distinct words a worker remembers before it starts over; bounds its memory, never the result.
WORD_CACHE_SIZE = 400_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word, computed once per worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes | None]:
    """The UTF-8 bytes of a string column, one value at a time."""
    return (value.as_py() for value in batch.column(column).cast(pa.binary()))


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, given the words' hashes."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for start in range(size):
        out = out * _MULTIPLIER + words[start : start + count]
    out ^= out >> np.uint64(32)
    out *= _MULTIPLIER
    out ^= out >> np.uint64(29)
    return out


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer words is one shingle, an empty one has none."""
    if not len(words):
        return np.zeros(0, np.int64)
    return np.unique(shingle_hashes(words, min(size, len(words))).view(np.int64))
