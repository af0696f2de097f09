"""Token counts of whole texts without a shuffle of pre-tokens.

The tokenizer never merges across the start of a run of spaces, so a text is
the sum of its pre-tokens, each a run of spaces and the characters up to the
next one. Their lengths come from two tiers inside each task: a small table of
the corpus's most frequent pre-tokens that the session broadcasts, and behind
it a cache in which a worker keeps what it had to encode itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries of the broadcast table, at most.
FREQUENT = 20_000

# Items that one frequency sketch tracks; bounds its memory.
TRACKED = 65_536

# Pre-tokens a worker remembers before it starts over, and the longest one it remembers.
CACHE_SIZE = 300_000
CACHED_CHARS = 64

# The tokenizer writes a space as U+2581 and treats that character in a text the same.
_PRE_TOKEN = re.compile("[ ▁]*[^ ▁]+|[ ▁]+$")


class TokenLengths(dict):
    """Tokens per pre-token: the frequent ones from the start, others as they are met."""

    def __init__(self, frequent: dict[str, int], model: bytes):
        import sentencepiece

        super().__init__(frequent)
        self._frequent = frequent
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, piece: str) -> int:
        # The encoder puts one space in front of every text itself.
        count = len(self._encode(piece[1:])) if len(piece) > 1 else 1
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHE_SIZE:
                self.clear()
                self.update(self._frequent)
            self[piece] = count
        return count

    def of(self, text: str | None) -> int:
        return sum(map(self.__getitem__, _PRE_TOKEN.findall(" " + text))) if text else 0


def frequent_pre_tokens(docs: DataFrame, limit: int = FREQUENT) -> list[str]:
    """The corpus's most frequent words between spaces, from mergeable sketches.

    Every task sends one sketch of bounded size, never its words. The list only
    decides what is looked up fast; it has no influence on any count.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(
        (F.col("word") != "") & (F.length("word") < CACHED_CHARS)
    )
    top = words.agg(F.expr(f"approx_top_k(word, {limit}, {TRACKED})").alias("top")).first()["top"]
    return [row["item"] for row in top or []]


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Count every text's tokens as the SentencePiece BPE model gives them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8 length) and ``n_tokens``, one row per
    input row. No begin, end or other special tokens are added, and their
    strings inside a text are ordinary text. A null or empty text has 0 of
    both. Other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    start = TokenLengths({}, model)
    table = docs.sparkSession.sparkContext.broadcast(
        {" " + word: start[" " + word] for word in frequent_pre_tokens(docs)}
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = TokenLengths(table.value, model)
        for batch in batches:
            counts = [lengths.of(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
