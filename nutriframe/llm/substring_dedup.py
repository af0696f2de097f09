"""Removal of passages that other documents already hold.

Texts, with their words joined by single spaces, are cut where a gear rolling hash
over the last 16 bytes says so, hence at the same places of a passage wherever it
stands, however it is wrapped and whatever was inserted before it. Every chunk has a
digest; its first occurrence (smallest doc_id, then position) owns it, later ones are
marked. Marked chunks that follow each other as in their owner form a run. Chunks
don't reach the very edges of a passage, so a run is then compared with the words
around its owner, word by word, and grows to the full passage that both hold. It is
deleted if it has at least ``MIN_WORDS`` words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from nutriframe.llm.scratch import Scratch
from nutriframe.llm.words import WordHashes, texts

# Share of words at which a chunk begins, as a bound on the 16-bit hash.
CUT_BELOW = int(0.2 * 65536)

# Words that a digest covers at least: a short chunk is digested with the words behind it.
DIGEST_WORDS = 8

# Shortest repeated passage that is deleted.
MIN_WORDS = 51

# Words around a run that are compared.
CONTEXT_WORDS = 50

_GEAR = np.random.default_rng(20_240_229).integers(0, 1 << 16, 256, np.uint16)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte behind its last."""
    word = np.concatenate([[False], ~_SPACE[text], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    return edges[::2], edges[1::2]


def gear_hashes(text: np.ndarray) -> np.ndarray:
    """Gear hash at every byte, modulo 2**16.

    The hash shifts by one bit per byte, so 16 bits depend on the last 16 bytes.
    Sums over 2, 4, 8 and 16 bytes are built from each other.
    """
    hashes = _GEAR[text]
    for span in (1, 2, 4, 8):
        earlier = hashes[:-span] << np.uint16(span)
        hashes = hashes.copy()
        hashes[span:] += earlier
    return hashes


def chunk_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word and word count of every chunk's digest, and its byte range."""
    data = np.frombuffer(text, np.uint8)
    begins, ends = word_bounds(data)
    if not len(begins):
        return begins, begins, begins, begins
    cut = gear_hashes(data)[begins - 1] < CUT_BELOW
    cut[0] = True
    first = np.flatnonzero(cut)
    last = np.minimum(np.maximum(np.append(first[1:], len(begins)), first + DIGEST_WORDS), len(begins))
    return first, last - first, begins[first], ends[last - 1]


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            # Line breaks and indentation are no part of a passage.
            text = b" ".join(value.as_py().split())
            first, words, begins, ends = chunk_spans(text)
            digests = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.array(np.full(len(first), doc_id, np.int64)),
                    pa.array(first.astype(np.int32)),
                    pa.array(words.astype(np.int32)),
                ],
                ["digest", "doc_id", "first", "words"],
            )


def aligned_runs(marks: list[dict]) -> list[dict]:
    """Joins marked chunks that lie in one owner at the same distance and touch each other."""
    runs = []
    for mark in sorted(marks, key=lambda m: (m["owner"], m["owner_first"] - m["first"], m["first"])):
        last = runs[-1] if runs else None
        shift = mark["owner_first"] - mark["first"]
        if last and last["owner"] == mark["owner"] and last["owner_first"] - last["first"] == shift and mark["first"] <= last["first"] + last["words"]:
            last["words"] = max(last["words"], mark["first"] + mark["words"] - last["first"])
        else:
            runs.append(dict(mark))
    return runs


_RUN = pa.struct([("first", pa.int32()), ("words", pa.int32()), ("owner", pa.int64()), ("owner_first", pa.int32())])


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = pa.array([aligned_runs(marks) for marks in batch.column("marks").to_pylist()], pa.list_(_RUN))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs], ["doc_id", "runs"])


def _word_hashes(hashes: WordHashes, text: bytes) -> np.ndarray:
    return hashes.of(text.split()).astype("<u4")


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words around each place that a run asks for."""
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for owner, text, places in zip(batch.column("owner").to_pylist(), texts(batch), batch.column("places").to_pylist()):
            words = _word_hashes(hashes, text)
            for first, count in {(place["owner_first"], place["words"]) for place in places}:
                before, behind = words[max(0, first - CONTEXT_WORDS) : first], words[first + count : first + count + CONTEXT_WORDS]
                rows.append((owner, first, count, before.tobytes(), behind.tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)], ["owner", "owner_first", "words", "before", "behind"]
        )


def _equal_words(own: np.ndarray, other: np.ndarray) -> int:
    """How many words are equal from the beginning on."""
    size = min(len(own), len(other))
    differing = np.flatnonzero(own[:size] != other[:size])
    return int(differing[0]) if len(differing) else size


def repeated_passages(words: np.ndarray, runs: list[dict], min_words: int) -> list[tuple[int, int]]:
    """First word and length of the passages that runs grow to, where they are long enough; touching ones are joined."""
    found = []
    for run in runs:
        first, last = run["first"], run["first"] + run["words"]
        before, behind = (np.frombuffer(run[side], "<u4") for side in ("before", "behind"))
        first -= _equal_words(words[:first][::-1], before[::-1])
        last += _equal_words(words[last:], behind)
        if last - first >= min_words:
            found.append((first, last))
    joined = []
    for first, last in sorted(found):
        if joined and first <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return [(first, last - first) for first, last in joined]


def without_passages(text: bytes, passages: list[tuple[int, int]]) -> bytes:
    begins, _ = word_bounds(np.frombuffer(text, np.uint8))
    bounds = np.append(begins, len(text))
    kept, at = [], 0
    for first, words in passages:
        kept.append(text[at : bounds[first]])
        at = bounds[first + words]
    return b"".join([*kept, text[at:]])


def _delete(min_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            kept_texts, removed = [], []
            for text, runs in zip(texts(batch), batch.column("runs")):
                passages = []
                if text and runs.is_valid:
                    passages = repeated_passages(_word_hashes(hashes, text), runs.as_py(), min_words)
                    text = without_passages(text, passages)
                kept_texts.append(text)
                removed.append([{"first": a, "words": n} for a, n in passages])
            kept = [name for name in batch.schema.names if name not in ("text", "runs")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept]
                + [
                    pa.array(kept_texts, pa.binary()).cast(pa.string()),
                    pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())]))),
                ],
                [*kept, "text", "removed"],
            )

    return run


def deduplicated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete passages that stand in an earlier document or earlier in the same one.

    Returns one row per input row: ``doc_id``, ``text`` without the repeated
    passages, ``removed`` (first word and length of each, counted in the given
    text) and ``others``, a struct of the input's other columns, or null if it
    has none. Words between ASCII white space are compared as written. A null
    text stays null; a text that only repeats others becomes empty. Rows without
    doc_id are left as they are and own no passage; rows that repeat a doc_id
    are copies of one document. A passage put together from shorter ones that all
    stand apart in still earlier documents is measured by these. Words at its edges
    that only another document than its first owner shares may stay.
    """
    names = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    others = F.struct(*names) if names else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), others.alias("others"), "text")
    chunks = rows.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInArrow(
        _chunks, "digest long, doc_id long, first int, words int"
    )
    with Scratch(docs.sparkSession, "passages") as scratch:
        # Saved, so that the join below shuffles both sides and can split the chunks of a very common passage.
        owners = scratch.save(
            chunks.groupBy("digest")
            .agg(F.min(F.struct("doc_id", "first")).alias("owner"), F.max(F.struct("doc_id", "first")).alias("latest"))
            .where("owner != latest")
            .select("digest", F.col("owner.doc_id").alias("owner"), F.col("owner.first").alias("owner_first")),
            "owners",
        )
        runs = scratch.save(
            chunks.join(owners, "digest")
            .where("doc_id != owner OR first != owner_first")
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct("first", "words", "owner", "owner_first")).alias("marks"))
            .mapInArrow(_align, "doc_id long, runs array<struct<first: int, words: int, owner: long, owner_first: int>>")
            .select("doc_id", F.explode("runs").alias("run"))
            .select("doc_id", "run.*"),
            "runs",
        )
        places = runs.groupBy("owner").agg(F.collect_set(F.struct("owner_first", "words")).alias("places"))
        owning = rows.where("text IS NOT NULL").select(F.col("doc_id").alias("owner"), "text")
        contexts = scratch.save(
            owning.join(places, "owner").mapInArrow(
                _contexts, "owner long, owner_first int, words int, before binary, behind binary"
            ).dropDuplicates(["owner", "owner_first", "words"]),
            "contexts",
        )
        around = scratch.keep(
            runs.join(contexts, ["owner", "owner_first", "words"])
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("first", "words", "before", "behind")).alias("runs"))
        )
    run = StructType().add("first", IntegerType()).add("words", IntegerType())
    result = StructType([rows.schema["doc_id"], rows.schema["others"], rows.schema["text"]]).add("removed", ArrayType(run))
    return rows.join(around, "doc_id", "left").mapInArrow(_delete(min_words), result)
