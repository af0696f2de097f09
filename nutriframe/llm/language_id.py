"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed runs of one to three characters. Document
frequencies count every labelled text. The classifier is fitted on a bounded
number of texts per language, its scores are then calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.llm.linear import Example, SparseSoftmax, best_temperature, logits, softmax

FEATURES = 1 << 15

# Texts per language that the classifier is fitted on, at most.
DOCS_PER_LANGUAGE = 600

# Label of texts without a letter.
UNDETERMINED = "und"

_MULTIPLIERS = [np.uint32(m) for m in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text in lower case and how often each occurs."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(FEATURES, np.int64)
    hashes = np.zeros(len(chars), np.uint32)
    for size, multiplier in enumerate(_MULTIPLIERS):
        hashes = (hashes[: len(chars) - size] + chars[size:] + np.uint32(1)) * multiplier
        hashes ^= hashes >> np.uint32(15)
        counts += np.bincount(hashes & np.uint32(FEATURES - 1), minlength=FEATURES)
        if len(chars) <= size + 1:
            break
    grams = np.flatnonzero(counts)
    return grams, counts[grams]


def _vector(grams: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> Example:
    values = (1 + np.log(counts)) * rarity[grams]
    return grams, values / max(np.sqrt(values @ values), 1e-12)


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            grams, _ = gram_counts(text.as_py())
            docs[grams] += 1
            docs[-1] += 1
    seen = np.flatnonzero(docs)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(docs[seen])], ["gram", "docs"])


def _sample_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [gram_counts(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("lang"),
                pa.array([grams.astype(np.int32) for grams, _ in found], pa.list_(pa.int32())),
                pa.array([counts.astype(np.int32) for _, counts in found], pa.list_(pa.int32())),
            ],
            ["lang", "grams", "counts"],
        )


class LanguageModel:
    """Languages, weights per n-gram and language, n-gram rarity and temperature."""

    def __init__(self, sample: list, frequencies: np.ndarray):
        self.languages = sorted({row["lang"] for row in sample})
        self.rarity = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
        vectors = [_vector(np.array(row["grams"]), np.array(row["counts"]), self.rarity) for row in sample]
        labels = np.array([self.languages.index(row["lang"]) for row in sample], np.int64)
        held_back = np.arange(len(sample)) % 5 == 4
        fitted = np.flatnonzero(~held_back)
        model = SparseSoftmax(FEATURES, len(self.languages), l1=0.02)
        model.fit([vectors[i] for i in fitted], labels[fitted], passes=4)
        self.weights = model.weights()
        scores = np.array([logits(self.weights, vectors[i]) for i in np.flatnonzero(held_back)])
        self.temperature = best_temperature(scores, labels[held_back])

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chances = softmax(logits(self.weights, _vector(*gram_counts(text), self.rarity)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_language_model(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without any of them are left out."""
    rows = labelled.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    frequencies = np.zeros(FEATURES + 1, np.int64)
    counted = rows.select("text").mapInArrow(_document_frequencies, "gram int, docs long")
    for row in counted.groupBy("gram").agg(F.sum("docs").alias("docs")).collect():
        frequencies[row["gram"]] = row["docs"]
    # Which texts are taken depends on their ids alone, so every run takes the same.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        rows.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= docs_per_language).select("doc_id").distinct()
    )
    sample = (
        rows.join(chosen, "doc_id").select("doc_id", "lang", "text").orderBy(F.xxhash64("doc_id"), "lang", "text")
        .select("lang", "text").mapInArrow(_sample_counts, "lang string, grams array<int>, counts array<int>")
    )
    return LanguageModel(sample.collect(), frequencies)


def languages(docs: DataFrame, learn: Column, docs_per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every text from the labelled rows that ``learn`` selects.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the
    calibrated probability of that language. Predictions use the text only. A
    null text, or one without a letter, is ``und`` with score 0, and so is every
    text if no row is labelled. Repeated rows are predicted alike.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(fit_language_model(docs.where(learn), docs_per_language))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([language for language, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
