"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other. Each classifier sees the words
of a text and the probabilities of the categories before it; while it is fitted,
these come from classifiers that have not seen the text (out-of-fold), so it
learns how far they can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.llm.linear import Example, SparseSoftmax, logits, softmax
from nutriframe.llm.words import WordHashes, texts

# Labelled texts that the chain is fitted on, at most.
LABELLED_DOCS = 6_000

FOLDS = 3
WORD_FEATURES = 1 << 18

# Words that tell the kinds of labelled toxic texts apart. A text belongs to a kind if it is labelled toxic and
# holds one of its words.
INSULTS = ("clown", "fool", "idiot", "imbecile", "loser", "moron", "scum", "trash")
CONTEMPT = ("despicable", "disgusting", "pathetic", "stupid", "useless", "vile", "worthless")

# The chain in its order; the last category is the label itself.
CATEGORIES = ("insult", "contempt", "toxic")

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


# Beginnings of words that count as features of their own, in bytes; they stand for inflected and compound forms.
STEM_BYTES = (6, 7)


class WordFeatures:
    """Which hashed words and word beginnings a text holds."""

    def __init__(self):
        self._hashes = WordHashes()

    def of(self, text: bytes | None) -> np.ndarray:
        words = set(text.lower().translate(_TO_SPACE).split()) if text else ()
        stems = {word[:size] + b"-" for size in STEM_BYTES for word in words if len(word) > size}
        return np.unique(self._hashes.of([*words, *stems]) % np.uint64(WORD_FEATURES)).astype(np.int64)


class ToxicityChain:
    """One classifier per category; classifier ``i`` also sees categories 0 to i - 1."""

    def __init__(self, words: list[np.ndarray], labels: np.ndarray):
        fold = np.arange(len(words)) % FOLDS
        earlier = np.zeros((len(words), 0))
        self.weights = []
        for category in range(labels.shape[1]):
            examples = [self._example(w, p) for w, p in zip(words, earlier)]
            self.weights.append(self._fit(examples, labels[:, category]))
            unseen = np.zeros(len(words))
            for part in range(FOLDS if category < labels.shape[1] - 1 else 0):
                others = np.flatnonzero(fold != part)
                weights = self._fit([examples[i] for i in others], labels[others, category])
                for i in np.flatnonzero(fold == part):
                    unseen[i] = softmax(logits(weights, examples[i]))[1]
            earlier = np.column_stack([earlier, unseen])

    @staticmethod
    def _example(words: np.ndarray, earlier: np.ndarray) -> Example:
        places = WORD_FEATURES + np.arange(len(earlier))
        return np.concatenate([words, places]), np.concatenate([np.ones(len(words)), earlier])

    @staticmethod
    def _fit(examples: list[Example], labels: np.ndarray) -> np.ndarray:
        # The strong l1 penalty leaves weight only to words that go with the label again and again.
        model = SparseSoftmax(WORD_FEATURES + len(CATEGORIES), 2, alpha=0.3, l1=3.0, l2=0.1)
        return model.fit(examples, labels, passes=2).weights()

    def predict(self, words: np.ndarray) -> list[float]:
        chances: list[float] = []
        for weights in self.weights:
            chances.append(float(softmax(logits(weights, self._example(words, np.array(chances))))[1]))
        return chances


def _labelled_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = WordFeatures()
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("labels"), pa.array([features.of(text) for text in texts(batch)], pa.list_(pa.int64()))],
            ["labels", "words"],
        )


def fit_chain(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS) -> ToxicityChain | None:
    """Fit the chain on texts with a known ``toxic`` label; None if there is none."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    # Which labels are taken depends on their ids alone, so every run takes the same.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(labelled_docs)
    holds = lambda words: F.col("text").rlike(r"(?i)\b(" + "|".join(words) + r")\b")
    toxic = F.col("toxic") == 1
    sample = (
        docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "toxic", "text")
        .select(F.array(toxic & holds(INSULTS), toxic & holds(CONTEMPT), toxic).cast("array<int>").alias("labels"), "text")
        .mapInArrow(_labelled_words, "labels array<int>, words array<long>")
        .collect()
    )
    if not sample:
        return None
    return ToxicityChain([np.array(row["words"], np.int64) for row in sample], np.array([row["labels"] for row in sample]))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, labelled_docs: int = LABELLED_DOCS) -> DataFrame:
    """Score every text for each category of the chain.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) for some documents. Returns
    one row per input row: ``doc_id``, a probability ``insult``, ``contempt`` and
    ``toxic_score``, and ``toxic`` (the last one reaches ``threshold``). A null or
    empty text gets the probabilities of a text without words; without any label
    all probabilities are 0. Repeated rows are scored alike.
    """
    chain = docs.sparkSession.sparkContext.broadcast(fit_chain(docs, labels, labelled_docs))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures()
        none = [0.0] * len(CATEGORIES)
        for batch in batches:
            scores = [chain.value.predict(features.of(text)) if chain.value else none for text in texts(batch)]
            columns = np.array(scores, np.float64).reshape(-1, len(CATEGORIES)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in columns), pa.array(columns[-1] >= threshold)],
                ["doc_id", "insult", "contempt", "toxic_score", "toxic"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, insult double, contempt double, toxic_score double, toxic boolean"
    )
