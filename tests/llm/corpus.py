"""Documents made up for the tests of the corpus operators."""

import random

SYLLABLES = ["ka", "lo", "mi", "ter", "van", "sul", "pre", "dor", "ine", "gath", "Ow", "bé"]


def prose(seed: int, words: int) -> str:
    """Invented words, so no two texts share a passage by accident."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def documents(spark, texts, extra=False):
    """A documents frame; with ``extra``, columns whose names the operators use inside."""
    rows = [(i, text) for i, text in enumerate(texts)]
    if not extra:
        return spark.createDataFrame(rows, "doc_id long, text string")
    return spark.createDataFrame(
        [(*row, "x", 1, "y", 2) for row in rows],
        "doc_id long, text string, digest string, n_words int, value string, node int",
    )


# Null, empty, only white space, one word, repeated rows, odd characters and a very long text.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one", "a b c d", "ÀÉ  ß\x0b\x0cx y▁z", "<s> hi</s> <|endoftext|>", "###", "1 2 3",
    "same line here\nsame line here\nsame line here", prose(1, 30_000), "x" * 5_000, prose(2, 60), prose(2, 60),
]
