"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy is only a mask over the bits: a new
policy version, or the effect of leaving a rule out, needs no second look at
the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8

# Name and failure condition of each rule; its place in this list is its bit.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "100 * n_symbols > 5 * word_chars"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
]

# Rules that each policy version applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}

_NO_SPACE = r"[^\x20\x09-\x0D]"


def policy_mask(policy: str) -> int:
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the given sorted positions."""
    step = lambda acc, start: F.struct(
        (acc["words"] + F.least(F.lit(WINDOW_WORDS), start - acc["last"])).alias("words"), start.alias("last")
    )
    begin = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(starts, begin, step, lambda acc: acc["words"])


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the text."""

    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(places, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))))

    def repeated_starts(ordered: Column) -> Column:
        same = lambda window, i: (window["hash"] == F.get(ordered, i - 1)["hash"]) | (
            window["hash"] == F.get(ordered, i + 1)["hash"]
        )
        return F.sort_array(F.transform(F.filter(ordered, same), lambda window: window["start"]))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _covered(_let(F.sort_array(placed), repeated_starts))
        )

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_let(_let(hashed, windows), count))


def _word_measures(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _line_measures(lines: Column) -> Column:
    return F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )


def _measured(docs: DataFrame, carried: Column) -> DataFrame:
    """The measurements and failure bits of every document beside a carried column."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NO_SPACE))
    measured = docs.select(
        carried.alias("carried"),
        _let(words, _word_measures).alias("by_word"),
        _let(lines, _line_measures).alias("by_line"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    ).select("carried", "by_word.*", "by_line.*", "n_symbols")
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(0) for bit, (_, failed) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failures``.

    Words are separated by ASCII white space. ``n_symbols`` counts the
    characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside 8-word windows that the
    text holds twice or more. Bit ``i`` of ``failures`` is set if rule ``i`` of
    RULES fails. A null text is measured like an empty one and fails
    ``few_words``; repeated rows are measured alike; other columns are ignored.
    """
    return _measured(docs, F.col("doc_id")).withColumnRenamed("carried", "doc_id")


def accepted(docs: DataFrame, policy: str) -> DataFrame:
    """The documents that break no rule of the policy, with all their columns."""
    return _measured(docs, F.struct("*")).where(~fails(policy)).select("carried.*")


def fails(policy: str) -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that only it rejects.

    ``only_this`` is what the policy would keep in addition without the rule.
    Equal bit patterns are counted before anything else, so the work after the
    first pass does not grow with the number of documents.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.array(
        *(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, (name, _) in enumerate(RULES) if mask >> bit & 1)
    )
    return (
        patterns.select("bits", "docs", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("only_this"),
        )
    )
