import re

from corpus import ODD_TEXTS, documents, prose
from nutriframe.llm.quality_rules import RULES, ablation, accepted, policy_mask, rule_ledger

SPACE = "[\x20\x09-\x0d]+"


def measures(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
    windows = {}
    for start in range(len(words) - 7):
        windows.setdefault(tuple(words[start : start + 8]), []).append(start)
    repeated = {s + k for starts in windows.values() if len(starts) > 1 for s in starts for k in range(8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
    }


def test_ledger_equals_plain_counts(spark):
    sentence = prose(1, 12)
    texts = [*ODD_TEXTS, f"{sentence} {prose(2, 9)} {sentence}\n{sentence}", "w " * 40, "## a|b " * 30]
    for row in rule_ledger(documents(spark, texts, extra=True)).collect():
        want = measures(texts[row["doc_id"]])
        assert {name: row[name] for name in want} == want
        assert bool(row["failures"] & 1) == (want["n_words"] < 20)
        assert bool(row["failures"] & 2) == (100 * want["n_repeat_words"] > 30 * want["n_words"])


def test_policy_keeps_whole_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, prose(3, 50)], extra=True)
    kept = accepted(docs, "v1")
    assert kept.columns == docs.columns
    failing = rule_ledger(docs).where(f"failures & {policy_mask('v1')} != 0").count()
    assert kept.count() == docs.count() - failing
    assert accepted(docs.limit(0), "v1").count() == 0


def test_ablation_counts_what_one_rule_rejects(spark):
    bit = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    rows = [(bit["few_words"],), (bit["few_words"] | bit["symbols"],), (bit["symbols"],), (bit["symbols"],), (0,)]
    got = {r["rule"]: (r["failing"], r["only_this"]) for r in ablation(spark.createDataFrame(rows, "failures long"), "v1").collect()}
    assert got["few_words"] == (2, 1) and got["symbols"] == (3, 2) and got["repeated_lines"] == (0, 0)
