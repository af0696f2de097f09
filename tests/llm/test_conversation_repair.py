"""Repairs against a search over all edits. The conversations are made up for the test."""

import random

import pytest

from nutriframe.llm.conversation_repair import cheapest_edits, repair_conversations
from nutriframe.llm.scratch import Scratch

FOLLOWS = {"-": "u", "s": "u", "a": "u", "u": "a"}
LAYOUT = "conv_id long, turn long, role string, text string, slice int, digest string"


def plain_edits(speakers, faults):
    """Least cost and first audit, message by message, with up to two inserted messages at each place."""
    def with_inserts(best):
        for _ in range(2):
            for last, (cost, audit) in list(best.items()):
                best[FOLLOWS[last]] = min(best.get(FOLLOWS[last], (99, "")), (cost + 2, audit + "I"))
        return best

    best = with_inserts({"-": (0, "")})
    for speaker, fault in zip(speakers, faults):
        found = {}
        for last, (cost, audit) in best.items():
            ways = [(last, cost + 3, "D")]
            if fault in "-t":
                extra = fault == "t"
                ways.append((FOLLOWS[last], cost + 2 + extra, "R"))
                if speaker == FOLLOWS[last] or speaker + last == "s-":
                    ways.append((speaker, cost + extra, "K"))
            for after, price, letter in ways:
                found[after] = min(found.get(after, (10**6, "")), (price, audit + letter))
        best = with_inserts(found)
    return min(best[last] for last in "-a" if last in best)


@pytest.mark.parametrize("seed", range(4))
def test_edits_match_a_plain_search(seed):
    rng = random.Random(seed)
    for _ in range(400):
        length = rng.randint(0, 12)
        speakers, faults = ("".join(rng.choices(letters, k=length)) for letters in ("uuaas?", "-----tbd"))
        assert cheapest_edits(speakers, faults) == plain_edits(speakers, faults)


def repaired(spark, rows, **options):
    frame = spark.createDataFrame([(*row, 7, "x") for row in rows], LAYOUT)
    with Scratch(spark, "test") as scratch:
        found = repair_conversations(frame, scratch, **options)
        messages = {}
        for row in found.messages.orderBy("slice", "step").collect():
            messages.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
        return {row["conv_id"]: tuple(row)[1:] for row in found.summary.collect()}, messages


def test_faults_and_repairs(spark):
    summary, messages = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello. "),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "user", "Two!"),
        (3, 0, None, None), (3, None, "user", ""),
        (4, None, "user", "cut off"), (4, 1, "tool", "Fine."),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "You."),
    ])
    assert summary == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 0, 2, 5, "KDR"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 1, 1, 3, "KR"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert messages[2] == [("user", "One."), ("assistant", "Two!")] and 3 not in messages
    assert messages[4] == [("user", "cut off"), ("assistant", "Fine.")] and len(messages[None]) == 2
    assert repaired(spark, []) == ({}, {})


def test_slices_give_the_same_repairs(spark):
    rng = random.Random(1)
    rows = [
        (conv, rng.choice([None, *range(-3, 30)]), rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["A.", "B!", "c", " ", "d"]) * rng.randint(1, 3))
        for conv in range(25) for _ in range(rng.randint(1, 25))
    ]
    whole = repaired(spark, rows)
    assert repaired(spark, rows, slice_turns=4) == whole
    assert max(len(found[-1]) for found in whole[0].values()) > 15
