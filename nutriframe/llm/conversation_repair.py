"""Repairs the structure of conversations at the least cost.

A sound conversation may open with a system message and then alternates between
user and assistant, ending with the assistant. Logs break this: messages go
missing, come twice, lose their text or their end, or get the wrong role. The
repair keeps, deletes, relabels and inserts messages so that the order is sound
again and the edits cost as little as possible.

The edits form a lattice: a node says how many messages are done and who spoke
last, an edge is one edit. Two searches cross it, one from each end, always
cheapest node first. Where they meet they give the least cost; all crossings of
that cost are finished, and the first audit (one letter per edit) in ASCII order
wins.

A long conversation is cut into slices. Each slice is searched by itself for
every pair of speakers before and after it, so that many tasks share the work, and
the slices' results are then put together. Texts take no part until the edits
are known.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.llm.scratch import Scratch

# Turns per slice.
SLICE_TURNS = 512

KEEP, REROLE, INSERT, DELETE = "K", "R", "I", "D"
COST = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
# What it costs to leave a message without its end.
TRUNCATED_COST = 1

# Who spoke last: nobody yet, the system, the user or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = "-sua"
NEXT = {NOBODY: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
SOUND_PAIRS = (SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER)

BLANK, DUPLICATE, TRUNCATED, WHOLE = "bdt-"

_TEXT = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"

Node = tuple[int, str]


class Repairs(NamedTuple):
    """``summary`` has one row per conversation, ``messages`` one row per message of the repaired ones."""

    summary: DataFrame
    messages: DataFrame


def repair_conversations(rows: DataFrame, scratch: Scratch, slice_turns: int = SLICE_TURNS) -> Repairs:
    """Repair all conversations of a table with conv_id, turn, role and text.

    Messages count in the order of turn (nulls first), then role and a digest of
    the text. A null role or text counts as one space, and a role is told by its
    first letter. A message without text is blank; one whose role and text came
    earlier is a duplicate; both have to go. One that doesn't end in ``.``, ``!``
    or ``?`` is truncated. Only a message's first fault counts.

    ``summary``: conv_id, gaps (turn numbers missing between first and last),
    blank, duplicate, truncated, illegal (neighbours that may not follow each
    other), cost and audit. ``messages``: conv_id, slice and step (their order),
    edit, role and text, without deleted ones; inserted messages have an empty
    text. A conversation that loses all messages has none. Rows without conv_id
    form one conversation. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    named = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    speaker = F.substring("role", 1, 1)
    facts = named.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / slice_turns), F.lit(-(1 << 62))).alias("slice"),
        "turn",
        "role",
        digest.alias("digest"),
        F.when(speaker.isin(SYSTEM, USER, ASSISTANT), speaker).otherwise("?").alias("speaker"),
        F.when(~F.col("text").rlike(_TEXT), BLANK).when(~F.col("text").rlike(_ENDED), TRUNCATED).otherwise(WHOLE).alias("fault"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "digest"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("slice", "place"))
    is_copy = (copy > 1) & (F.col("fault") != BLANK)
    facts = scratch.save(
        facts.withColumn("place", place).withColumn("fault", F.when(is_copy, DUPLICATE).otherwise(F.col("fault"))).drop("role"), "facts"
    )

    def letters(column: str) -> Column:
        return F.array_join(F.transform("rows", lambda row: row[column]), "").alias(f"{column}s")

    slices = (
        facts.groupBy("conv_id", "slice")
        .agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "fault"))).alias("rows"))
        .select("conv_id", "slice", letters("speaker"), letters("fault"))
        .withColumn("alone", F.count("*").over(Window.partitionBy("conv_id")) == 1)
    )
    key = f"conv_id {named.schema['conv_id'].dataType.simpleString()}"
    crossed = slices.mapInArrow(
        _search_slices, f"{key}, slice long, speakers string, faults string, alone boolean, ways {WAYS}"
    )
    joined = crossed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("slice", "speakers", "faults", "ways"))).alias("slices")
    )
    chosen = scratch.save(joined.mapInArrow(_join_slices, f"{key}, cost long, illegal long, parts {PARTS}"), "chosen")

    counted = facts.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
    )
    audit = F.array_join(F.transform("parts", lambda part: part["audit"]), "")
    same = F.col("c.conv_id").eqNullSafe(F.col("s.conv_id"))
    summary = counted.alias("c").join(chosen.alias("s"), same).select(
        "c.*", "illegal", "cost", audit.alias("audit")
    )

    steps = (
        chosen.select("conv_id", F.explode("parts").alias("part"))
        .select("conv_id", "part.*")
        .select("conv_id", "slice", F.posexplode(F.split("audit", "")).alias("step", "edit"), "audit", "speakers")
        .where(F.col("edit").isin(KEEP, REROLE, INSERT))
        .select(
            "conv_id", "slice", "step", "edit",
            F.expr("substring(speakers, step + 1, 1)").alias("speaker"),
            F.expr(f"IF(edit = '{INSERT}', NULL, length(replace(substring(audit, 1, step + 1), '{INSERT}', '')))").alias("place"),
        )
    )
    edited = steps.alias("e").join(
        facts.alias("f"),
        F.col("e.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("e.slice") == F.col("f.slice")) & (F.col("e.place") == F.col("f.place")),
        "left",
    ).select("e.*", "digest")
    # Of equal messages only one is ever kept, so its digest names its text.
    texts = named.groupBy("conv_id", digest.alias("digest")).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    new_role = F.when(F.col("speaker") == USER, "user").otherwise("assistant")
    messages = edited.alias("e").join(
        texts.alias("t"), F.col("e.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("e.digest") == F.col("t.digest")), "left"
    ).select(
        "e.conv_id", "slice", "step", "edit",
        F.when(F.col("edit") == KEEP, F.col("role")).otherwise(new_role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return Repairs(summary, messages)


WAYS = "array<struct<before: string, after: string, cost: long, audit: string>>"
PARTS = "array<struct<slice: long, audit: string, speakers: string>>"


def _edits(speakers: str, faults: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """All edits possible at a node: letter, cost and the node they lead to."""
    done, last = node
    yield INSERT, COST[INSERT], (done, NEXT[last])
    if done == len(speakers):
        return
    yield DELETE, COST[DELETE], (done + 1, last)
    if faults[done] in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST * (faults[done] == TRUNCATED)
    yield REROLE, COST[REROLE] + extra, (done + 1, NEXT[last])
    speaker = speakers[done]
    if speaker == NEXT[last] or (speaker, last) == (SYSTEM, NOBODY):
        yield KEEP, COST[KEEP] + extra, (done + 1, speaker)


@lru_cache(20_000)
def cheapest_edits(speakers: str, faults: str, before: str = NOBODY, after: str = NOBODY + ASSISTANT) -> tuple[int, str] | None:
    """Least cost and its first audit from one speaker before the messages to one of ``after`` behind them."""
    into: dict[Node, list] = {}
    for done in range(len(speakers) + 1):
        for last in NEXT:
            for letter, cost, node in _edits(speakers, faults, (done, last)):
                into.setdefault(node, []).append((letter, cost, (done, last)))

    start, goals = (0, before), [(len(speakers), last) for last in after]
    # Least cost and audit from the start to a node, and from a node to a goal.
    ahead, back = {start: (0, "")}, {goal: (0, "") for goal in goals}
    # Keeping costs nothing, so nodes of one cost go in the order of their messages.
    from_start, from_goals = [(0, *start)], sorted((0, -done, last) for done, last in goals)
    passed, returned = set(), set()
    limit = float("inf")
    while from_start and from_goals and from_start[0][0] + from_goals[0][0] <= limit:
        forward = from_start[0][0] <= from_goals[0][0]
        cost, done, last = heapq.heappop(from_start if forward else from_goals)
        node = (abs(done), last)
        settled, known, other = (passed, ahead, back) if forward else (returned, back, ahead)
        if node in settled:
            continue
        settled.add(node)
        audit = known[node][1]
        if node in other:
            limit = min(limit, cost + other[node][0])
        for letter, price, to in _edits(speakers, faults, node) if forward else into.get(node, ()):
            found = (cost + price, audit + letter if forward else letter + audit)
            if to not in settled and (to not in known or found < known[to]):
                known[to] = found
                heapq.heappush(from_start if forward else from_goals, (found[0], to[0] if forward else -to[0], to[1]))
                if to in other:
                    limit = min(limit, found[0] + other[to][0])
    returned.update(goals)
    meetings = [(ahead[n][0] + back[n][0], ahead[n][1] + back[n][1]) for n in passed & returned]
    crossings = [
        (ahead[node][0] + price + back[to][0], ahead[node][1] + letter + back[to][1])
        for node in passed
        for letter, price, to in _edits(speakers, faults, node)
        if to in returned
    ]
    return min(meetings + crossings, default=None)


def _search_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ways = []
        for speakers, faults, alone in zip(*(batch.column(c).to_pylist() for c in ("speakers", "faults", "alone"))):
            pairs = [(NOBODY, NOBODY + ASSISTANT)] if alone else [(a, b) for a in NEXT for b in NEXT]
            found = [(a, b, cheapest_edits(speakers, faults, a, b)) for a, b in pairs]
            ways.append([{"before": a, "after": b, "cost": way[0], "audit": way[1]} for a, b, way in found if way])
        text = pa.string()
        kind = pa.list_(pa.struct([("before", text), ("after", text), ("cost", pa.int64()), ("audit", text)]))
        yield batch.append_column("ways", pa.array(ways, kind))


def _join_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose one way through every slice and name the speakers of its edits."""
    for batch in batches:
        costs, illegal, parts = [], [], []
        for slices in batch.column("slices").to_pylist():
            # Least cost and audits up to here, by who spoke last.
            best = {NOBODY: (0, [])}
            for part in slices:
                found = {}
                for way in part["ways"]:
                    if way["before"] in best:
                        cost, audits = best[way["before"]]
                        here = (cost + way["cost"], [*audits, way["audit"]])
                        if way["after"] not in found or _first(here, found[way["after"]]):
                            found[way["after"]] = here
                best = found
            cost, audits = None, None
            for last, way in best.items():
                if last in (NOBODY, ASSISTANT, NOBODY + ASSISTANT) and (audits is None or _first(way, (cost, audits))):
                    cost, audits = way
            order = "".join(part["speakers"] for part in slices)
            illegal.append(sum(pair not in SOUND_PAIRS for pair in map("".join, zip(order, order[1:]))))
            costs.append(cost)
            last, chosen = NOBODY, []
            for part, audit in zip(slices, audits):
                named, place = [], 0
                for edit in audit:
                    if edit == KEEP:
                        last = part["speakers"][place]
                    elif edit != DELETE:
                        last = NEXT[last]
                    place += edit != INSERT
                    named.append(last)
                chosen.append({"slice": part["slice"], "audit": audit, "speakers": "".join(named)})
            parts.append(chosen)
        kind = pa.list_(pa.struct([("slice", pa.int64()), ("audit", pa.string()), ("speakers", pa.string())]))
        yield pa.record_batch(
            [batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), pa.array(parts, kind)],
            ["conv_id", "cost", "illegal", "parts"],
        )


def _first(way: tuple[int, list[str]], other: tuple[int, list[str]]) -> bool:
    return (way[0], "".join(way[1])) < (other[0], "".join(other[1]))
