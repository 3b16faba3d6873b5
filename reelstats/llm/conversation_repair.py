"""Repair of conversations whose turns were lost, repeated, cut short or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn, or nothing at all. Every row is kept, given another role or deleted, and
empty turns may be inserted; the cheapest such edits win. A conversation is a path through
four states, so all costs up to a row fit in a vector of four numbers. The path is found by
halving: costs from the front and from the back meet in the middle, the best state there is
fixed, and both halves are solved the same way. That takes one byte for each turn.

Texts are read once, to describe each row in a few bytes, and once more to write the repaired
turns one after the other. A conversation's turns therefore never have to fit in memory; only
its string of edits does, which is part of the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

#: What a conversation has had so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}

FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
INITIALS = " sua"
END = 255

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

AUDIT = ("turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string")


class Step(NamedTuple):
    cost: int
    edits: str


def next_speaker(state: int) -> int:
    """The role that a new turn gets, or a relabelled one."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role; None where the role can't stand."""
    if initial == "s" and state == NOTHING:
        return SYSTEM
    speaker = next_speaker(state)
    return speaker if initial == SPEAKERS[speaker][0] else None


@lru_cache(None)
def steps(code: int) -> list[dict[int, Step]]:
    """By the state before a row, the cheapest edits to each state after it. Turns are only
    inserted before a row or at the end, so that of two different edit strings for the same
    rows neither begins with the other."""
    fault, initial = (FINE, "") if code == END else (code // 4, INITIALS[code % 4])
    table = []
    for before in STATES:
        found, state = [], before
        for inserted in range(3):
            def add(after: int, edit: str, cost: int) -> None:
                found.append((after, Step(inserted * COSTS[INSERT] + cost, inserted * INSERT + edit)))

            if code == END:
                if state in (NOTHING, ASSISTANT):
                    add(NOTHING, "", 0)
            else:
                add(state, DELETE, COSTS[DELETE])
                if fault in (FINE, TRUNCATED):
                    extra = TRUNCATED_COST * (fault == TRUNCATED)
                    if _kept(state, initial) is not None:
                        add(_kept(state, initial), KEEP, COSTS[KEEP] + extra)
                    add(next_speaker(state), REROLE, COSTS[REROLE] + extra)
            state = next_speaker(state)
        table.append({after: min(s for a, s in found if a == after) for after, _ in found})
    return table


#: For each state its cost and its edits' place in ASCII order, or None if it can't be reached.
Forward = tuple[tuple[int, int] | None, ...]


@lru_cache(None)
def forward(vector: Forward, code: int) -> Forward:
    """The costs one row later, less a constant. Only few vectors exist, so all are remembered."""
    best = {}
    for before, table in enumerate(steps(code)):
        for after, step in table.items() if vector[before] else ():
            cost, place = vector[before]
            best[after] = min(best.get(after, (1 << 60,)), (cost + step.cost, place, step.edits))
    order = sorted(b[1:] for b in best.values())
    least = min(b[0] for b in best.values())
    return tuple((best[s][0] - least, order.index(best[s][1:])) if s in best else None for s in STATES)


@lru_cache(None)
def backward(vector: tuple[int | None, ...], code: int) -> tuple[int | None, ...]:
    """The costs from before a row to the end, less a constant, from those after it."""
    costs = [min((step.cost + vector[after] for after, step in table.items() if vector[after] is not None),
                 default=None) for table in steps(code)]
    least = min(c for c in costs if c is not None)
    return tuple(None if c is None else c - least for c in costs)


def cheapest_steps(rows: bytes, start: int = NOTHING, end: int = NOTHING) -> Iterator[Step]:
    """The edits at each of ``rows`` that lead from ``start`` to ``end`` at the least cost; of
    equally cheap ones, those first in ASCII order."""
    if len(rows) == 1:
        yield steps(rows[0])[start][end]
        return
    middle = len(rows) // 2
    front = tuple((0, 0) if s == start else None for s in STATES)
    for code in rows[:middle]:
        front = forward(front, code)
    back = tuple(0 if s == end else None for s in STATES)
    for code in reversed(rows[middle:]):
        back = backward(back, code)
    _, _, crossing = min((front[s][0] + back[s], front[s][1], s) for s in STATES
                         if front[s] is not None and back[s] is not None)
    yield from cheapest_steps(rows[:middle], start, crossing)
    yield from cheapest_steps(rows[middle:], crossing, end)


def _text_order(text: Column) -> list[Column]:
    """Columns that sort and tell apart texts without holding them: a text's start and hash."""
    return [F.left(text, F.lit(40)).alias("_head"), F.unhex(F.md5(text)).alias("_hash")]


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    text = F.coalesce(F.col(text), F.lit(""))
    return rows.select(F.col(conversation).alias("_id"), F.col(turn).cast("long").alias("_turn"),
                       F.coalesce(F.col(role), F.lit("")).alias("_role"), *_text_order(text), text.alias("_text"))


_ORDER = ["_turn", "_role", "_head", "_hash"]


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its described rows in order."""
    names = ["id", *(field.split()[0] for field in AUDIT.split(", "))]

    def closed() -> pa.RecordBatch:
        turns = [t for t in (first_turn, last_turn) if t is not None]
        gaps = turns[1] - turns[0] + 1 - distinct_turns if turns else 0
        done = list(cheapest_steps(bytes(codes) + bytes([END])))
        values = [current, len(codes), gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal,
                  sum(s.cost for s in done), "".join(s.edits for s in done)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    current, codes = None, None
    for batch in batches:
        types = [batch.schema.field(0).type] + [pa.int64()] * 7 + [pa.string()]
        for key, turn, initial, fault, repeated, role, digest in zip(*(c.to_pylist() for c in batch.columns)):
            if codes is None or key != current:
                if codes is not None:
                    yield closed()
                current, codes, faults, illegal = key, bytearray(), [0] * 4, 0
                first_turn = last_turn = previous = before = None
                distinct_turns = 0
            if fault != BLANK and (repeated or previous == (turn, role, digest)):
                fault = DUPLICATE
            previous = turn, role, digest
            if turn is not None and turn != last_turn:
                first_turn = turn if first_turn is None else first_turn
                last_turn, distinct_turns = turn, distinct_turns + 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            faults[fault] += 1
            codes.append(4 * fault + max(INITIALS.find(initial), 0))
    if codes is not None:
        yield closed()


def audit_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        role: str = "role", text: str = "text") -> DataFrame:
    """For each conversation its number of rows, gaps between turns, rows by first fault, pairs
    of roles that can't follow each other, and the cheapest edits with their cost.

    ``audit`` has one letter for each edit in order: Keep, Rerole, Delete or Insert. Faults are
    blank (white space only), duplicate (role and text seen earlier) and truncated (no end of
    sentence); the first two are always deleted. Rows go by turn, NULL first; rows of one turn by
    role and text. NULL roles and texts count as empty, rows with a NULL conversation belong
    together, other columns are ignored, and an empty table gives an empty result.
    """
    turns = _turns(rows, conversation, turn, role, text)
    shown = F.rtrim(F.col("_text"), F.lit(WHITE_SPACE))
    fault = (F.when(shown == "", BLANK).when(F.right(shown, F.lit(1)).isin(*SENTENCE_ENDS), FINE)
             .otherwise(TRUNCATED))
    turns = turns.withColumn("_fault", fault).drop("_text")
    # The first turn with each role and text, found by an aggregate that combines before the shuffle.
    same = ["_id", "_role", "_hash"]
    first = turns.groupBy(*same).agg(F.min(F.struct("_turn")).alias("_first")).toDF(
        *[f"{c}_" for c in same], "_first")
    marked = turns.join(first, [turns[c].eqNullSafe(first[f"{c}_"]) for c in same])
    ordered = marked.repartition("_id").sortWithinPartitions("_id", *_ORDER)
    described = ordered.select("_id", "_turn", F.left("_role", F.lit(1)), "_fault",
                               F.struct("_turn") > F.col("_first"), "_role", "_hash")
    return described.mapInArrow(_audit, f"id {_type(rows, conversation)}, {AUDIT}").withColumnRenamed(
        "id", conversation)


def _type(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from each conversation's edits followed by its rows in order."""
    edits, at, state, place, current = "", 0, NOTHING, 0, None
    out, held = [], 0

    def write(role: str, text: str, edit: str) -> None:
        nonlocal place, held
        out.append((current, place, role, text, edit))
        place, held = place + 1, held + len(text)

    def insert() -> None:
        nonlocal at, state
        while edits[at:at + 1] == INSERT:
            state, at = next_speaker(state), at + 1
            write(SPEAKERS[state], "", INSERT)

    def flushed() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, ["id", "place", "role", "text", "edit"])

    for batch in batches:
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
        for first in range(0, batch.num_rows, 100):
            for key, audit, role, text in zip(*(c.to_pylist() for c in batch.slice(first, 100).columns)):
                if audit is not None:
                    current, edits, at, state, place = key, audit, 0, NOTHING, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        state = SYSTEM if edit == KEEP and role[:1] == "s" else next_speaker(state)
                        write(role if edit == KEEP else SPEAKERS[state], text, edit)
                insert()
                if held > 4 << 20:
                    held = 0
                    yield flushed()
    if out:
        yield flushed()


def repaired_turns(rows: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns left after the edits that :func:`audit_conversations` found for the same rows:
    conversation, `place` (from 0), `role`, `text` and the `edit` that each went through.

    A conversation's turns follow each other in order within one partition. Deleted rows are
    left out, so a conversation without sound turns has none.
    """
    turns = _turns(rows, conversation, turn, role, text).withColumn("_audit", F.lit(None).cast("string"))
    edits = audits.select(F.col(conversation).alias("_id"), F.col("audit").alias("_audit"))
    both = edits.unionByName(turns, allowMissingColumns=True)
    ordered = both.repartition("_id").sortWithinPartitions("_id", F.col("_audit").isNull(), *_ORDER)
    return (ordered.select("_id", "_audit", "_role", "_text")
            .mapInArrow(_apply, f"id {_type(rows, conversation)}, place long, role string, text string, "
                                "edit string").withColumnRenamed("id", conversation))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        out = []
        for key, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or key != current:
                if digest is not None:
                    out.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        keys, digests = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type),
                                          pa.array(digests, pa.string())], ["id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type),
                                          pa.array([digest.hexdigest()])], ["id", "sha256"])


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation, written as lines of `role:text`.

    Takes turns straight from :func:`repaired_turns`, as it relies on their order within
    partitions. A digest has to read a conversation from end to end, so one task does; it holds
    a few turns at a time.
    """
    return repaired.select(conversation, "role", "text").mapInArrow(
        _digest, f"id {_type(repaired, conversation)}, sha256 string").withColumnRenamed("id", conversation)
