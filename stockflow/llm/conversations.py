"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each row is kept, given another role or deleted, and empty turns may be inserted.
Where a conversation stands is one of four states: nothing yet, or after a system, a user
or an assistant turn.

The edits are found by divide and conquer. Costs of reaching each state run forward to the
middle, costs of finishing from each state run back to it, and the cheapest crossing splits
the conversation in two halves that are solved alike. Memory grows with the number
of rows by a byte each, not with their texts: every conversation streams through its task
twice, first as one-byte codes, then with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = ("", "s", "u", "a")
ROLES = ("", "system", "user", "assistant")
RELABEL, REMOVE, INSERT, TRUNCATED = 1, 2, 5, 5
# What it costs to end after each state, and the turns inserted for it.
ENDINGS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
NEVER = 1 << 40
# A row's code is its initial (0 for any other role) plus one of these for its fault.
SOUND, CUT_OFF, BLANK, REPEATED = 0, 4, 8, 12
GONE = 16


def _turn_after(state: int) -> int:
    return ASSISTANT if state == USER else USER


@cache
def _edits(code: int) -> list[tuple[int, int, int, str]]:
    """What can become of a row: (state before, state after, cost, edits), an inserted turn before it included."""
    role, fault = code % 4, code - code % 4
    out = [(state, state, REMOVE, "D") for state in range(4)]
    if fault in (BLANK, REPEATED):
        return out
    extra = TRUNCATED if fault == CUT_OFF else 0
    for state in range(4):
        for before, cost, insert in ((state, extra, ""), (_turn_after(state), extra + INSERT, "I")):
            expected = _turn_after(before)
            if role == expected or role == SYSTEM and before == NOTHING:
                out.append((state, role, cost, insert + "K"))
            if role != expected:
                out.append((state, expected, cost + RELABEL, insert + "R"))
    return out


class Front(NamedTuple):
    """Per state the cost of reaching it beyond the cheapest, and its place when the edits are sorted as text."""

    costs: tuple[int, ...]
    places: tuple[int, ...]


@cache
def _forward(front: Front, code: int) -> tuple[int, Front]:
    best: dict[int, tuple[int, int, str]] = {}
    for before, after, cost, edits in _edits(code):
        way = front.costs[before] + cost, front.places[before], edits
        if front.costs[before] < NEVER and (after not in best or way < best[after]):
            best[after] = way
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda state: best[state][1:])
    places = tuple(order.index(state) if state in best else 0 for state in range(4))
    return least, Front(tuple(best[state][0] - least if state in best else NEVER for state in range(4)), places)


@cache
def _backward(costs: tuple[int, ...], code: int) -> tuple[int, tuple[int, ...]]:
    out = [NEVER] * 4
    for before, after, cost, _ in _edits(code):
        out[before] = min(out[before], costs[after] + cost)
    least = min(out)
    return least, tuple(min(cost - least, NEVER) for cost in out)


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else NEVER for s in range(4))


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing the rows with these codes, and the edits that reach it, the first of them as text."""
    total, out = 0, []
    halves = [(0, len(codes), NOTHING, tuple(cost for cost, _ in ENDINGS))]
    state = NOTHING
    while halves:
        start, end, state, goal = halves.pop()
        if end - start > 1:
            middle = (start + end) // 2
            front = Front(_only(state), (0, 0, 0, 0))
            for code in codes[start:middle]:
                front = _forward(front, code)[1]
            finish = goal
            for code in reversed(codes[middle:end]):
                finish = _backward(finish, code)[1]
            crossing = min(range(4), key=lambda s: (front.costs[s] + finish[s], front.places[s]))
            halves += [(middle, end, crossing, goal), (start, middle, state, _only(crossing))]
        elif end > start:
            ways = [(cost + goal[after], edits, cost, after) for before, after, cost, edits in _edits(codes[start]) if before == state]
            _, edits, cost, state = min(ways)
            total += cost
            out.append(edits)
    cost, edits = ENDINGS[state]
    return total + cost, "".join(out) + edits


def _streamed(turns: DataFrame, present: Column | None) -> DataFrame:
    """Each conversation's rows in one stream: first their codes, then their texts, both in order of turn, role and text."""
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        F.coalesce(F.lit(True) if present is None else present, F.lit(False)).alias("present"),
    )
    # The head of the text sorts rows of one turn as the text would; the digest tells them apart.
    rows = rows.withColumns({"head": F.left("text", F.lit(32)), "digest": F.md5("text")})
    seen = F.rtrim("text", F.lit(SPACE))
    small = rows.select("conv_id", "turn", "role", "head", "digest", "present", F.right(seen, F.lit(1)).alias("end"))
    alike = Window.partitionBy("conv_id", "role", "digest", "present").orderBy("turn")
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = (
        F.when(F.col("end") == "", BLANK)
        .when(F.row_number().over(alike) > 1, REPEATED)
        .when(~F.col("end").isin(".", "!", "?"), CUT_OFF)
        .otherwise(SOUND)
    )
    codes = small.select(
        "conv_id", F.lit(0).alias("part"), "turn", "role", "head", "digest",
        F.when(~F.col("present"), GONE).otherwise(role + fault).alias("code"), F.lit(None).cast("string").alias("text"),
    )
    texts = rows.filter("present").select(
        "conv_id", F.lit(1).alias("part"), "turn", "role", "head", "digest", F.lit(0).alias("code"), "text"
    )
    order = "conv_id", "part", "turn", "role", "head", "digest", "code"
    return codes.union(texts).repartition("conv_id").sortWithinPartitions(*order).drop("head", "digest")


class _Conversation:
    """One conversation as its rows stream by; ``write`` gets the role and text of every repaired turn."""

    def __init__(self, conv_id: int, write: Callable[[str, str], None]):
        self.conv_id, self.write = conv_id, write
        self.codes = bytearray()
        self.first = self.last = self.audit = None
        self.turns = self.cost = self.at = 0
        self.state = NOTHING

    def add_code(self, turn: int | None, code: int) -> None:
        if code == GONE:
            return
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def _insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.state, self.at = _turn_after(self.state), self.at + 1
            self.write(ROLES[self.state], "")

    def add_text(self, role: str, text: str) -> None:
        if self.audit is None:
            self.cost, self.audit = cheapest_edits(bytes(self.codes))
        self._insert()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "K":
            self.state = INITIALS.index(role[:1])
            self.write(role, text)
        elif edit == "R":
            self.state = _turn_after(self.state)
            self.write(ROLES[self.state], text)

    def finish(self) -> tuple:
        """Write what is left; the id, gaps, faults, cost and audit."""
        if self.audit:
            self._insert()
        faults = [sum(self.codes.count(fault + role) for role in range(4)) for fault in (BLANK, REPEATED, CUT_OFF)]
        roles = self.codes.translate(bytes(code % 4 for code in range(256)))
        legal = sum(roles.count(bytes(pair)) for pair in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)))
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *faults, max(0, len(roles) - 1) - legal, self.cost, self.audit or ""


def _conversations(batches: Iterator[pa.RecordBatch], begin: Callable[[int], _Conversation]) -> Iterator[_Conversation | None]:
    """Every conversation once all its rows have come; None after each batch."""
    current = None
    for batch in batches:
        for conv_id, part, turn, role, code, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = begin(conv_id)
            if part:
                current.add_text(role, text)
            else:
                current.add_code(turn, code)
        yield None
    if current:
        yield current
    yield None


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


NUMBERS = "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
AUDITS = pa.schema([*((name, pa.int64()) for name in NUMBERS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("number", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, numbered from 0: (conv_id, number, role, text).

    ``turns`` has conv_id, turn, role and text. Inserted turns have an empty text, nulls become one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def begin(conv_id: int) -> _Conversation:
            number = count()
            return _Conversation(conv_id, lambda role, text: rows.append((conv_id, next(number), role, text)))

        for done in _conversations(batches, begin):
            if done:
                done.finish()
            elif rows:
                yield _batch(rows, TURNS)
                rows.clear()

    return _streamed(turns, None).mapInArrow(run, "conv_id bigint, number bigint, role string, text string")


def repair_audits(turns: DataFrame, present: Column | None = None) -> DataFrame:
    """Faults, cheapest edits and digest of every repaired conversation.

    ``turns`` has conv_id, turn, role and text; rows for which ``present`` isn't true only name their
    conversation. Rows are taken by turn (nulls first), then role, then text; nulls count as one space. A row's
    first fault counts: blank, a repetition of an earlier role and text, or no sentence end. The audit
    holds an initial for each edit (keep, rerole, delete, insert), the first in order of text if several cost the
    same. The digest is that of the repaired ``role:text`` lines. A conversation without rows has
    zeros, an empty audit and the digest of no text; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        digests: dict[int, hashlib._Hash] = {}

        def begin(conv_id: int) -> _Conversation:
            digest, line_end = hashlib.sha256(), []

            def write(role: str, text: str) -> None:
                digest.update(f"{chr(10) if line_end else ''}{role}:{text}".encode())
                line_end[:] = [True]

            digests[conv_id] = digest
            return _Conversation(conv_id, write)

        for done in _conversations(batches, begin):
            if done:
                rows.append((*done.finish(), digests.pop(done.conv_id).hexdigest()))
            elif rows:
                yield _batch(rows, AUDITS)
                rows.clear()

    columns = ", ".join([*(f"{name} bigint" for name in NUMBERS), "audit string", "repaired_sha256 string"])
    return _streamed(turns, present).mapInArrow(run, columns)
