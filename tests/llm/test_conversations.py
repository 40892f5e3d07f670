"""Repair of conversations, against trying every edit. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from stockflow.llm.conversations import BLANK, CUT_OFF, SOUND, cheapest_edits, repair_audits, repaired_turns

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def best_edits(rows):
    """The least (cost, edits) for rows of (role initial, fault), by working out every state after every row."""
    ends = {("", len(rows)): (0, ""), ("a", len(rows)): (0, "")}

    def best(state, at, inserts=0):
        if (state, at) in ends and inserts == 0:
            return ends[state, at]
        ways = [(0, "")] if at == len(rows) and state in ("", "a") else []
        if inserts < 2:
            cost, edits = best(AFTER[state], at, inserts + 1)
            ways.append((cost + 5, "I" + edits))
        if at < len(rows):
            role, fault = rows[at]
            cost, edits = best(state, at + 1)
            ways.append((cost + 2, "D" + edits))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role == AFTER[state] or (role == "s" and state == ""):
                    cost, edits = best(role, at + 1)
                    ways.append((cost + extra, "K" + edits))
                cost, edits = best(AFTER[state], at + 1)
                ways.append((cost + extra + 1, "R" + edits))
        found = min(ways) if ways else (10**9, "")
        if inserts == 0:
            ends[state, at] = found
        return found

    return best("", 0)


def test_edits_equal_trying_them_all():
    faults = {"": SOUND, "truncated": CUT_OFF, "blank": BLANK}
    rows = list(itertools.product(["s", "u", "a", "x"], faults))
    picks = random.Random(3)
    cases = [*itertools.product(rows, repeat=2), *([picks.choice(rows) for _ in range(picks.randint(0, 12))] for _ in range(3000))]
    for case in cases:
        codes = bytes("xsua".index(role) + faults[fault] for role, fault in case)
        assert cheapest_edits(codes) == best_edits(case), case


def test_a_very_long_conversation_needs_no_deep_recursion():
    cost, audit = cheapest_edits(bytes([2, 3] * 50_000 + [2]))
    assert (cost, len(audit)) == (2, 100_001)


def expected(rows):
    """Audit columns for rows (turn, role, text) of one conversation."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = best_edits([(r[1][:1], f) for r, f in zip(rows, faults, strict=True)])
    out, state, left = [], "", iter(rows)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            state = role[0] if edit == "K" else AFTER[state]
            out.append((role if edit == "K" else {"u": "user", "a": "assistant"}[state], text))
    turns = {r[0] for r in rows} - {None}
    pairs = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), pairs, cost, audit, digest), out


CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!")],
    2: [(5, "user", "One."), (5, "user", "One."), (None, None, None), (9, "tool", "x" * 200_000), (7, "assistant", "")],
    3: [(None, "assistant", "Yes."), (None, "assistant", "Yes."), (None, "user", " ")],
    4: [(i, "user", "Same again.") for i in range(40)],
    5: [(3, "", "No role."), (4, "assistant", "Cut off"), (4, "assistant", "Cut off, too"), (1, "user", "End. \n\t")],
}


def test_audits_and_turns(spark):
    rows = [(c, t, r, x, True, "y") for c, chat in CHATS.items() for t, r, x in chat] + [(6, 1, "user", "Dropped.", False, "y")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, present boolean, code string").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_audits(turns, F.col("present")).collect()}
    assert got.pop(6) == (0,) * 6 + ("", hashlib.sha256().hexdigest())
    assert got == {c: expected(chat)[0] for c, chat in CHATS.items()}
    texts = {}
    for row in repaired_turns(turns.filter("present")).orderBy("conv_id", "number").collect():
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    assert texts == {c: out for c, chat in CHATS.items() if (out := expected(chat)[1])}


@pytest.mark.parametrize("job", [repair_audits, repaired_turns])
def test_no_turns(spark, job):
    assert job(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
