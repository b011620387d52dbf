"""Conversation repair against a search through all edits, on made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from viewyield.llm import turn_repair
from viewyield.llm.turn_repair import LAST_STEP, NOTHING, crossings, repair_report, repair_section, repair_turns, summary

GOOD, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def cheapest(messages):
    """Cost, edits and repaired messages, trying edits in order of cost and then of their initials.

    ``messages`` are (role, text, fault) with one row for each copy.
    """
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, edits, i, roles, out = heapq.heappop(queue)
        if i == len(messages) and GOOD.fullmatch(roles):
            return cost, edits, list(out)
        if not BEGUN.fullmatch(roles):
            continue
        steps = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if i < len(messages):
            role, text, fault = messages[i]
            steps.append((3, "D", 1, "", None))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                steps += [(late, "K", 1, role, text), (2 + late, "R", 1, "user", text), (2 + late, "R", 1, "assistant", text)]
        for more, edit, taken, role, text in steps:
            rest = out if text is None else (*out, (role, text))
            heapq.heappush(queue, (cost + more, edits + edit, i + taken, roles + ("" if text is None else role[:1] or "-"), rest))


def faults(rows):
    """Rows (turn, role, text) in order, as (role, text, fault)."""
    seen, out = set(), []
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
        message = (role or "", text or "")
        end = message[1].rstrip(" \t\n\v\f\r")
        fault = ("blank" if not end else "duplicate" if message in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add(message)
        out.append((*message, fault))
    return out


def expected(rows):
    messages = faults(rows)
    cost, edits, repaired = cheapest(messages)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [m[0][:1] for m in messages]
    count = [sum(m[2] == fault for m in messages) for fault in ("blank", "duplicate", "truncated")]
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *count,
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, edits,
            hashlib.sha256(text.encode()).hexdigest())


def test_divide_and_conquer_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(3)
    for _ in range(400):
        kinds = rng.choices("suaSUA-+x", k=rng.randint(0, 6))
        names = {"s": "system", "u": "user", "a": "assistant", "-": "tool", "+": "tool", "x": "user"}
        messages = [(names[k.lower()], str(i), "blank" if k == "x" else "truncated" if k in "SUA+" else None)
                    for i, k in enumerate(kinds)]
        end = crossings([summary(kinds), LAST_STEP], NOTHING, NOTHING)[1]
        found = repair_section(kinds, NOTHING, end, turn_repair.MISSING[end])
        cost, edits, repaired = cheapest(messages)
        assert "".join(edit for _, edit, _ in found) == edits, kinds
        assert [(role or messages[i][0], "" if i is None else messages[i][1]) for i, edit, role in found if edit != "D"] == repaired


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: odd roles, gaps, copies, blanks and missing values."""
    rng = random.Random(8)
    out = {}
    for conv_id in range(120):
        rows = []
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "No", "One more!\n", "And then ", " \t", "", None, f"Line {rng.randint(0, 9)}?", "é."])
            rows += [(None if rng.random() < 0.1 else turn * rng.choice([1, 1, 2]), role, text)] * rng.choice([1, 1, 1, 2])
        out[conv_id] = rows
    return out


def test_report_equals_a_search_through_all_edits(spark, conversations, monkeypatch):
    monkeypatch.setattr(turn_repair, "SECTION", 2)  # most conversations reach over several sections
    rows = [(c, t, r, x, "taken", 1) for c, turns in conversations.items() for t, r, x in turns] + [(None, 0, "user", "Lost.", "", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, section string, edit int")
    found = {r[0]: tuple(r[1:]) for r in repair_report(repair_turns(turns.repartition(4))).collect()}
    assert found == {c: expected(turns) for c, turns in conversations.items()}


def test_many_copies_and_a_long_conversation(spark):
    copies = spark.range(3000).selectExpr("1L conv_id", "0 turn", "'user' role", "'Hello.' text")
    long = spark.range(5000).selectExpr("2L", "cast(id as int)", "if(id % 2 = 0, 'user', 'assistant')", "concat('Turn ', id, '.')")
    found = {r["conv_id"]: r for r in repair_report(repair_turns(copies.union(long))).collect()}
    assert found[1]["audit"] == "K" + "D" * 2999 + "I"
    assert found[1]["cost"] == 2999 * 3 + 2 and found[1]["duplicate"] == found[1]["illegal"] == 2999
    assert found[2]["audit"] == "K" * 5000 and found[2]["cost"] == found[2]["gaps"] == 0


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_report(repair_turns(turns)).count() == 0
