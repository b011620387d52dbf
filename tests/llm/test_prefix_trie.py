"""The prefix trie against one that is built in memory, on made-up conversations."""

import hashlib
import random

import pytest

from viewyield.llm.prefix_trie import conversation_paths, trie_report


def expected(turns, ids=()):
    """Rows of the trie: smallest member, depth, its parent's, members, children, leaves, saved characters, digest."""
    messages = {c: [] for c in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        messages.setdefault(conv_id, []).append((role or "", text or ""))
    nodes = {}
    for conv_id, rows in messages.items():
        for depth in range(len(rows) + 1):
            nodes.setdefault(tuple(rows[:depth]), []).append(conv_id)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if tuple(messages[c]) == path)
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def by_node(rows):
    return sorted(tuple(-1 if x is None else x for x in row) for row in rows)


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations: shared starts, copies, nulls, and some long ones."""
    rng = random.Random(2)
    out, known = [], []
    for conv_id in range(90):
        start = rng.choice(known)[:rng.randint(0, 30)] if known and rng.random() < 0.7 else []
        more = [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bé", "", None, "long text"])) for _ in range(rng.randint(0, 4))]
        messages = start + more
        if conv_id % 30 == 7:
            messages = messages + [("user", str(i)) for i in range(40)]
        known.append(messages)
        out += [(conv_id * 7 % 1000, t if t or rng.random() < 0.5 else None, r, x) for t, (r, x) in enumerate(messages)]
    return out


def test_equals_a_trie_in_memory(spark, turns):
    ids = range(0, 640, 5)
    table = spark.createDataFrame([(*row, "taken") for row in turns] + [(None, 0, "user", "lost", "")],
                                  "conv_id long, turn int, role string, text string, depth string")
    found = trie_report(conversation_paths(table.repartition(5), spark.createDataFrame([(i,) for i in ids], "conv_id int")))
    assert by_node(found.collect()) == by_node(expected(turns, ids))


def test_many_copies_are_one_path(spark):
    turns = spark.range(4000).selectExpr("id conv_id", "explode(sequence(0, 2)) turn", "'user' role", "'four' text")
    rows = by_node(tuple(r)[:7] for r in trie_report(conversation_paths(turns)).collect())
    assert rows == [(0, 0, -1, 4000, 1, 1, 3 * 3999 * 4)] + [(0, d, 0, 4000, int(d < 3), 1, (4 - d) * 3999 * 4) for d in (1, 2, 3)]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie_report(conversation_paths(empty)).count() == 0
