"""The prefix trie of conversations, built by peeling turns off the ends.

Every distinct sequence of first turns is a node. Equal conversations are merged
first, and the rest are sorted by their turns, so that all conversations with a
node follow each other. A task then reads its range in order and always works at
the deepest place: as soon as a conversation no longer has the last turns of the
one before, these are stripped, deepest first. A stripped node is complete; it is
returned, and its sums are merged into those of its parent and of conversations
that end there. So one pass finds and aggregates all nodes, and a task holds the
nodes of one conversation only.

A node may also have conversations in the range of another task, but only if the
first or the last conversation of a range starts with it. These few are left open
by the tasks. They are merged by node and peeled once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewyield.llm.common import joined_sha256, sorted_by_key, stored

# The node of no turns.
ROOT = bytes(16)

PATHS = pa.schema([("conv_id", pa.int64()), ("nodes", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64()))])

# ``open`` rows hold what one task knows of a node: its conversations, and of the nodes below it only the complete ones.
NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()),
                   ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_tokens", pa.int64()), ("open", pa.bool_())])
NODES_DDL = ("node binary, parent binary, depth long, chars long, conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, open boolean")

ROWS = 10_000


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes from the root to the end of each conversation, whose turns come in order."""
    rows: list[dict[str, object]] = []
    path = None
    for batch in batches:
        for conv_id, message, chars in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if path is None or conv_id != path["conv_id"]:
                path = {"conv_id": conv_id, "nodes": [ROOT], "chars": [0]}
                rows.append(path)
            if message is not None:  # else the row stands for a conversation that may have no turns
                path["nodes"].append(hashlib.blake2b(path["nodes"][-1] + message, digest_size=16).digest())
                path["chars"].append(chars)
        if len(rows) > 1:  # the last one may go on
            yield pa.RecordBatch.from_pylist(rows[:-1], PATHS)
            del rows[:-1]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, PATHS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and the ``nodes`` and last-text ``chars`` of all prefixes of each conversation.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken by number, without
    one first; those of one number by their hash. Null roles and texts are empty.
    ``conversations`` may name further ``conv_id``, which have no turns. Rows
    without a ``conv_id`` take no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps its characters apart from those of the text.
    message = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        message.alias("message"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = sorted_by_key(rows.where("conv_id is not null"), "conv_id", "turn", "message")
    return stored(ordered.select("conv_id", "message", "chars")
                  .mapInArrow(_paths, "conv_id long, nodes array<binary>, chars array<long>"), "paths")


def _node(node: bytes, parent: bytes | None, depth: int, chars: int, open_: bool) -> dict[str, object]:
    return {"node": node, "parent": parent, "depth": depth, "chars": chars, "conv_id": None, "n_convs": 0, "n_children": 0,
            "n_leaves": 0, "saved_tokens": 0, "open": open_}


def _add(node: dict, conv_id: int, n_convs: int) -> None:
    node["conv_id"] = conv_id if node["conv_id"] is None else min(node["conv_id"], conv_id)
    node["n_convs"] += n_convs


def _complete(node: dict, parent: dict | None) -> None:
    """Finish the sums of a node whose children are all merged into it, and merge it into its parent."""
    node["n_leaves"] = node["n_leaves"] or 1
    node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
    if parent is not None:
        parent["n_children"] += 1
        parent["n_leaves"] += node["n_leaves"]
        parent["saved_tokens"] += node["saved_tokens"]


def _peeled(rows: Iterator[tuple[list[bytes], list[int], int, int]]) -> Iterator[dict[str, object]]:
    """The nodes of a range of distinct conversations (nodes, characters, smallest id, copies), each after those below it."""
    held: list[dict] = []
    first: set[bytes] | None = None

    def strip() -> dict:
        node = held.pop()
        if held:
            _add(held[-1], node["conv_id"], node["n_convs"])
        if not node["open"]:
            _complete(node, held[-1])
        return node

    for nodes, chars, conv_id, copies in rows:
        first = set(nodes) if first is None else first
        shared = 0
        for one, two in zip(held, nodes, strict=False):
            if one["node"] != two:
                break
            shared += 1
        while len(held) > shared:
            yield strip()
        for depth in range(shared, len(nodes)):
            held.append(_node(nodes[depth], nodes[depth - 1] if depth else None, depth, chars[depth], nodes[depth] in first))
        _add(held[-1], conv_id, copies)
    for node in held:  # the next range may go on with these
        node["open"] = True
    while held:
        yield strip()


def _table(nodes: Iterator[dict[str, object]]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(nodes, ROWS)):
        yield pa.RecordBatch.from_pylist(part, NODES)


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _table(_peeled(row for batch in batches for part in range(0, batch.num_rows, 1000)
                              for row in zip(*(c.to_pylist() for c in batch.slice(part, 1000).columns), strict=True)))


def _peel_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Completes open nodes, deepest first."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        _complete(node, nodes.get(node["parent"]))
    yield from _table(iter(nodes.values()))


def peel(paths: DataFrame) -> DataFrame:
    """All nodes of the trie over ``conversation_paths``.

    Returns ``node`` and ``parent`` (hashes), ``depth``, ``conv_id`` (the smallest
    conversation that starts with the node), ``n_convs`` (how many do),
    ``n_children``, and over the node with all below it ``n_leaves`` (nodes without
    children) and ``saved_tokens``: the characters of last texts times the
    conversations beyond the first that share them. Without conversations there
    is no node.
    """
    distinct = stored(paths.groupBy("nodes", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")), "distinct")
    found = stored(distinct.orderBy("nodes").mapInArrow(_peel_range, NODES_DDL), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    # One task can take the open nodes: there are two conversations' worth of them for each range, however many rows it has.
    left = (found.where("open").groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), *sums)
            .withColumn("open", F.lit(False)).select(found.columns).repartition(1).mapInArrow(_peel_open, NODES_DDL))
    return found.where("not open").unionByName(left).drop("chars", "open")


def trie_report(paths: DataFrame) -> DataFrame:
    """The nodes by their smallest conversations, each with that of its parent and a digest of the conversations ending there."""
    nodes = peel(paths)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = joined_sha256(paths.select(F.element_at("nodes", -1).alias("node"), "conv_id"), "node", "conv_id")
    return (nodes.join(parents, "parent", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
