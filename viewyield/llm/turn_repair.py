"""Repairs the turn structure of conversations with the fewest edits.

A conversation is well formed when it is empty, or has an optional system message
followed by pairs of a user and an assistant message. Messages without text and
repeated ones are deleted; every other message is kept, given another role, or
deleted, and empty messages may be inserted.

What matters about the messages before a place is only which of four states they
lead to: nothing yet, a system message, a user or an assistant message. The
repair is found by Hirschberg's divide and conquer: the costs of reaching each
state in the middle from the front, and of finishing from there, meet; the best
state is fixed, and both halves are solved on their own. Memory stays in
proportion to the messages, whatever their number.

The same search runs on two levels. Spark cuts conversations into sections of
``SECTION`` turn numbers and sums up each as the costs between its states. The
search over a conversation's sections fixes the states at their borders, and then
every section is repaired in a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewyield.llm.common import sorted_by_key, stored

# Turn numbers in a section.
SECTION = 1024

WHITE_SPACE = " \t\n\v\f\r"

NOTHING, SYSTEM, USER, ASSISTANT = range(4)

# The state after a message with this initial, where it may follow.
FOLLOWS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
           ("a", USER): ASSISTANT}

# The state after the message that a repair can put anywhere, and its role.
ADDED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

# One way through a message or section: state before, state after, cost, and its place among the ways from
# the same state when their edits are sorted.
Way = tuple[int, int, int, int]


def message_ways(initial: str, truncated: bool) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits that take one message from a state to another; of equal ones, the first in order."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        ways = [(COST[DELETE], DELETE, before)]
        at = before
        for added in range(3):
            cost = added * COST[INSERT] + truncated
            if (initial, at) in FOLLOWS:
                ways.append((cost, INSERT * added + KEEP, FOLLOWS[initial, at]))
            ways.append((cost + COST[REROLE], INSERT * added + REROLE, ADDED[at]))
            at = ADDED[at]
        for cost, edits, after in sorted(ways):
            best.setdefault((before, after), (cost, edits))
    return best


# A message is known by the initial of its role, anything else by "-"; truncated ones by "S", "U", "A" and "+".
EDITS = {kind: message_ways(kind.lower(), kind in "SUA+") for kind in "sua-SUA+"}


def _ordered(ways: dict[tuple[int, int], tuple[int, str]]) -> list[Way]:
    return [(before, after, cost, sorted(e for (b, _), (_, e) in ways.items() if b == before).index(edits))
            for (before, after), (cost, edits) in ways.items()]


STEPS = {kind: _ordered(ways) for kind, ways in EDITS.items()}

# Messages that a conversation still needs after its last one; the search ends in state NOTHING.
MISSING = {NOTHING: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
LAST_STEP: list[Way] = [(state, NOTHING, n * COST[INSERT], 0) for state, n in MISSING.items()]

Reached = list[tuple[int, int] | None]


def _forward(reached: Reached, steps: list[list[Way]]) -> Reached:
    """Cost of each state after ``steps``, and its place when the cheapest edits up to there are sorted.

    Edits that lead to different states differ, and neither begins with the
    other, so the places decide every later tie.
    """
    for step in steps:
        found: list[tuple[int, int, int] | None] = [None] * 4
        for before, after, cost, place in step:
            at = reached[before]
            if at is not None:
                way = (at[0] + cost, at[1], place)
                if found[after] is None or way < found[after]:
                    found[after] = way
        places = sorted(way[1:] for way in found if way is not None)
        reached = [None if way is None else (way[0], places.index(way[1:])) for way in found]
    return reached


def _backward(left: list[float], steps: list[list[Way]]) -> list[float]:
    """Cost from each state before ``steps`` to the end."""
    for step in reversed(steps):
        found = [float("inf")] * 4
        for before, after, cost, _ in step:
            found[before] = min(found[before], cost + left[after])
        left = found
    return left


def _only(state: int) -> Reached:
    return [(0, 0) if s == state else None for s in range(4)]


def crossings(steps: list[list[Way]], start: int, end: int) -> list[int]:
    """The state at each border of ``steps`` on the cheapest way from ``start`` to ``end``; ties go to the first edits in order."""
    states = [start, *[NOTHING] * (len(steps) - 1), end]
    spans = [(0, len(steps))]
    while spans:
        low, high = spans.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        front = _forward(_only(states[low]), steps[low:middle])
        back = _backward([0 if s == states[high] else float("inf") for s in range(4)], steps[middle:high])
        states[middle] = min((at[0] + back[s], at[1], s) for s, at in enumerate(front) if at is not None)[2]
        spans += [(low, middle), (middle, high)]
    return states


def _steps(kinds: list[str]) -> list[list[Way]]:
    """Steps of all messages but those to delete, which are marked ``x``."""
    return [STEPS[kind] for kind in kinds if kind != "x"]


def summary(kinds: list[str]) -> list[Way]:
    """The ways through a whole section."""
    steps = _steps(kinds)
    return [(before, after, at[0], at[1])
            for before in range(4) for after, at in enumerate(_forward(_only(before), steps)) if at is not None]


def repair_section(kinds: list[str], start: int, end: int, missing: int) -> list[tuple[int | None, str, str | None]]:
    """Index of the message (null if inserted), edit and new role (null if it stays), in the order of the result."""
    steps = _steps(kinds)
    states = iter(crossings(steps, start, end))
    out: list[tuple[int | None, str, str | None]] = []
    at = next(states)
    for i, kind in enumerate(kinds):
        if kind == "x":
            out.append((i, DELETE, None))
            continue
        after = next(states)
        for edit in EDITS[kind][at, after][1]:
            if edit in (INSERT, REROLE):
                at = ADDED[at]
            out.append((None if edit == INSERT else i, edit, ROLE[at] if edit in (INSERT, REROLE) else None))
        at = after
    for _ in range(missing):
        at = ADDED[at]
        out.append((None, INSERT, ROLE[at]))
    return out


def _sections(turns: DataFrame) -> DataFrame:
    """Messages in order, a row for each section of a conversation.

    Copies of a message at one turn are one entry with a count. They are combined
    before the shuffle, so that many copies never meet in one task.
    """
    message = ["conv_id", "turn", "role", "text"]
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    initial = F.substring("role", 1, 1)
    marked = (turns.where("conv_id is not null")
              .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text"))
              .groupBy(*message).agg(F.count("*").alias("copies"))
              .withColumn("fault", F.when(end == "", "blank").when(earlier, "duplicate")
                          .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")))
    gone = F.col("fault").isin("blank", "duplicate")
    entry = F.when(gone, F.array(F.struct(F.col("copies").alias("times"), "fault"))).otherwise(F.concat(
        F.array(F.struct(F.lit(1).cast("long").alias("times"), "fault")),
        F.when(F.col("copies") > 1, F.array(F.struct((F.col("copies") - 1).alias("times"), F.lit("duplicate").alias("fault"))))
        .otherwise(F.array())))
    # The entry of the first copy comes before that of the others.
    entries = marked.select(*message, F.posexplode(F.coalesce(entry, F.array())).alias("nth", "entry")).select(
        *message, "nth", "entry.times", "entry.fault")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.when(known == "-", "+").otherwise(F.upper(known))).otherwise(known))
    section = F.coalesce(F.floor(F.col("turn") / SECTION), F.lit(-(1 << 62)))
    return (entries.groupBy("conv_id", section.alias("section"))
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "nth", "times", "fault", kind.alias("kind"))))
                 .alias("messages")))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The messages of ``turns`` (``conv_id, turn, role, text``) with the edits that repair each conversation.

    Messages are taken by turn, without a turn first, those of one turn by role
    and text. A message is ``blank`` without a character other than ASCII white
    space, else a ``duplicate`` if its role and text came before, else
    ``truncated`` if it doesn't end in a full stop, exclamation or question mark.

    Returns ``conv_id, section, place`` (the order), ``turn, fault, times`` (how
    many copies the row stands for), ``edit`` (K keep, R other role, D delete, I
    insert), ``cost``, ``old_role``, and the ``role`` and ``text`` to use. Without
    the rows whose edit is D, that is the repaired conversation. Null roles and
    texts are empty; rows without a ``conv_id`` take no part; other columns are
    left out.
    """
    ways = "array<struct<before: int, after: int, cost: long, place: int>>"

    @F.arrow_udf(ways)
    def summarise(kinds: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("before", "after", "cost", "place"), way, strict=True)) for way in summary(k.as_py())]
                         for k in kinds], pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()),
                                                              ("cost", pa.int64()), ("place", pa.int32())])))

    border = pa.struct([("section", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("missing", pa.int32())])

    @F.arrow_udf("array<struct<section: long, start: int, end: int, missing: int>>")
    def meet(sections: pa.Array) -> pa.Array:
        out = []
        for conversation in sections:
            parts = conversation.as_py()
            steps = [[tuple(way.values()) for way in part["ways"]] for part in parts]
            states = crossings([*steps, LAST_STEP], NOTHING, NOTHING)
            out.append([{"section": part["section"], "start": states[i], "end": states[i + 1],
                         "missing": MISSING[states[i + 1]] if i + 1 == len(parts) else 0} for i, part in enumerate(parts)])
        return pa.array(out, pa.list_(border))

    edited = pa.struct([("index", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())])

    @F.arrow_udf("array<struct<index: int, edit: string, new_role: string>>")
    def repair(kinds: pa.Array, start: pa.Array, end: pa.Array, missing: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (kinds, start, end, missing)), strict=True)
        return pa.array([[{"index": i, "edit": e, "new_role": r} for i, e, r in repair_section(*row)] for row in rows],
                        pa.list_(edited))

    sections = stored(_sections(turns), "sections")
    kinds = F.col("messages.kind")
    borders = (sections.select("conv_id", "section", summarise(kinds).alias("ways"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("section", "ways"))).alias("sections"))
               .select("conv_id", F.explode(meet("sections")).alias("border")).select("conv_id", "border.*"))
    message = F.get("messages", F.col("edited.index"))
    edit = F.col("edited.edit")
    cost = F.create_map(*[F.lit(x) for pair in COST.items() for x in pair])[edit]
    times = F.coalesce(message["times"], F.lit(1)).cast("long")
    return (sections.join(borders, ["conv_id", "section"])
            .select("conv_id", "section", "messages", F.posexplode(repair(kinds, "start", "end", "missing")).alias("place", "edited"))
            .select("conv_id", "section", "place", message["turn"].alias("turn"), message["fault"].alias("fault"), times.alias("times"),
                    edit.alias("edit"),
                    (cost * times + F.when((edit != DELETE) & (message["fault"] == "truncated"), 1).otherwise(0)).alias("cost"),
                    message["role"].alias("old_role"), F.coalesce("edited.new_role", message["role"]).alias("role"),
                    F.coalesce(message["text"], F.lit("")).alias("text")))


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")

LEGAL = {"su", "ua", "au"}


class _Report:
    """Sums over one conversation's repaired rows, taken in order."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.least = self.turn = self.initial = None
        self.audit: list[str] = []
        self.text, self.separator = hashlib.sha256(), b""

    def add(self, turn: int | None, fault: str | None, times: int, edit: str, cost: int, old_role: str | None,
            role: str, text: str) -> None:
        self.audit.append(edit * times)
        self.cost += cost
        if fault is not None:
            self.faults[fault] += times
        if edit != INSERT:
            initial = old_role[:1]
            self.illegal += times - 1 + (self.initial is not None and self.initial + initial not in LEGAL)
            self.initial = initial
            if turn is not None and turn != self.turn:
                self.turns += 1
                self.least = turn if self.least is None else self.least
                self.turn = turn
        if edit != DELETE:
            self.text.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"

    def row(self) -> tuple[int | str, ...]:
        gaps = 0 if self.least is None else self.turn - self.least + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_turns``: missing turn numbers, faults, cost, edits and a digest.

    ``illegal`` counts neighbouring messages whose roles can't follow each other,
    ``audit`` lists the edits in order, and ``repaired_sha256`` is the digest of
    the repaired lines ``role:text``. Rows are read in order, one at a time.
    """
    columns = ["conv_id", "turn", "fault", "times", "edit", "cost", "old_role", "role", "text"]
    names = [field.split()[0] for field in REPORT.split(", ")]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple[int | str, ...]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=names)

        report, done = None, []
        for batch in batches:
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if report is None or report.conv_id != conv_id:
                    if report is not None:
                        done.append(report.row())
                    report = _Report(conv_id)
                report.add(*row)
            if done:
                yield table(done)
                done = []
        if report is not None:
            yield table([report.row()])

    ordered = sorted_by_key(repaired.withColumn("conv_id", F.col("conv_id").cast("long")), "conv_id", "section", "place")
    return ordered.select(columns).mapInArrow(fold, REPORT)
