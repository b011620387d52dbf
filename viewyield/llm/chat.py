"""Chat records of different layouts, formatted for training.

A record's layout is recognised by a fingerprint: the hash of the nested field
paths that it fills. Each known fingerprint selects a declarative mapping (a SQL
expression) to canonical turns of ``role`` and ``text``. The turns are then
written with control strings around them; control strings inside texts are
escaped, so that the output can be parsed back and no text can end its turn.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Control strings of this format and of other common chat formats: none survives unescaped inside a text.
CONTROL = re.compile(r"<\|[A-Za-z_]+\|>|</?s>|\[/?INST\]|<</?SYS>>")


def _pair(asked: str, answered: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {asked}), named_struct('role', 'assistant', 'text', {answered}))"


def _list(field: str, role: str, text: str) -> str:
    named = f"CASE t.{role} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE t.{role} END"
    return f"transform({field}, t -> named_struct('role', {named}, 'text', t.{text}))"


_WITH_INPUT = "concat(instruction, CASE WHEN input = '' THEN '' ELSE concat('\\n\\n', input) END)"

# The field paths of each layout, and the expression that maps its fields to turns.
LAYOUTS: dict[tuple[str, ...], str] = {
    ("messages[].content", "messages[].role"): _list("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): _list("conversations", "from", "value"),
    ("completion", "prompt"): _pair("prompt", "completion"),
    ("prompt", "response"): _pair("prompt", "response"),
    ("answer", "question"): _pair("question", "answer"),
    ("instruction", "output"): _pair("instruction", "output"),
    ("input", "instruction", "output"): _pair(_WITH_INPUT, "output"),
}
SYSTEM = "array(named_struct('role', 'system', 'text', system))"


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def field_paths(schema: T.StructType) -> list[str]:
    """Leaf field paths of a schema; ``[]`` marks the elements of an array."""
    found: list[str] = []

    def walk(kind: T.DataType, path: str) -> None:
        if isinstance(kind, T.StructType):
            for field in kind.fields:
                walk(field.dataType, f"{path}.{field.name}" if path else field.name)
        elif isinstance(kind, T.ArrayType):
            walk(kind.elementType, f"{path}[]")
        else:
            found.append(path)

    walk(schema, "")
    return found


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``layout`` (the fingerprint) and ``turns``.

    Fields that no layout uses are ignored. A row counts as having a field when
    the field, or the array around it, isn't null; so rows of several layouts may
    share one table. A row that fits no layout gets null turns. Null roles and
    texts inside turns become empty strings.
    """
    known = {p for paths in LAYOUTS for p in paths} | {"system"}
    there = sorted(known & set(field_paths(records.schema)))
    filled = [F.when(F.col(p.split("[]")[0]).isNotNull(), F.lit(p)) for p in there]
    records = records.withColumn("layout", F.substring(F.sha2(F.concat_ws("\n", *filled), 256), 1, 16))
    turns: Column = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        if set(paths) <= set(there):
            turns = F.when(F.col("layout") == fingerprint(paths), F.expr(mapping).cast(TURNS)).otherwise(turns)
            if "system" in there:
                turns = F.when(F.col("layout") == fingerprint((*paths, "system")),
                               F.expr(f"concat({SYSTEM}, {mapping})").cast(TURNS)).otherwise(turns)
    return records.withColumn("turns", F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))))


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from a table with a row per turn, as ``messages`` in order of ``turn``.

    Rows with equal turns are all kept, ordered by role and text; null turns come first.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("messages"))


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(turns: list[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """Formatted text, and the spans (code points) of the assistant's texts in it, on which a loss is computed."""
    parts: list[str] = []
    spans, at = [], 0
    for turn in turns:
        text = escape(turn["text"])
        head = f"{START}{escape(turn['role'])}{MIDDLE}"
        if turn["role"] == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[dict[str, str]]:
    """The turns of a formatted text."""
    turns = []
    for piece in formatted.split(START)[1:]:
        role, text = piece.removesuffix(END).split(MIDDLE)
        turns.append({"role": unescape(role), "text": unescape(text)})
    return turns


def format_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted`` text and ``loss_spans`` of its ``turns``; null turns give nulls."""
    @F.arrow_udf("struct<formatted: string, loss_spans: array<struct<start: int, end: int>>>")
    def write(turns: pa.Array) -> pa.Array:
        done = [render(t.as_py()) if t.is_valid else (None, None) for t in turns]
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], spans)],
                                          names=["formatted", "loss_spans"])

    out = records.withColumn("_out", write(F.col("turns")))
    return out.withColumns({c: F.col(f"_out.{c}") for c in ("formatted", "loss_spans")}).drop("_out")


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` and the ``loss_text`` under its spans, both read back from the text."""
    @F.arrow_udf(f"struct<turns: {TURNS}, loss_text: string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        turns, losses = [], []
        for text, at in zip(texts, spans, strict=True):
            whole = text.as_py()
            turns.append(None if whole is None else parse(whole))
            losses.append(None if whole is None else "".join(unescape(whole[s["start"]:s["end"]]) for s in at.as_py()))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(losses, pa.string())], names=["turns", "loss_text"])

    out = formatted.withColumn("_in", read(F.col("formatted"), F.col("loss_spans")))
    return out.withColumns({c: F.col(f"_in.{c}") for c in ("turns", "loss_text")}).drop("_in")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format a table of turns and read it back: per conversation the number and digest of its turns and loss text."""
    written = format_turns(canonical_turns(gather_turns(rows))).select("conv_id", "formatted", "loss_spans")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_turns(written).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
