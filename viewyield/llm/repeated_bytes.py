"""Removes exact byte strings that an earlier document has already.

Neighbouring start positions are represented by the smallest hash of ``PART`` bytes
inside their string of ``LENGTH`` bytes, so one row stands for many positions, and
equal strings always share it. Spark sorts the rows by that hash. Positions
whose hash is unique are done. Where all rows of a hash also agree in the text around
it, the smallest document settles them at once. Only the starts of the others are
compared one by one, by a hash of their whole string.

Rows move in blocks: many rows of one range of hashes, compressed column by column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.llm.common import pack_text, read_table, stored, unpack_text
from viewyield.llm.shingling import SubstringHashes

LENGTH = 50
PART = 25

# Rows with equal low bits of their hash move in one block.
BLOCK_BITS = 11

# Rows that are put into blocks at a time.
HELD_ROWS = 100_000

RUN = np.dtype([("rank", "<i8"), ("around", "<i8"), ("doc_id", "<i8"), ("first", "<i4"), ("last", "<i4")])

# Bits kept in a block, besides those that all of its rows share. Ranks that are taken for equal only leave
# their rows open; the text around them decides, and needs more bits.
RANK_BITS, AROUND_BITS = 32, 56


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row, from minima over powers of two."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def position_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of start positions with one smallest rank: rank, hash of the text they cover, first and last start."""
    if len(data) < LENGTH:
        empty = np.zeros(0, np.int64)
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty
    hashes = SubstringHashes(data)
    least = _least_in_window(hashes.of_length(PART), LENGTH - PART + 1)
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate([[0], cuts])
    last = np.concatenate([cuts, [len(least)]]) - 1
    return least[first], hashes.of(first, last + LENGTH), first, last


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & np.uint64((1 << bits) - 1)


def _blocks(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows of rank, around, doc_id, first and last, packed by the low bits of their rank."""
    rank, around, doc_id, first, last = (np.concatenate(part) for part in zip(*held, strict=True))
    block = _low_bits(rank, BLOCK_BITS).astype(np.int32)
    order = np.argsort(block, kind="stable")
    block, doc_id = block[order], doc_id[order]
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    rows = np.empty(len(order), RUN)
    rows["rank"], rows["around"] = (rank[order] >> np.uint64(BLOCK_BITS)).view(np.int64), around[order].view(np.int64)
    rows["doc_id"] = np.diff(doc_id, prepend=0)  # in a block, each id but the first is the step from the one before
    rows["doc_id"][starts] = doc_id[starts]
    rows["first"], rows["last"] = first[order], (last - first)[order]
    columns = rows.view(np.uint8).reshape(-1, RUN.itemsize)
    pack = zstandard.ZstdCompressor(level=1).compress
    packed = [pack(columns[a:b].T.tobytes()) for a, b in zip(starts, [*starts[1:], len(rows)], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(block[starts]), pa.array(packed, pa.binary())], names=["block", "packed"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the blocks of ``_blocks``."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        held, size = [], 0
        for block, packed in zip(batch.column(0).to_numpy(), batch.column(1), strict=True):
            columns = np.frombuffer(unpack(packed.as_buffer()), np.uint8).reshape(RUN.itemsize, -1)
            rows = np.array(columns.T, order="C").view(RUN).reshape(-1)
            rows["rank"] = rows["rank"] << BLOCK_BITS | block
            rows["doc_id"] = np.cumsum(rows["doc_id"])
            held.append(rows)
            size += len(rows)
            if size > 100_000:
                yield _table(np.concatenate(held))
                held, size = [], 0
        if size:
            yield _table(np.concatenate(held))


def _table(rows: np.ndarray) -> pa.RecordBatch:
    spans = rows["first"].astype(np.int64) << 32 | rows["first"] + rows["last"]
    columns = [np.ascontiguousarray(rows[name]) for name in ("rank", "around", "doc_id")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, spans)], names=["rank", "around", "doc_id", "span"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held, size = [], 0
        for doc_id, text in zip(batch.column(0).to_numpy(), batch.column(1), strict=True):
            rank, around, first, last = position_runs(text.as_py().encode("utf-8"))
            held.append((_low_bits(rank, BLOCK_BITS + RANK_BITS), _low_bits(around, AROUND_BITS), np.full(len(rank), doc_id), first, last))
            size += len(rank)
            if size > HELD_ROWS:
                yield _blocks(held)
                held, size = [], 0
        if size:
            yield _blocks(held)


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every start in the open runs of each text, with the hash of its whole string as rank."""
    for batch in batches:
        held, size = [], 0
        for doc_id, text, runs in zip(batch.column(0).to_numpy(), batch.column(1), batch.column(2), strict=True):
            hashes = SubstringHashes(zstandard.decompress(text.as_buffer()))
            first, last = _spans(runs)
            count = last - first + 1
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            held.append((hashes.of(at, at + LENGTH), np.zeros(len(at), np.uint64), np.full(len(at), doc_id), at, at))
            size += len(at)
            if size > HELD_ROWS:
                yield _blocks(held)
                held, size = [], 0
        if size:
            yield _blocks(held)


def _spans(packed: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """First and last starts of a list of spans, each held in one number."""
    spans = packed.values.to_numpy()
    return spans >> 32, spans & 0xFFFFFFFF


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by rank, text around and document: those that an earlier document has, and the open ones.

    A row is open if its rank also stands in another text. Until such a text comes, the rows of
    the first document wait; nothing else is held.
    """
    waiting = [np.zeros(0, np.int64) for _ in range(4)]
    several = False  # whether the waiting rows' rank had several texts; then one row waits, and it is done already
    for batch in batches:
        rank, around, doc_id, span = (np.concatenate([w, c.to_numpy()]) for w, c in zip(waiting, batch.columns, strict=True))
        if not len(rank):
            continue
        done = np.zeros(len(rank), bool)
        done[:len(waiting[0])] = several
        new_rank = np.concatenate([[True], rank[1:] != rank[:-1]])
        new_text = new_rank | np.concatenate([[True], around[1:] != around[:-1]])
        repeated = doc_id > doc_id[np.flatnonzero(new_text)[np.cumsum(new_text) - 1]]
        ranks = np.cumsum(new_rank) - 1
        texts = np.bincount(ranks, new_text)
        texts[0] += several
        last = ranks == ranks[-1]
        open_rows = ~repeated & (texts[ranks] > 1)
        several = bool(texts[-1] > 1)
        out = (repeated | open_rows) & ~done
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[out]), pa.array(span[out]), pa.array(repeated[out])],
                                         names=["doc_id", "span", "repeated"])
        # The first row of the last text tells later ones whether they are repeated.
        keep = np.flatnonzero(new_text)[-1:] if several else np.flatnonzero(last & ~repeated)
        waiting = [column[keep] for column in (rank, around, doc_id, span)]


def _settled(blocks: DataFrame, name: str) -> DataFrame:
    """``doc_id, span, repeated``: runs that an earlier document has, and those that their rank leaves open."""
    # The blocks are taken apart after the shuffle, which brings equal ranks together.
    rows = blocks.repartition("block").mapInArrow(_rows, "rank long, around long, doc_id long, span long")
    return stored(rows.sortWithinPartitions("rank", "around", "doc_id")
                  .mapInArrow(_settle, "doc_id long, span long, repeated boolean"), name)


def repeated_positions(docs: DataFrame) -> DataFrame:
    """``doc_id, span``: start positions whose string also starts in a document with a smaller id.

    A span holds the first start in its upper and the last one in its lower 32 bits.
    Positions count the UTF-8 bytes of ``text``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    block = "block int, packed binary"
    runs = _settled(docs.mapInArrow(_runs, block), "text-runs")
    open_runs = runs.where("not repeated").groupBy("doc_id").agg(F.collect_list("span").alias("runs"))
    starts = _settled(docs.select("doc_id", pack_text("text").alias("packed")).join(open_runs, "doc_id")
                      .select("doc_id", "packed", "runs").mapInArrow(_starts, block), "text-starts")
    return runs.unionByName(starts).where("repeated").select("doc_id", "span")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``removed`` byte spans and the ``kept_bytes`` of its ``text``.

    Every byte covered by a string of ``LENGTH`` bytes that also starts in a
    document with a smaller ``doc_id`` goes; strings are judged on the input.
    Strings don't reach from one document into the next. A null text is empty,
    and a row without an id keeps its text. Rows with one id are one document's
    versions: none is earlier than the other.
    """
    spans = repeated_positions(docs).groupBy("doc_id").agg(F.collect_list("span").alias("_starts"))

    @F.arrow_udf("struct<removed: array<struct<start: int, end: int>>, kept_bytes: binary>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        spans, kept = [], []
        for text, own in zip(texts, starts, strict=True):
            data = zstandard.decompress(text.as_buffer()) if text.is_valid else b""
            steps = np.zeros(len(data) + 1, np.int32)
            if own.is_valid and data:
                first, last = _spans(own)
                np.add.at(steps, first, 1)
                np.add.at(steps, np.minimum(last + LENGTH, len(data)), -1)
            gone = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
            edges = np.flatnonzero(gone[1:] != gone[:-1])
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)])
            kept.append(np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(spans, kind), pa.array(kept, pa.binary())], names=["removed", "kept_bytes"])

    # Texts move compressed; a caller that doesn't use the text column again doesn't pay for it.
    out = (docs.withColumn("text", pack_text("text")).join(spans, "doc_id", "left")
           .withColumn("_cut", cut(F.col("text"), F.col("_starts"))).withColumn("text", unpack_text("text")))
    return out.withColumns({c: F.col(f"_cut.{c}") for c in ("removed", "kept_bytes")}).drop("_cut", "_starts")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What of every document is left without the strings of earlier ones, as counts and a digest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    cut = remove_repeated(read_table(spark, sf_dir, "documents").select("doc_id", "text", n_bytes.alias("n_bytes")))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
