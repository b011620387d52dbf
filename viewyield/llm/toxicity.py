"""A toxicity classifier that doesn't hold mentions of a group against a text.

Texts are scored by a logistic model over words and their beginnings, which also
catch inflected and compound words. Each feature counts by the square root of its
share of the text's words, so that length alone changes nothing. Most weights are
exactly zero (an L1 penalty), and only words with weights cost time when scoring.

Where labels were given more often to texts that mention a group, a plain model
learns to distrust the mention. Here the identity terms of every labelled text
are also swapped for others, and the training penalises the difference between
the scores of the text and its swapped version. What the label says must then be
explained by the other words.

How sure the model may be is settled on texts that it didn't learn from: each of
``FOLDS`` parts of the sample is scored by a model of the others, and a line is
fitted through these scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.llm.common import read_table
from viewyield.llm.shingling import letters, mix, span_hashes

SLOTS = 1 << 18
PREFIXES = range(3, 9)

# Characters handled at a time, to bound a worker's memory.
PIECE = 1 << 20

# Labelled texts that a model is fitted on, about half of them toxic if there are as many. Bounds what the driver holds.
SAMPLE = 4000

# Texts in which a feature must occur before it can get a weight.
SEEN = 3

L1, SWAP_PENALTY = 1e-4, 10.0
PASSES, STEP = 100, 0.7
FOLDS = 4

# Terms for groups of people; a term may be swapped for any other of its line.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic", "protestant"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics", "protestants"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("man", "woman"), ("men", "women"), ("male", "female"), ("boy", "girl"),
    ("immigrant", "refugee", "foreigner", "citizen"), ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic"), ("young", "old", "elderly"),
)


def _slots(text: str) -> tuple[np.ndarray, int]:
    """The slots of all words of a text and of their beginnings, repeats included, and the number of words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    edges = np.flatnonzero(np.diff(letters()[codes], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    # A space after a whole word tells it from the beginning of a longer one.
    starts, ends, marks = [start], [end], [np.full(len(start), 32, np.uint64)]
    for n in PREFIXES:
        longer = start[end - start > n]
        starts.append(longer), ends.append(longer + n), marks.append(np.zeros(len(longer), np.uint64))
    hashes = span_hashes(codes.astype(np.uint64), np.concatenate(starts), np.concatenate(ends))
    return (mix(hashes + np.concatenate(marks)) % np.uint64(SLOTS)).astype(np.int64), len(start)


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces of about ``PIECE`` characters that end after a word."""
    at = 0
    while at < len(text):
        to = at + PIECE
        while to < len(text) and text[to].isalpha():
            to += 1
        yield text[at:to]
        at = to


def features(text: str | None, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's features; only those that are true in ``wanted``, if given."""
    found, total = [np.zeros(0, np.int64)], 0
    counts = np.zeros(0, np.int64)
    for piece in _pieces(text or ""):
        slots, words = _slots(piece)
        slots, more = np.unique(slots if wanted is None else slots[wanted[slots]], return_counts=True)
        found.append(slots)
        counts = np.concatenate([counts, more])
        total += words
    slots, place = np.unique(np.concatenate(found), return_inverse=True)
    return slots, np.sqrt(np.bincount(place, counts, len(slots)) / max(total, 1))


@lru_cache(maxsize=1)
def _terms() -> tuple[re.Pattern[str], dict[str, str]]:
    after = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
    return re.compile(rf"\b(?:{'|'.join(after)})\b", re.I), after


def swapped(text: str) -> str:
    """The text with every identity term replaced by the next of its line."""
    pattern, after = _terms()
    return pattern.sub(lambda term: after[term[0].lower()], text)


@dataclass(frozen=True)
class ToxicityModel:
    """Slots with a weight, their weights, and the constant."""

    slots: np.ndarray
    weights: np.ndarray
    constant: float


@dataclass(frozen=True)
class _Rows:
    """Sparse rows: the row, slot and value of each entry, and the number of rows."""

    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.slot], self.count)

    def gradient(self, errors: np.ndarray, slots: int) -> np.ndarray:
        return np.bincount(self.slot, self.value * errors[self.row], slots)

    def only(self, rows: np.ndarray, slots: np.ndarray) -> _Rows:
        """The entries of some rows in some slots, which are numbered anew."""
        kept = rows[self.row] & slots[self.slot]
        return _Rows(self.row[kept], (np.cumsum(slots) - 1)[self.slot[kept]], self.value[kept], self.count)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(texts: _Rows, swaps: _Rows, toxic: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant from the ``used`` rows; each class counts as much as the other.

    ``swaps`` holds what swapping changes in the features of each text; its
    product with the weights is the change of the score.
    """
    often = np.bincount(texts.slot[used[texts.row]], minlength=SLOTS) >= SEEN
    texts, swaps = texts.only(used, often), swaps.only(used, often)
    share = np.where(toxic, 0.5 / max((toxic & used).sum(), 1), 0.5 / max((~toxic & used).sum(), 1)) * used
    with_swaps = max(len(np.unique(swaps.row)), 1)
    n = int(often.sum())
    weights, constant = np.zeros(n), 0.0
    size, constant_size = np.full(n, 1e-6), 1e-6
    for _ in range(PASSES):
        errors = (_sigmoid(texts.times(weights) + constant) - toxic) * share
        slope = texts.gradient(errors, n) + swaps.gradient(SWAP_PENALTY * swaps.times(weights) / with_swaps, n)
        size += slope * slope
        constant_size += errors.sum() ** 2
        step = STEP / np.sqrt(size)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * L1, 0)
        constant -= STEP * errors.sum() / np.sqrt(constant_size)
    out = np.zeros(SLOTS)
    out[often] = weights
    return out, constant


def _line(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Factor and constant that make scores of unseen texts fit their labels, by Newton's method."""
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    # Labels slightly inside 0 and 1 keep the line finite where the scores separate the classes.
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ line)
        line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (line - [1, 0]))
    return max(float(line[0]), 1e-3), float(line[1])


def _vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple[bool, bytes, bytes, bytes, bytes]] = []
        for toxic, text in zip(*batch.columns, strict=True):
            text = text.as_py() or ""
            slots, values = features(text)
            other = swapped(text)
            change, by = np.zeros(0, np.int64), np.zeros(0)
            if other != text:
                new_slots, new_values = features(other)
                change, place = np.unique(np.concatenate([slots, new_slots]), return_inverse=True)
                by = np.bincount(place, np.concatenate([-values, new_values]))
                change, by = change[by != 0], by[by != 0]
            out.append((toxic.as_py(), *(a.astype(kind).tobytes() for a, kind in (
                (slots, np.int32), (values, np.float32), (change, np.int32), (by, np.float32)))))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)],
                                             names=["toxic", "slots", "shares", "changed", "changes"])


def _rows(slots: list[bytes], values: list[bytes]) -> _Rows:
    size = [len(s) // 4 for s in slots]
    return _Rows(np.repeat(np.arange(len(slots)), size), np.frombuffer(b"".join(slots), np.int32),
                 np.frombuffer(b"".join(values), np.float32), len(slots))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the ``text`` of ``docs`` and from ``toxic`` (0 or 1) in ``labels``, joined by ``doc_id``.

    About ``sample`` whole texts are used, chosen by a hash of ``doc_id``: at most
    half of them from each class, all of a smaller class. Rows with a null label
    teach nothing. Without labels of both classes, every text gets the score 0, or
    1 if all labels are 1.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean").alias("toxic")).where("toxic is not null")
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if True in counts else -30.0)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("toxic"), min(1.0, sample / 2 / counts[True])).otherwise(min(1.0, sample / 2 / counts[False]))
    # The chosen labels are few by construction, so they go to the texts and no other text moves.
    rows = docs.select("doc_id", "text").join(F.broadcast(labels.where(place < share)), "doc_id").select("toxic", "text").mapInArrow(
        _vectorise, "toxic boolean, slots binary, shares binary, changed binary, changes binary").collect()
    rows.sort(key=lambda r: (r["toxic"], bytes(r["slots"]), bytes(r["shares"])))
    toxic = np.array([r["toxic"] for r in rows], bool)
    texts = _rows([r["slots"] for r in rows], [r["shares"] for r in rows])
    swaps = _rows([r["changed"] for r in rows], [r["changes"] for r in rows])
    fold = np.array([crc32(r["slots"]) % FOLDS for r in rows])
    scores = np.zeros(len(rows))
    for part in (fold == k for k in range(FOLDS)):
        weights, constant = _train(texts, swaps, toxic, ~part)
        scores[part] = (texts.times(weights) + constant)[part]
    factor, moved = _line(scores, toxic)
    weights, constant = _train(texts, swaps, toxic, np.ones(len(rows), bool))
    slots = np.flatnonzero(weights)
    return ToxicityModel(slots, weights[slots] * factor, constant * factor + moved)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for their whole ``text``; null is an empty text, and an old ``score`` is replaced."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(SLOTS)
        weights[model.slots] = model.weights
        wanted = weights != 0
        out = np.full(len(texts), model.constant)
        for i, text in enumerate(texts):
            slots, values = features(text.as_py(), wanted)
            out[i] += values @ weights[slots]
        return pa.array(_sigmoid(out))

    return docs.withColumn("score", score(F.col("text")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))
