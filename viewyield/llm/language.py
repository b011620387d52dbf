"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its letter n-grams, hashed into
``DIM`` features. Every language has several centroids, found by clustering its
training vectors by cosine. A text gets the language of the most similar
centroid, and is rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewyield.llm.common import read_table
from viewyield.llm.shingling import letters

DIM = 4096

# Training texts taken per language: enough for stable centroids, and a bound on what the driver holds (16 KB each).
TRAIN_PER_LANGUAGE = 400

# Texts whose best cosine is below 1 - MAX_DISTANCE are rejected.
MAX_DISTANCE = 0.92

# Characters and texts turned into vectors at a time, to bound a worker's memory.
CHUNK, ROWS = 1 << 20, 128


def _codes(text: str) -> np.ndarray:
    """Lower-case letters of a text as code points, everything else as a space; one space at each end."""
    raw = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), np.uint32)
    return np.where(letters()[raw], raw, 32)


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed letter n-grams (two and three long, word borders included), one row per text."""
    out = np.zeros((len(texts), DIM), np.float32)
    for start in range(0, len(texts), ROWS):
        rows, held, size = [], [], 0
        group = texts[start:start + ROWS]
        for i, text in enumerate(group):
            for at in range(0, max(len(text), 1), CHUNK):  # pieces share two characters, so no n-gram is lost
                codes = _codes(text[max(0, at - 2):at + CHUNK])
                held.append(codes)
                rows.append(np.full(len(codes), i))
                size += len(codes)
                if size >= CHUNK or (i == len(group) - 1 and at + CHUNK >= len(text)):
                    out[start:start + len(group)] += _count(np.concatenate(held), np.concatenate(rows), len(group))
                    rows, held, size = [], [], 0
        if held:
            out[start:start + len(group)] += _count(np.concatenate(held), np.concatenate(rows), len(group))
    return out


def _count(codes: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    codes = codes.astype(np.uint32)
    letter = codes != 32
    total = np.zeros(n * DIM)
    pair = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA77)
    triple = pair[:-1] * np.uint32(0xC2B2AE3D) ^ codes[2:] * np.uint32(0x27D4EB2F)
    for hashed, kept in ((pair, letter[:-1] | letter[1:]), (triple, letter[1:-1])):
        same = row[:len(hashed)] == row[len(row) - len(hashed):]
        kept = kept & same
        slot = (hashed[kept] * np.uint32(0x165667B1)) >> np.uint32(20)
        total += np.bincount(row[:len(hashed)][kept] * DIM + slot, minlength=n * DIM)
    return total.reshape(n, DIM)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights and the centroids with the language of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors that are far from those chosen before."""
    chosen = [0]
    while len(chosen) < min(k, len(x)):
        chosen.append(int(np.argmin((x @ x[chosen].T).max(axis=1))))
    centres = x[chosen]
    for _ in range(rounds):
        own = np.argmax(x @ centres.T, axis=1)
        centres = _unit(np.stack([x[own == c].sum(axis=0) if (own == c).any() else centres[c]
                                  for c in range(len(centres))]))
    return centres


def _vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            counts = ngram_counts([t.as_py() or "" for t in part.column(0)])
            yield pa.RecordBatch.from_arrays(
                [part.column(1), pa.array([c.tobytes() for c in counts], pa.binary())], names=["lang", "counts"])


def fit_languages(docs: DataFrame, centroids: int = 3, per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of ``docs``.

    Takes up to ``per_language`` whole texts of each language, chosen by a hash
    of the text; rows with a null text or language, or without letters, teach
    nothing. When nothing is left to learn from, the model gives every text
    ``und`` with score 0 and rejects it.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (docs.select("text", F.col("lang").cast("string").alias("lang")).where("lang is not null")
              .where(F.col("text").rlike(r"\p{L}"))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language))
    rows = sample.select("text", "lang").mapInArrow(_vectorise, "lang string, counts binary").collect()
    if not rows:
        return LanguageModel(np.ones(DIM, np.float32), np.zeros((1, DIM), np.float32), ("und",))
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.stack([np.frombuffer(r["counts"], np.float32) for r in rows])
    labels = np.array([r["lang"] for r in rows])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    x = _unit(np.log1p(counts) * idf)
    centres, languages = [], []
    for lang in np.unique(labels):
        own = _cluster(x[labels == lang], centroids)
        centres.append(own)
        languages += [str(lang)] * len(own)
    return LanguageModel(idf.astype(np.float32), np.concatenate(centres).astype(np.float32), tuple(languages))


def identify(docs: DataFrame, model: LanguageModel, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text that is null or has no letters gets ``und``, score 0 and is rejected.
    Columns of ``docs`` that have these names are replaced.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        names = np.array([*model.languages, "und"], object)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for at in range(0, len(texts), ROWS):
            counts = ngram_counts([t.as_py() or "" for t in texts.slice(at, ROWS)])
            likeness = model.vectors(counts) @ model.centroids.T
            some = counts.any(axis=1)
            best[at:at + ROWS] = np.where(some, likeness.argmax(axis=1), -1)
            score[at:at + ROWS] = np.where(some, np.clip(likeness.max(axis=1), 0, 1), 0)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(score), pa.array((best < 0) | (score < 1 - max_distance))],
            names=["lang_pred", "score", "rejected"])

    found = docs.withColumn("_found", predict(F.col("text")))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("lang_pred", "score", "rejected")}).drop("_found")


def held_out() -> F.Column:
    """True for the third of the documents that a model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
