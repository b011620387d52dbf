"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of ``tables`` hash tables cuts space by ``hashes`` random projections into
buckets of ``width``. A query visits its own bucket and then the neighbouring
buckets in order of their estimated chance to hold a near vector (the squared
distance of its projections to the crossed bucket borders). The candidates of
all visited buckets are reranked by exact cosine.

Buckets are cut into blocks of at most ``BLOCK`` vectors and queries, so a
bucket with many equal vectors is spread over tasks, and only each block's best
candidates of a query leave it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewyield.llm.common import read_table, stored

# Vectors and queries one task compares at a time: the score block is at most 128 MB.
BLOCK = 4096

SCORES = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class HashTables:
    """Index settings. More tables and probes find more neighbours and visit more rows."""

    tables: int = 4
    hashes: int = 4
    width: float = 2.0
    probes: int = 12
    seed: int = 7

    def projections(self, dim: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([self.seed, dim])
        n = self.tables * self.hashes
        return rng.standard_normal((dim, n)), rng.uniform(0, self.width, n)


def _bucket(cells: np.ndarray, table: int, dim: int) -> np.ndarray:
    """One long per row of integer cells; a rare clash only merges two buckets."""
    out = np.full(cells.shape[:-1], table * 1_000_003 + dim, np.uint64)
    with np.errstate(over="ignore"):
        for j in range(cells.shape[-1]):
            out = (out ^ (cells[..., j].astype(np.int64).astype(np.uint64))) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _matrix(vectors: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _hasher(index: HashTables, is_query: bool):
    """Rows (id, vec) to rows (bucket, is_query, id, vec): one per table, or per table and probe."""
    moves = np.array(list(itertools.product((-1, 0, 1), repeat=index.hashes)))
    probes = min(index.probes, len(moves)) if is_query else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column(1).value_lengths())
            for dim in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == dim)))
                x = _matrix(rows.column(1), dim).astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                a, b = index.projections(int(dim))
                at = (x @ a + b) / index.width
                cells = np.floor(at)
                for t in range(index.tables):
                    own = slice(t * index.hashes, (t + 1) * index.hashes)
                    cell, low = cells[:, own], (at - cells)[:, own]
                    if is_query:
                        # Cost of a move: squared distance to each border that it crosses.
                        cost = (low ** 2) @ (moves == -1).T + ((1 - low) ** 2) @ (moves == 1).T
                        best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
                        cell = cell[:, None, :] + moves[best]
                    else:
                        cell = cell[:, None, :]
                    keys = _bucket(cell, t, int(dim)).reshape(-1)
                    again = rows.take(pa.array(np.repeat(np.arange(len(x)), probes)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(np.full(len(keys), is_query)), again.column(0), again.column(1)],
                        names=["bucket", "is_query", "id", "vec"])

    return run


def _best_of_block(k: int):
    """The ``k`` nearest vectors of a block for each query in it, by exact cosine."""

    def run(block: pa.Table) -> pa.Table:
        is_query = np.asarray(block.column("is_query").to_numpy())
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if is_query.any() and not is_query.all():
            sizes = np.asarray(block.column("vec").combine_chunks().value_lengths())
            dim = int(sizes[0])
            ids = block.column("id").to_numpy()
            x = _matrix(block.column("vec"), dim).astype(np.float64)
            norms = np.sqrt((x * x).sum(axis=1))
            q, v = np.flatnonzero(is_query), np.flatnonzero(~is_query)
            rough = (x[q] / norms[q, None]) @ (x[v] / norms[v, None]).T
            rough[ids[q][:, None] == ids[v][None, :]] = -np.inf
            for i, row in zip(q, rough, strict=True):
                # Products of a block round differently from pair to pair; ties are settled on exact sums.
                cut = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
                near = v[(row >= cut - 1e-9) & (row > -np.inf)]
                score = (x[near] * x[i]).sum(axis=1) / (norms[near] * norms[i])
                order = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(order), ids[i]), ids[near][order], score[order]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return run


def _in_blocks(rows: DataFrame, k: int) -> DataFrame:
    """Compare queries and vectors that share a bucket, block by block."""
    blocks = rows.groupBy("bucket").agg(
        F.ceil(F.count(F.when(~F.col("is_query"), 1)) / BLOCK).cast("int").alias("v_blocks"),
        F.ceil(F.count(F.when(F.col("is_query"), 1)) / BLOCK).cast("int").alias("q_blocks"),
    ).where("v_blocks > 0 and q_blocks > 0")
    own = F.xxhash64("id")
    spread = rows.join(blocks, "bucket").select(
        "bucket", "is_query", "id", "vec",
        F.when(F.col("is_query"), F.pmod(own, "q_blocks")).otherwise(F.pmod(own, "v_blocks")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.when(F.col("is_query"), F.col("v_blocks")).otherwise(F.col("q_blocks")) - 1))
        .alias("other"))
    v_block = F.when(F.col("is_query"), F.col("other")).otherwise(F.col("own"))
    q_block = F.when(F.col("is_query"), F.col("own")).otherwise(F.col("other"))
    return (spread.select("bucket", v_block.alias("v"), q_block.alias("q"), "is_query", "id", "vec")
            .groupBy("bucket", "v", "q").applyInArrow(_best_of_block(k), SCORES))


def _top(scores: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return scores.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5,
                       index: HashTables = HashTables()) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, both with columns ``id`` and ``vec``.

    Returns ``query_id, rank, vec_id, score``: the largest cosines in double
    precision, ties to the smaller id; a vector is never its own neighbour.
    Ids that are null and vectors that are null, empty, all zero or hold null
    or non-finite components take no part. Vectors of different lengths are not
    compared. A query for which the visited buckets hold fewer than ``k``
    vectors is compared with all vectors, so it gets ``k`` neighbours whenever
    there are as many.
    """
    def usable(df: DataFrame) -> DataFrame:
        def bad(x):
            return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return df.select(F.col("id").cast("long"), F.col("vec")).where(
            "id is not null and vec is not null and size(vec) > 0").where(
            ~F.exists("vec", bad) & F.exists("vec", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    kind = vectors.schema["vec"].dataType.simpleString()
    hashed = f"bucket long, is_query boolean, id long, vec {kind}"
    rows = vectors.mapInArrow(_hasher(index, False), hashed).unionByName(
        queries.mapInArrow(_hasher(index, True), hashed))
    found = stored(_top(_in_blocks(rows, k), k), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(queries.join(full, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        flagged = vectors.withColumn("is_query", F.lit(False)).unionByName(short.withColumn("is_query", F.lit(True)))
        everywhere = flagged.select(F.size("vec").cast("long").alias("bucket"), "is_query", "id", "vec")
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(
            _top(_in_blocks(everywhere, k), k))
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other embeddings of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    return nearest_neighbours(vectors, vectors.where("id % 50 = 0"))
