"""Helpers the training-data operators share: table access, stored steps, components."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.session import shared_dir


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def new_dir(spark: SparkSession, name: str) -> str:
    """A path for one run's files below the folder every executor can reach."""
    return os.path.join(shared_dir(spark), "viewyield-llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    The written table cuts the lineage: a lost executor re-reads it instead of
    recomputing what came before.
    """
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack_text(column: str) -> Column:
    """Texts compressed for a shuffle; null stays null."""
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(text.as_buffer()) if text.is_valid else None for text in texts], pa.binary())

    return F.arrow_udf(pack, "binary")(column)


def unpack_text(column: str) -> Column:
    """The texts that ``pack_text`` compressed."""
    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array([zstandard.decompress(text.as_buffer()).decode("utf-8") if text.is_valid else None for text in packed],
                        pa.string())

    return F.arrow_udf(unpack, "string")(column)


def sorted_by_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """``df`` with all rows of a key in one partition, one after the other and in order.

    A function that reads the rows as they come needs memory for one row only,
    however many a key has.
    """
    return df.repartition(key).sortWithinPartitions(key, *order)


def joined_sha256(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and the ``sha256`` of its values, as ascending text joined by commas."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(done: list[tuple[object, str]]) -> pa.RecordBatch:
            keys, digests = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests)], names=["key", "sha256"])

        kind, last, total = None, None, None
        for batch in batches:
            kind = batch.column(0).type
            done: list[tuple[object, str]] = []
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if total is None or own != last:
                    if total is not None:
                        done.append((last, total.hexdigest()))
                    last, total = own, hashlib.sha256(text.encode())
                else:
                    total.update(b"," + text.encode())
            if done:
                yield table(done)
        if total is not None:
            yield table([(last, total.hexdigest())])

    rows = sorted_by_key(df.select(F.col(key).alias("key"), F.col(value).alias("value")), "key", "value")
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.select("key", F.col("value").cast("string").alias("value")).mapInArrow(digest, f"key {kind}, sha256 string")
            .withColumnRenamed("key", key))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node of an undirected edge table.

    ``edges`` has two long columns ``a`` and ``b``. Alternates the large-star and
    small-star steps, which keep the edge count bounded and need a number of
    passes logarithmic in the longest path. Returns ``id``, ``component_id``.
    """
    def undirected(e: DataFrame) -> DataFrame:
        return e.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.a", "e.b")

    def star(e: DataFrame, larger: bool) -> DataFrame:
        # Every node's neighbours (only the larger, or only the smaller ones) move to its smallest neighbour.
        # The smallest neighbour comes from a map-side combined minimum, so a hub's edges are never one group.
        pairs = undirected(e) if larger else e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = pairs.join(least, "a")
        if larger:
            moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b")))
        return moved.where("a <> b").distinct()

    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "edges")
    mark = None
    while True:
        current = stored(star(star(current, True), False), "edges")
        # A star forest is reached when a full pass changes nothing; count and checksum tell.
        row = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if (row["n"], row["h"]) == mark:
            break
        mark = (row["n"], row["h"])
    nodes = current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id"))
    return nodes.unionByName(current.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
