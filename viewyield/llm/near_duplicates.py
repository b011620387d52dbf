"""Groups of documents that share most of their word shingles.

One-permutation MinHash: a document's distinct shingle hashes are cut into
``BINS`` ranges, and the smallest of each range makes the signature. An empty
range borrows from another one, chosen by a hash of its number (optimal
densification). Bands of the signature put documents into buckets. A bucket's
members are compared with its smallest id alone, a star, so candidates grow with
the bucket and not with its square. Each candidate is confirmed on the full sets.

A star misses a link between two members that are both unlike its centre. Where
a bucket's members are still in different groups after that, those of different
groups are compared by signature, and the likely ones are confirmed as well. A task gets
one block of the members outside the largest group and one block of all members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.llm.common import connected_components, pack_text, read_table, stored
from viewyield.llm.shingling import mix, shingle_hashes

# 32 bands of four bins: a pair at similarity 0.75 shares a bucket with probability 0.999995.
BINS, BANDS, ROWS = 256, 32, 4

# Links need 100 * shared >= 75 * union.
PERCENT = 75

# Signatures of a linked pair agree in fewer bins than this with probability below 0.001.
LIKELY = 0.66

# Members of a bucket in a block, on average; a task compares two blocks.
BLOCK = 1024

SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"

# A random order of all bins for each bin: the rank of bin i for bin j is at [i, j].
_RANK = np.random.default_rng(11).permuted(np.tile(np.arange(BINS, dtype=np.int16)[:, None], BINS), axis=0)


def signature(distinct: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin, from sorted distinct hashes; empty bins take that of the first full one in their own order."""
    edges = np.searchsorted(distinct, np.arange(BINS, dtype=np.uint64) << np.uint64(56))
    ends = np.append(edges[1:], len(distinct))
    full = edges < ends
    least = distinct[np.minimum(edges, len(distinct) - 1)]
    usable, missing = np.flatnonzero(full), np.flatnonzero(~full)
    if len(missing):
        least[missing] = least[usable[_RANK[np.ix_(usable, missing)].argmin(axis=0)]]
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, signatures = [], [], [], []
        for text in batch.column(1):
            distinct = np.unique(shingle_hashes(text.as_py()))
            sizes.append(len(distinct))
            if not len(distinct):
                keys.append(None), bands.append(None), signatures.append(None)
                continue
            bins = signature(distinct)
            key = np.zeros(BANDS, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in bins[:BANDS * ROWS].reshape(BANDS, ROWS).T:
                key = mix(key + row)
            second = mix(distinct * np.uint64(0x9E3779B97F4A7C15))
            keys.append(np.array([np.bitwise_xor.reduce(distinct), second.sum(dtype=np.uint64), len(distinct)], np.uint64).tobytes())
            bands.append(key.view(np.int64))
            signatures.append((mix(bins) & np.uint64(255)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "bands", "signature"])


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        def shingles(packed: bytes) -> np.ndarray:
            return np.unique(shingle_hashes(zstandard.decompress(packed).decode("utf-8")))

        out, text, one = [], None, None
        for a, b in zip(left, right, strict=True):
            a = a.as_py()
            if a != text:
                text, one = a, shingles(a)
            two = shingles(b.as_py())
            if min(len(one), len(two)) * 100 < PERCENT * max(len(one), len(two)):
                out.append(False)
                continue
            shared = len(one) + len(two) - len(np.unique(np.concatenate([one, two])))
            out.append(100 * shared >= PERCENT * (len(one) + len(two) - shared))
        return pa.array(out, pa.bool_())

    # Texts move compressed: a task holds many pairs of them at a time.
    texts = docs.select("doc_id", pack_text("text").alias("text"))
    return (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
            .where(linked(F.col("a_text"), F.col("b_text"))).select("a", "b"))


def _across_groups(blocks: pa.Table) -> pa.Table:
    """Pairs from different groups whose signatures agree in enough bins, between two blocks of a bucket.

    Rows that are ``outside`` the largest group are compared with the others.
    """
    ids, groups = blocks.column("doc_id").to_numpy(), blocks.column("component_id").to_numpy()
    signs = np.frombuffer(b"".join(blocks.column("signature").to_pylist()), np.uint8).reshape(-1, BINS)
    bands = np.stack(blocks.column("bands").to_numpy())
    band, largest = blocks.column("band")[0].as_py(), blocks.column("largest")[0].as_py()
    outside = blocks.column("outside").to_numpy()
    part = np.flatnonzero(~outside)
    found = []
    for i in np.flatnonzero(outside):
        # Two members outside the largest group meet twice; the one with the larger id takes the pair.
        near = part[(groups[part] != groups[i]) & ((groups[part] == largest) | (ids[part] < ids[i]))]
        near = near[(signs[near] == signs[i]).mean(axis=1) >= LIKELY]
        # A pair that shares several buckets is taken from the first.
        near = near[~(bands[near][:, :band] == bands[i][:band]).any(axis=1)]
        found += [(min(ids[i], j), max(ids[i], j)) for j in ids[near]]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _in_blocks(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, once for each pair of blocks that they belong to."""
    sizes = (placed.groupBy("band", "bucket", "component_id").count().groupBy("band", "bucket")
             .agg(F.max(F.struct("count", "component_id")).alias("top"), F.sum("count").alias("n"))
             .where("top.count < n")
             .select("band", "bucket", F.col("top.component_id").alias("largest"),
                     F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil((F.col("n") - F.col("top.count")) / BLOCK).alias("outer_blocks")))
    own = F.xxhash64("doc_id")

    def places(outside: bool, count: str, others: str) -> F.Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(others) - 1), lambda other: F.struct(
            F.lit(outside).alias("outside"), (other if outside else F.pmod(own, count)).alias("block"),
            (F.pmod(own, count) if outside else other).alias("outer_block")))

    inside, outside = places(False, "blocks", "outer_blocks"), places(True, "outer_blocks", "blocks")
    return (placed.join(sizes, ["band", "bucket"]).join(sketches.select("doc_id", "signature", "bands"), "doc_id")
            .withColumn("place", F.explode(F.when(F.col("component_id") == F.col("largest"), inside)
                                           .otherwise(F.concat(inside, outside))))
            .select("band", "bucket", "doc_id", "component_id", "largest", "signature", "bands", "place.*"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by chains of near-equal texts.

    Returns ``doc_id, n_shingles, component_id, kept``. Words are what stands
    between ASCII white space, A to Z in lower case; a text of fewer than five
    words is one shingle. ``component_id`` is the smallest id of the group, and
    the row with that id is kept. Null texts and texts without words are linked
    with nothing, and are kept. Rows without an id form no group and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketch, SKETCH), "sketches")
    named = sketches.where("doc_id is not null and n_shingles > 0")
    # Equal sets are one node of the graph: their smallest id.
    nodes = named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    members = named.join(nodes.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.posexplode("bands").alias("band", "bucket"))
    members = stored(members, "buckets")
    shared = members.groupBy("band", "bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")) \
        .where("a < last").drop("last")
    stars = (members.join(shared, ["band", "bucket"]).where("doc_id > a")
             .select("a", F.col("doc_id").alias("b")).distinct())
    links = stored(_confirmed(stars, docs), "links")
    groups = connected_components(links)
    # Buckets whose members are not yet all in one group.
    placed = (members.join(shared, ["band", "bucket"]).join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("band", "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")))
    more = _in_blocks(placed, sketches).groupBy("band", "bucket", "block", "outer_block").applyInArrow(
        _across_groups, "a long, b long")
    links = links.unionByName(_confirmed(more, docs))
    groups = connected_components(links)
    return (sketches.join(nodes.withColumnRenamed("doc_id", "node"), "set_key", "left")
            .join(groups.withColumnRenamed("id", "node"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) | F.col("doc_id").isNull()))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"))
