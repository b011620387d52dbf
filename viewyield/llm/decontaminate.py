"""Benchmark items that occur inside training documents.

A containment search with MinHash: an item's signature is the set of its
smallest shingle hashes. Items are partitioned by size, and the signature grows
with the size just so far that no document with the required share of the item's
shingles can miss all of it. Documents, however long, are looked up by all of
their shingles; every hit is verified by the exact share of the item's shingles
in the document. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.llm.common import read_table

SHINGLE = 5
CONTAINMENT = 0.75

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words between ASCII white space, A to Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def with_words(rows: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` and the ``words`` of ``text``.

    The generator makes Spark split a text once; as a plain column the split would
    be repeated for each shingle.
    """
    return rows.select(*kept, F.explode(F.array(words(F.col("text")))).alias("words"))


def _starts(found: Column) -> Column:
    """Where shingles start, from 1; fewer words than a shingle make one of all."""
    return F.when(F.size(found) > 0, F.sequence(F.lit(1), F.greatest(F.size(found) - SHINGLE + 1, F.lit(1)))
                  ).otherwise(F.array().cast("array<int>"))


def shingles(found: Column) -> Column:
    """The distinct shingles of an array of words, as text."""
    return F.array_distinct(F.transform(_starts(found), lambda i: F.array_join(F.slice(found, i, SHINGLE), " ")))


def shingle_hashes(found: Column) -> Column:
    """A hash of each shingle, in order, repeats included."""
    return F.transform(_starts(found), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(-1, SHINGLE - 1)]))


def item_signatures(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id, shingle_hash``: the smallest hashes of each item, as many as its size partition needs.

    Of an item with n shingles, a document may lack the share 1 - containment. A
    signature of one more than that always has a hash in the document.
    """
    hashed = items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("words")))).alias("hashes"))
    # All items between two powers of two get the signature that the largest of them needs.
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    needed = (F.floor(largest * (1 - containment)) + 1).cast("int")
    return hashed.where(F.size("hashes") > 0).select("item_id", F.explode(F.slice("hashes", F.lit(1), needed)).alias("shingle_hash"))


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs ``doc_id, item_id, containment`` where a document holds enough of an item's shingles.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Null and
    empty texts are in no pair. Items shorter than a shingle are found where the
    document consists of exactly their words. Rows with equal ids are looked at
    one by one, and the largest share counts. ``items`` is broadcast: a benchmark
    keeps its size however many documents there are.
    """
    items = with_words(items, "item_id")
    exact = items.select("item_id", shingle_hashes(F.col("words")).alias("item_hashes"), shingles(F.col("words")).alias("item_shingles"))
    # As in with_words, the generator makes Spark hash a text once.
    hashed = with_words(docs.where(F.col("doc_id").isNotNull()), "doc_id").select(
        "doc_id", "words", F.explode(F.array(F.array_distinct(shingle_hashes(F.col("words"))))).alias("doc_hashes"))
    # The items go to the documents, so a document is verified where it is read and its text is never shuffled.
    hits = (hashed.select("*", F.explode("doc_hashes").alias("shingle_hash"))
            .join(F.broadcast(item_signatures(items, containment)), "shingle_hash")
            .join(F.broadcast(exact), "item_id"))
    # Several hashes of a signature can hit; the smallest one that both have stands for the pair.
    candidates = hits.where(F.col("shingle_hash") == F.array_min(F.array_intersect("item_hashes", "doc_hashes")))
    share = F.size(F.array_intersect("item_shingles", shingles(F.col("words")))) / F.size("item_shingles")
    return (candidates.select("doc_id", "item_id", share.alias("containment"))
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
            .where(F.col("containment") >= containment))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds to at least three quarters."""
    return find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
