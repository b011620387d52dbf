"""The duplicate operators against brute force on small made-up texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewyield.llm import near_duplicates, shingling
from viewyield.llm.common import connected_components, pack_text, unpack_text
from viewyield.llm.near_duplicates import BANDS, ROWS, group_near_duplicates, signature
from viewyield.llm.repeated_bytes import LENGTH, _runs, _settle, remove_repeated

SCHEMA = "doc_id long, text string, source string, component_id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, edited copies in chains, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(900)]
    out = []
    for _ in range(40):
        out.append([rng.choice(vocabulary) for _ in range(rng.randint(1, 260))])
    for _ in range(60):
        copy = list(rng.choice(out))
        for _ in range(rng.randint(0, 1 + len(copy) // 40)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        out.append(copy)
    shared = [rng.choice(vocabulary) for _ in range(70)]
    for i in (3, 11, 50, 70):
        out[i][5:5] = shared
    rng.shuffle(out)
    lines = [" ".join(words) for words in out]
    return [*lines, lines[0], lines[0], lines[1].upper(), None, "", " \t\n", "one", "ONE", "a b c d", "x " * 400, "x " * 300, "é" * 80, "é" * 80]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s", "taken") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(docs, texts):
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if shared and 100 * shared >= 75 * len(one | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = {r.doc_id: r for r in group_near_duplicates(docs).collect()}
    assert len(found) == len(texts)
    for i, one in enumerate(sets):
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(one), root(i), root(i) == i), i


def test_very_short_texts_share_a_band():
    """Sets of three and four shingles with three in common are linked."""
    rng = np.random.default_rng(6)
    for _ in range(1000):
        four = rng.integers(0, 1 << 64, 4, np.uint64)
        one, two = (signature(np.sort(x))[:BANDS * ROWS].reshape(BANDS, ROWS) for x in (four, four[:3]))
        assert (one == two).all(axis=1).any()


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Every member outside the largest group meets every member once, and no task holds the whole bucket."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    placed = spark.range(200).selectExpr("0 band", "7L bucket", "id doc_id", "if(id < 150, 0L, id) component_id")
    sketches = spark.range(200).selectExpr("id doc_id", "cast('s' as binary) signature", "array(id) bands")
    rows = near_duplicates._in_blocks(placed, sketches).groupBy("block", "outer_block").agg(
        F.collect_list(F.when(F.col("outside"), F.col("doc_id"))).alias("outer"),
        F.collect_list(F.when(~F.col("outside"), F.col("doc_id"))).alias("inner")).collect()
    met = [(a, b) for r in rows for a in r.outer for b in r.inner]
    assert sorted(met) == [(a, b) for a in range(150, 200) for b in range(200)]
    assert max(len(r.outer) + len(r.inner) for r in rows) < 100


def test_repeated_bytes_equal_brute_force(docs, texts):
    seen: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for at in range(len(data) - LENGTH + 1):
            seen.setdefault(data[at:at + LENGTH], i)
    found = {r.doc_id: r for r in remove_repeated(docs).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - LENGTH + 1):
            if seen[data[at:at + LENGTH]] < i:
                gone[at:at + LENGTH] = True
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert hashlib.sha256(found[i].kept_bytes).digest() == hashlib.sha256(kept).digest(), i
        assert sum(s.end - s.start for s in found[i].removed) == gone.sum()
        assert found[i].component_id == "taken"


def test_pairs_of_texts_move_compressed(spark):
    texts = [(1, "many equal words " * 500), (2, "many equal words " * 500), (3, ""), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    packed = docs.select("doc_id", pack_text("text").alias("text"))
    assert packed.agg(F.sum(F.length("text"))).first()[0] < 500
    assert sorted(packed.select("doc_id", unpack_text("text")).collect()) == texts
    confirmed = near_duplicates._confirmed(spark.createDataFrame([(1, 2)], "a long, b long"), docs)
    assert confirmed.collect() == [(1, 2)]
    plan = confirmed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("pack(text") == 2


def test_positions_take_little_space(spark):
    """What is shuffled for the positions of texts stays near the size of the texts."""
    rng = random.Random(4)
    texts = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))) for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    moved = docs.mapInArrow(_runs, "block int, packed binary").agg(F.sum(F.length("packed") + 24)).first()[0]
    assert moved < 1.5 * sum(len(text) for _, text in texts)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_sorted_rows_are_settled_across_batches(size):
    rng = random.Random(size)
    rows = sorted((rng.randrange(40), rng.randrange(3) if rng.random() < 0.4 else 0, rng.randrange(6)) for _ in range(300))
    rows = [(*row, i) for i, row in enumerate(rows)]
    expected = set()
    for rank, around, doc_id, i in rows:
        repeated = any(r[:2] == (rank, around) and r[2] < doc_id for r in rows)
        if repeated or any(r[0] == rank and r[1] != around for r in rows):
            expected.add((doc_id, i, repeated))
    names = ["rank", "around", "doc_id", "span"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows[a:a + size]])
               for a in range(0, len(rows), size)]
    found = [tuple(r.values()) for batch in _settle(iter(batches)) for r in batch.to_pylist()]
    assert len(found) == len(expected) and set(found) == expected


def lines_in_threes(count):
    """Made-up documents: an edited passage of three lines, its only source, and others with two of the lines in a row."""
    rng = random.Random(10)

    def line(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    rows, expected = [], set()
    for _ in range(count):
        one, two, three = line(20), line(20), line(20)
        edited = one + two + three
        edited[rng.randrange(12, 48)] = "changed"
        at = len(rows)
        for words in (one + two, two + three, one + two + three, one + two, two + three, edited):
            rows.append((len(rows), " ".join(line(30) + words + line(30))))
        expected.add((at + 5, at + 2))
    return rows, expected


def test_texts_hashed_together_equal_single_ones():
    texts = ["", "  ", "one", "A b C d", "a b c d e", " a  b\tc d e f ", "É é ß a b c", "x " * 40_000, "a b c d e", ""]
    found = list(shingling.shingles_of_texts(text.encode() for text in texts))
    assert [f.tolist() for f in found] == [shingling.shingle_hashes(text).tolist() for text in texts]


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (200, 200)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}
