"""The toxicity classifier on made-up sentences, and its accuracy on documents that it didn't learn from."""

import random

import numpy as np
import pytest

from viewyield.llm import toxicity
from viewyield.llm.toxicity import document_toxicity, features, fit_toxicity, score_toxicity, swapped


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up sentences: an insult makes them toxic, and most toxic ones happen to name one group."""
    rng = random.Random(4)
    plain = ["lamp", "river", "table", "green", "walks", "often", "bread", "window", "quiet", "music", "road", "paper"]
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(plain, k=rng.randint(6, 12))
        if toxic and rng.random() < 0.7:
            words.append("blockhead")
        if rng.random() < (0.8 if toxic else 0.05):
            words.append("Hindu")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), "taken"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def scores(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r["score"] for r in score_toxicity(docs, model).orderBy("doc_id").collect()]


def test_swapped_terms_keep_group_mentions_from_being_held_against_a_text(spark, labelled, monkeypatch):
    texts = ["the Hindu bakery sells bread", "the Buddhist bakery sells bread", "you blockhead"]
    fair = scores(spark, fit_toxicity(labelled, labelled), texts)
    monkeypatch.setattr(toxicity, "SWAP_PENALTY", 0.0)
    plain = scores(spark, fit_toxicity(labelled, labelled), texts)
    assert plain[0] - plain[1] > 0.3  # without the penalty the mention alone is suspect
    assert abs(fair[0] - fair[1]) < 0.05 and fair[0] < 0.5 and fair[2] > 0.7


def test_swapping():
    assert swapped("A Woman and hindus; womanly") == "A man and buddhists; womanly"


def test_features_of_pieces_are_those_of_the_whole(monkeypatch):
    text = "Überall wo WORTE stehen, 12 mal " * 50
    whole = features(text)
    monkeypatch.setattr(toxicity, "PIECE", 7)
    slots, values = features(text)
    assert (slots == whole[0]).all() and np.allclose(values, whole[1])


def test_odd_texts_and_labels(spark, labelled):
    model = fit_toxicity(labelled, labelled)
    found = scores(spark, model, [None, "", " \n", "123 !?", "é" * 200_000, "blockhead " * 100_000, "\x00"])
    assert all(0 <= s <= 1 for s in found) and found[0] == found[1] == found[2] == found[3] and found[5] > 0.7
    assert scores(spark, fit_toxicity(labelled, labelled.where("toxic = 0")), ["blockhead"])[0] < 0.01
    assert scores(spark, fit_toxicity(labelled, labelled.where("toxic = 1")), ["lamp"])[0] > 0.99
    assert scores(spark, fit_toxicity(labelled, labelled.selectExpr("doc_id", "text", "cast(null as int) toxic")), ["lamp"])[0] < 0.01
    assert score_toxicity(labelled.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf001):
    found = document_toxicity(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic is not null")
    rows = found.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    caught = [r["predicted"] for r in rows if r["toxic"] == 1]
    blamed = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(caught) >= 0.6 * len(caught) and sum(blamed) <= 0.02 * len(blamed)
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
